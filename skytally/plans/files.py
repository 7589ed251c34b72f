"""Reports refreshed by delivered file, with a ledger of what each file added.

The date of a flight plays no part: a file is counted once, in full, whenever
it arrives, and its totals are kept apart from those of other files.  A bad
file can therefore be withdrawn later.  Each version adds the files it counted
to the ledger; the log under the root tells which versions are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.flights import code
from skytally.operators.cleaning import valid_flights
from skytally.operators.reports import batch_totals, state_entries, sum_state
from skytally.plans import storage
from skytally.plans.refresh import check_store, publish_reports, read_store
from skytally.schema import REPORT_NAMES, STATE_COLUMNS, STATE_KEYS
from skytally.session import tasks_for

_FILES = "source_file string, withdrawn boolean"
_TOTALS = (
    "source_file string, metric_name string, airline string, airport string, day int, reason string, "
    "flights long, minutes long"
)


def totals_by_file(flights: DataFrame) -> DataFrame:
    """What the valid rows of each file add to the totals of all six reports.

    Hardly two rows of a file share all their codes, so rows are shuffled
    before they are grouped, to more tasks the more there are.
    """
    valid = valid_flights(flights)
    together = valid.repartition(*tasks_for(valid), "source_file", code("airline"))
    totals = batch_totals(together, REPORT_NAMES, extra=[F.col("source_file")])
    return (
        totals.select("source_file", F.inline(state_entries(REPORT_NAMES)))
        .groupBy("source_file", "metric_name", *STATE_KEYS)
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    )


def _read(spark: SparkSession, root: str, versions: list[str], table: str, schema: str) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/versions/{v}/{table}" for v in versions])


def _counted(spark: SparkSession, root: str, versions: list[str]) -> DataFrame:
    """Totals of all files in the given versions, except those withdrawn in one of them."""
    gone = _read(spark, root, versions, "files", _FILES).where("withdrawn").select("source_file").distinct()
    return _read(spark, root, versions, "totals", _TOTALS).join(gone, "source_file", "left_anti")


def _commit(spark: SparkSession, root: str, store: DataFrame, add) -> DataFrame:
    """Commit a version that `add(earlier, base)` writes, publish the reports, return the totals of all files."""
    settings = read_store(store)
    check_store(settings)

    def build(earlier: list[str], version: str) -> None:
        base = f"{root}/versions/{version}"
        add(earlier, base)
        sum_state(_counted(spark, root, [*earlier, version])).write.parquet(f"{base}/state")
        publish_reports(spark.read.parquet(f"{base}/state"), settings, base)

    storage.commit_next(spark, f"{root}/log", build)
    counted = _counted(spark, root, storage.log_entries(spark, f"{root}/log"))
    return counted.where(F.col("metric_name").isin([r.metric_name for r in settings])).select("source_file", *STATE_COLUMNS)


def refresh_by_file(spark: SparkSession, flights: DataFrame, store: DataFrame, root: str) -> DataFrame:
    """Count the files that the ledger under `root` does not know yet and publish all reports.

    Returns one row per counted file, report and key.  A file without valid
    rows is recorded but has no rows.  Rows that arrive under the name of a
    recorded file are not counted.
    """

    def add(earlier: list[str], base: str) -> None:
        known = _read(spark, root, earlier, "files", _FILES).select("source_file").distinct()
        files = flights.select("source_file").distinct().join(known, "source_file", "left_anti")
        files.select("source_file", F.lit(False).alias("withdrawn")).write.parquet(f"{base}/files")
        new = spark.read.schema(_FILES).parquet(f"{base}/files").select("source_file")
        totals_by_file(flights.join(new, "source_file", "left_semi")).write.parquet(f"{base}/totals")

    return _commit(spark, root, store, add)


def withdraw_file(spark: SparkSession, source_file: str, store: DataFrame, root: str) -> DataFrame:
    """Take a counted file out of all reports and publish them; later refreshes leave it out as well."""

    def add(earlier: list[str], base: str) -> None:
        known = _read(spark, root, earlier, "files", _FILES).where(F.col("source_file") == source_file)
        if known.isEmpty():
            raise ValueError(f"{source_file!r} was never counted")
        spark.createDataFrame([(source_file, True)], _FILES).coalesce(1).write.parquet(f"{base}/files")
        spark.createDataFrame([], _TOTALS).write.parquet(f"{base}/totals")

    return _commit(spark, root, store, add)
