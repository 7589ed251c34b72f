"""The nightly run: new raw files and earlier deliveries in, all reports with names out.

A landing line is newer than any row of the flight table, and of two lines the
one in the later file, then further down, is newer.  Each run writes into a
version folder of its own and enters it in the log last, so one that stops
midway leaves nothing that counts, and running again over the same files gives
the same reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.cleaning import latest_versions, quarantined_flights, valid_flights
from skytally.operators.reports import add_totals, report_values, state_from_flights, zero_cause_minutes
from skytally.plans import storage
from skytally.plans.refresh import check_store, publish_reports, read_store
from skytally.plans.state import ranked_reports
from skytally.schema import DELAY_PERCENTS, RAW_COLUMNS, STATE_KEYS
from skytally.sources.landing import classified_lines, malformed_lines, typed_flights


def with_landed(flights: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows of the flight table and typed landing lines together; `line` is null for the former and orders the latter."""
    place = F.struct("file_name", "line_no")
    lines = landed.withColumns({"source_file": F.col("file_name"), "loaded_at": F.lit(None).cast("timestamp"), "line": place})
    table = flights.withColumn("line", F.lit(None).cast(lines.schema["line"].dataType))
    return table.select(*RAW_COLUMNS, "line").unionByName(lines.select(*RAW_COLUMNS, "line"))


def named(values: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Report rows with the names of their airline and airport; null where a code is unknown."""
    for kind, table in (("airline", airlines), ("airport", airports)):
        names = table.groupBy(F.col("iata_code").alias(kind)).agg(F.min(kind).alias(f"{kind}_name"))
        values = values.join(names, kind, "left")
    return values


def nightly_reports(
    spark: SparkSession,
    lines: DataFrame,
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: DataFrame,
    root: str,
) -> DataFrame:
    """Correct the flights by the landing lines and publish all reports of the control table.

    Under `root`, each version holds the corrected flight table, malformed
    lines and invalid flights with their reason, and the reports' totals.
    Returns every report in long form with names and the rank of its top rows.
    """
    settings = read_store(store)
    check_store(settings)
    reports = [r.metric_name for r in settings]

    def build(earlier: list[str], version: str) -> None:
        base = f"{root}/versions/{version}"
        # Parsed once: the quarantine and the flights both start from the classified lines.
        classified_lines(lines).drop("_text").write.parquet(f"{base}/lines")
        parsed = spark.read.parquet(f"{base}/lines")
        malformed_lines(parsed).write.parquet(f"{base}/malformed")
        every = with_landed(flights, typed_flights(parsed))
        quarantined_flights(every).write.parquet(f"{base}/invalid")
        latest_versions(valid_flights(every), first=F.col("line")).write.parquet(f"{base}/flights")
        totals = state_from_flights(spark.read.parquet(f"{base}/flights"), reports)
        if DELAY_PERCENTS in reports:
            totals = add_totals(totals, zero_cause_minutes(spark), reports)
        totals.write.parquet(f"{base}/state")
        publish_reports(spark.read.parquet(f"{base}/state"), settings, base)

    version = storage.commit_next(spark, f"{root}/log", build)
    state = spark.read.parquet(f"{root}/versions/{version}/state")
    best = ranked_reports(state, settings).withColumnRenamed("rank", "top_rank").alias("b")
    every = report_values(state, reports).alias("a")
    same = reduce(lambda a, b: a & b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ("metric_name", *STATE_KEYS)])
    ranked = every.join(best, same, "left").select("a.*", "b.top_rank")
    return named(ranked, airlines, airports).select(
        "metric_name", *STATE_KEYS, "airline_name", "airport_name", "value", "top_rank"
    )
