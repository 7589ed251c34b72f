"""Loading raw flights into the clean table, the quarantine and the curated table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import cleaning
from skytally.plans import storage
from skytally.schema import RAW_COLUMNS

# Rows per output file; bounds file size when one day holds a very large share of rows.
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame


def write_by_date(df: DataFrame, path: str, in_ranges: bool = False) -> None:
    """Write partitioned by flight_date with few files per day.

    Range partitioning on (flight_date, flight_number) keeps each day in few
    tasks while a very large day is still split across several.  With
    `in_ranges`, the rows come that way already.
    """
    (
        (df if in_ranges else df.repartitionByRange("flight_date", "flight_number"))
        .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("flight_date")
        .parquet(path)
    )


def write_quarantine(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    cleaning.quarantined_flights(raw).write.parquet(path)
    return spark.read.parquet(path)


def load_flights(spark: SparkSession, raw: DataFrame, root: str, strict: bool = False) -> LoadResult:
    """Validate, fill and date the raw flights; write clean and quarantined rows under `root`.

    Strict mode fails the run on the first invalid row before writing.  The
    returned clean frame is the plan that was written, so callers avoid
    listing every date folder to read it back.
    """
    if strict:
        cleaning.check_strict(raw)
    clean = cleaning.clean_flights(raw)
    write_by_date(clean, f"{root}/clean")
    quarantine = write_quarantine(spark, raw, f"{root}/quarantine")
    return LoadResult(clean, quarantine)


def _curated_schema():
    from pyspark.sql import types as T

    from skytally.schema import RAW_FLIGHT_SCHEMA

    return T.StructType(
        RAW_FLIGHT_SCHEMA.fields
        + [T.StructField("version", T.StringType()), T.StructField("flight_date", T.DateType())]
    )


# The curated table keeps one manifest row per flight date; more than this is not a date list.
MAX_MANIFEST_DATES = 1_000_000


def read_curated(spark: SparkSession, root: str) -> DataFrame | None:
    """The curated table as of its newest committed manifest, or None when it has none.

    Each flight date's rows live in the version folder the manifest names,
    so only live date folders are read.
    """
    prev = storage.latest_committed(spark, f"{root}/manifest")
    if prev is None:
        return None
    entries = (
        spark.read.parquet(f"{root}/manifest/{prev}").limit(MAX_MANIFEST_DATES + 1).collect()
    )
    if len(entries) > MAX_MANIFEST_DATES:
        raise ValueError("curated manifest lists more dates than expected")
    cols = RAW_COLUMNS + ["flight_date"]
    if not entries:
        return spark.createDataFrame([], _curated_schema()).select(*cols)
    paths = [f"{root}/data/version={e['version']}/flight_date={e['flight_date']}" for e in entries]
    df = spark.read.schema(_curated_schema()).option("basePath", f"{root}/data").parquet(*paths)
    return df.select(*cols)


def upsert_corrections(spark: SparkSession, incoming_valid: DataFrame, root: str) -> DataFrame:
    """Merge a batch of valid rows into the curated table kept under `root`.

    Only the flight dates the batch touches are rewritten: their current rows
    and the batch are merged (newest version per flight key wins) into a new
    version folder, and a new manifest mapping every date to its folder is
    committed last.  The newest-wins rule is a maximum, so replaying a batch
    leaves the table unchanged, and a merge that stops before its commit is
    ignored.  Returns the whole curated table after the merge.
    """
    cols = RAW_COLUMNS + ["flight_date"]
    batch = incoming_valid.select(*cols)
    prev = storage.latest_committed(spark, f"{root}/manifest")
    version = storage.new_version()
    dates = batch.select("flight_date").distinct()
    if prev:
        manifest = spark.read.parquet(f"{root}/manifest/{prev}")
        current = read_curated(spark, root)
        touched = current.join(dates, "flight_date", "left_semi")
        merged = cleaning.merge_versions(touched, batch)
        kept = manifest.join(dates, "flight_date", "left_anti")
    else:
        merged = cleaning.latest_versions(batch, by_date=True)
        kept = None
    write_by_date(merged, f"{root}/data/version={version}", in_ranges=True)
    fresh = dates.select("flight_date", F.lit(version).alias("version"))
    next_manifest = fresh if kept is None else kept.select("flight_date", "version").unionByName(fresh)
    next_manifest.coalesce(1).write.parquet(f"{root}/manifest/{version}")
    return read_curated(spark, root)
