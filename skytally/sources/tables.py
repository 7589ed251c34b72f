"""Typed tables: Parquet by name, positional CSV files, the manifest and the dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.schema import AIRPORT_SCHEMA, REQUIRED_DATASETS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    strict: bool = True,
) -> DataFrame:
    """A CSV file, folder or glob read by position into `schema`.

    The header line, when present, is skipped rather than matched, so files
    whose header uses other names or case still bind by position.  Strict
    mode fails on a value that does not fit its column.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder at a new path (never over an existing one)."""
    out = df.coalesce(1) if single_file else df
    out.write.option("header", True).csv(path)


DatasetReader = Callable[[str, str], DataFrame]


def resolve_manifest(manifest: DataFrame, required: list[str] = REQUIRED_DATASETS) -> dict[str, str]:
    """Map each required dataset name to its path.

    Names match exactly; when a name is listed twice the first listed row
    wins; a missing required name fails.  Only one row for each required name
    reaches the driver, however long the manifest is.
    """
    listed = manifest.select("name", "path", F.monotonically_increasing_id().alias("place"))
    first = listed.where(F.col("name").isin(required)).groupBy("name").agg(F.min_by("path", "place").alias("path"))
    found = {r["name"]: r["path"] for r in first.collect()}
    missing = [n for n in required if n not in found]
    if missing:
        raise ValueError(f"manifest lacks required dataset(s): {', '.join(missing)}")
    return {n: found[n] for n in required}


def load_datasets(
    spark: SparkSession,
    manifest: DataFrame,
    reader: DatasetReader,
    required: list[str] = REQUIRED_DATASETS,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Resolve the manifest, register each dataset as a temporary view under its name.

    Returns the datasets and a summary of (name, path, rows).  The row counts
    are computed together in one Spark job.
    """
    paths = resolve_manifest(manifest, required)
    frames: dict[str, DataFrame] = {}
    counts = []
    for name, path in paths.items():
        df = reader(name, path)
        df.createOrReplaceTempView(name)
        frames[name] = df
        counts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"), F.lit(path).alias("path"), F.col("rows").cast("long")
            )
        )
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return frames, summary


def csv_dataset_reader(spark: SparkSession, schemas: dict[str, T.StructType]) -> DatasetReader:
    """Reader for manifests that point at headed, comma-separated files."""

    def read(name: str, path: str) -> DataFrame:
        return scan_csv(spark, path, schemas[name])

    return read


def clean_airports(airports: DataFrame) -> DataFrame:
    """Airports with blank coordinates as 0.0 and blank text as ""; text is otherwise untouched."""
    fills = {}
    for f in AIRPORT_SCHEMA.fields:
        if isinstance(f.dataType, T.DoubleType):
            fills[f.name] = F.coalesce(F.col(f.name).cast("double"), F.lit(0.0))
        else:
            fills[f.name] = F.coalesce(F.col(f.name).cast("string"), F.lit(""))
    return airports.select(*[fills[f.name].alias(f.name) for f in AIRPORT_SCHEMA.fields])


def scan_flights(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Delivered flight CSV files bound by position to the 31 flight columns.

    Values are typed but not validated here; `skytally.plans.loading`
    validates required fields and dates and quarantines bad rows.
    """
    from skytally.schema import FLIGHT_SCHEMA

    return scan_csv(spark, path, FLIGHT_SCHEMA, header=header, sep=sep)


def scan_airlines(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    from skytally.schema import AIRLINE_SCHEMA

    return scan_csv(spark, path, AIRLINE_SCHEMA, header=header, sep=sep)


def scan_airports(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Airport CSV files, with blank coordinates read as 0.0."""
    return clean_airports(scan_csv(spark, path, AIRPORT_SCHEMA, header=header, sep=sep))


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    from skytally.schema import MANIFEST_SCHEMA

    return scan_csv(spark, path, MANIFEST_SCHEMA)


def scan_metric_store(spark: SparkSession, path: str) -> DataFrame:
    """The report control table from CSV (dates as yyyy-MM-dd)."""
    from skytally.schema import STORE_SCHEMA

    return spark.read.schema(STORE_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").option(
        "mode", "FAILFAST"
    ).csv(path)


def report_schema(name: str) -> T.StructType:
    """Column types of a published report."""
    from skytally.operators.reports import report

    r = report(name)
    key_types = {"airline": T.StringType(), "airport": T.StringType(), "day": T.IntegerType(), "reason": T.StringType()}
    measure = T.LongType() if r.measure_type == "bigint" else T.DoubleType()
    return T.StructType([T.StructField(k, key_types[k]) for k in r.keys] + [T.StructField(r.measure, measure)])


def scan_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A published report read back by position, whatever its header says.

    A missing path means the report has no history yet and gives an empty
    table of the report's schema.
    """
    from skytally.plans import storage

    schema = report_schema(name)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return scan_csv(spark, path, schema)
