"""Streaming jobs over landed flight rows.

Sources are file streams over a landing folder (or glob) of Parquet flight
rows with the 33-column raw schema.  Every job takes the checkpoint folder
and the output folder as arguments: a restart with the same folders resumes
from the last committed micro-batch without losing or repeating rows.

Stateful counts use Spark's streaming aggregation (state kept in the
checkpoint's state store, bounded by the number of keys).  Jobs that must
merge into a table or write a side output use `foreachBatch` with
epoch-versioned writes (see `skytally.streaming.epochs`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.flights import code
from skytally.operators import reports
from skytally.operators.cleaning import valid_flights
from skytally.plans.loading import read_curated, upsert_corrections
from skytally.schema import CAUSE_COLUMNS, RAW_COLUMNS, RAW_FLIGHT_SCHEMA, REPORT_NAMES
from skytally.streaming import epochs


def flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw flight rows as an unbounded stream of Parquet files under `path` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    """Start a query; with `available_now` it drains what has landed and stops."""
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _complete_counts(agg: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    def sink(batch: DataFrame, epoch: int) -> None:
        epochs.write_epoch(batch, out, epoch)

    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return _run(writer, available_now)


AIRPORT_COUNT_SCHEMA = T.StructType(
    [T.StructField("airport", T.StringType()), T.StructField("count", T.LongType())]
)
REASON_COUNT_SCHEMA = T.StructType(
    [T.StructField("reason", T.StringType()), T.StructField("count", T.LongType())]
)


def airport_departures(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Running departures per origin airport; each micro-batch publishes the full table."""
    agg = (
        valid_flights(stream)
        .groupBy(code("origin_airport").alias("airport"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    _complete_counts(agg, checkpoint, out, available_now)
    return epochs.read_latest(stream.sparkSession, out, AIRPORT_COUNT_SCHEMA)


def delay_cause_counts(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Running count of flights per delay cause with positive minutes."""
    pairs = ", ".join(f"'{c.upper()}', `{c}`" for c in CAUSE_COLUMNS)
    events = valid_flights(stream).selectExpr(
        f"stack({len(CAUSE_COLUMNS)}, {pairs}) AS (reason, minutes)"
    )
    agg = events.where(F.col("minutes") > 0).groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    _complete_counts(agg, checkpoint, out, available_now)
    return epochs.read_latest(stream.sparkSession, out, REASON_COUNT_SCHEMA)


REPORT_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def refresh_reports(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Continuously maintained six reports.

    The streaming state is the additive batch totals per code group (counts
    and sums only); after every micro-batch the totals are reshaped into
    report state and all six reports are published from it.
    """
    totals = reports.batch_totals(valid_flights(stream), REPORT_NAMES)

    def sink(batch: DataFrame, epoch: int) -> None:
        if epochs.is_committed(batch.sparkSession, f"{out}/reports", epoch):
            return
        state = reduce(
            DataFrame.unionByName, [reports.report(n).to_state(batch) for n in REPORT_NAMES]
        )
        state = reports.sum_state(state)
        epochs.write_epoch(state, f"{out}/state", epoch)
        epochs.write_epoch(reports.report_values(state), f"{out}/reports", epoch)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    _run(writer, available_now)
    return epochs.read_latest(stream.sparkSession, f"{out}/reports", REPORT_VALUE_SCHEMA)


def dedupe(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Drop rows identical in every column; only the first copy to arrive is appended.

    Files may land in any order.  Repeats share their load time, so a batch is
    compared with the rows already written for the load times it spans; the
    bounds reach the Parquet scan, which skips everything else.  No row is
    ever late, and nothing has to stay in memory between batches.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epochs.is_committed(spark, out, epoch):
            return
        rows = batch.select(*RAW_COLUMNS)
        first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        written = epochs.read_all(spark, out, RAW_FLIGHT_SCHEMA).select(*RAW_COLUMNS)
        near = written.where(F.col("loaded_at").between(F.lit(first), F.lit(last)) | F.col("loaded_at").isNull())
        epochs.write_epoch(rows.subtract(near), out, epoch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, available_now)
    return epochs.read_all(stream.sparkSession, out, RAW_FLIGHT_SCHEMA)


def latest_versions(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Upsert every micro-batch's valid rows into the curated latest-version table under `out`."""
    spark = stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_corrections(batch.sparkSession, valid_flights(batch), out)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, available_now)
    curated = read_curated(spark, out)
    if curated is None:
        return valid_flights(spark.createDataFrame([], RAW_FLIGHT_SCHEMA)).select(
            *RAW_COLUMNS, "flight_date"
        )
    return curated


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("origin_airport", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("departures", T.LongType()),
    ]
)


def _accept_before(days: int):
    """loaded_at strictly before 00:00 UTC of flight_date + `days`."""
    limit = (F.unix_date(F.col("flight_date")).cast("long") + F.lit(days)) * F.lit(86_400_000_000)
    return F.unix_micros(F.col("loaded_at")) < limit


@dataclass
class LatenessResult:
    departures: DataFrame
    dropped: DataFrame


def daily_departures_with_lateness(
    stream: DataFrame, checkpoint: str, out: str, days: int = 3, available_now: bool = True
) -> LatenessResult:
    """Daily departures per origin, dropping rows that land `days` or more after their date.

    Acceptance is a per-row rule, so it does not depend on arrival order.
    Each micro-batch adds its accepted counts to the previous epoch's totals
    and appends its dropped rows, with their lateness, to a side table.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        if epochs.is_committed(s, f"{out}/departures", epoch):
            return
        v = valid_flights(batch)
        ok = _accept_before(days)
        late = v.where(~ok).select(
            "source_file",
            "loaded_at",
            "flight_date",
            "airline",
            "flight_number",
            "origin_airport",
            ((F.unix_micros("loaded_at") - F.unix_date("flight_date").cast("long") * 86_400_000_000)
             / F.lit(3_600_000_000.0)).alias("hours_after_flight_date"),
        )
        epochs.write_epoch(late, f"{out}/dropped", epoch)
        counts = v.where(ok).groupBy(code("origin_airport").alias("origin_airport"), "flight_date").agg(
            F.count(F.lit(1)).alias("departures")
        )
        prev = epochs.latest_epoch(s, f"{out}/departures", before=epoch)
        if prev:
            counts = counts.unionByName(s.read.schema(DAILY_SCHEMA).parquet(prev))
        merged = counts.groupBy("origin_airport", "flight_date").agg(
            F.sum("departures").cast("long").alias("departures")
        )
        epochs.write_epoch(merged, f"{out}/departures", epoch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, available_now)
    dropped_schema = T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField("flight_date", T.DateType()),
            T.StructField("airline", T.StringType()),
            T.StructField("flight_number", T.IntegerType()),
            T.StructField("origin_airport", T.StringType()),
            T.StructField("hours_after_flight_date", T.DoubleType()),
        ]
    )
    return LatenessResult(
        epochs.read_latest(spark, f"{out}/departures", DAILY_SCHEMA),
        epochs.read_all(spark, f"{out}/dropped", dropped_schema),
    )
