"""Streaming ingest of raw landing CSV lines.

Files arrive whole: every line of a landing file is in the same micro-batch.
Each micro-batch is parsed exactly like a batch scan and its typed rows and
malformed lines are written as that epoch's output; the source offsets in
the checkpoint and the epoch-versioned writes make every file count once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skytally.schema import FLIGHT_FIELDS
from skytally.sources.landing import classified_lines, malformed_lines, typed_flights
from skytally.streaming import epochs
from skytally.streaming.flights import _run

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in FLIGHT_FIELDS]
)

MALFORMED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> DataFrame:
    """Append typed rows of each arriving file to `out/flights`, malformed lines to `out/quarantine`."""
    spark = stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        if epochs.is_committed(s, f"{out}/flights", epoch):
            return
        classified = classified_lines(batch).cache()
        epochs.write_epoch(malformed_lines(classified), f"{out}/quarantine", epoch)
        epochs.write_epoch(typed_flights(classified), f"{out}/flights", epoch)
        classified.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, available_now)
    return epochs.read_all(spark, f"{out}/flights", PARSED_SCHEMA)
