"""Aircraft followed through their day while flight records stream in.

A record may arrive out of order, and a flight may be delivered again with
other figures, even under another aircraft.  So each micro-batch only adds its
records to a table of what has landed.  When a day is finished, the newest
version of each of its flights is taken from there, and the legs of each
aircraft are put in a row.

A day finishes when the caller says that all its records have landed, never
because of the order in which they arrive.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.operators.cleaning import latest_versions, valid_flights
from skytally.operators.legs import aircraft_days
from skytally.schema import RAW_COLUMNS, RAW_FLIGHT_SCHEMA
from skytally.streaming import epochs
from skytally.streaming.flights import _run

OPEN_DAYS = 3
"""Records of a flight count when they load before this many days after its date began."""

DAY_SCHEMA = "tail_number string, flight_date date, legs long, gaps long, late_run long"
TOO_LATE_SCHEMA = "source_file string, loaded_at timestamp, flight_date date, airline string, flight_number int, origin_airport string"


def _closed(complete_to: dt.date) -> Column:
    """Whether no record loaded from that day on can change the flight's date."""
    return F.col("flight_date") <= F.lit(complete_to - dt.timedelta(OPEN_DAYS))


def finished_days(stream: DataFrame, checkpoint: str, out: str, complete_to: dt.date) -> DataFrame:
    """Take in landed records and report each aircraft's finished days, each of them once.

    `complete_to` says that all records loaded before that day (UTC) have
    landed when this run starts.  Days that no such record can change any more
    are finished; the others stay open for later runs with the same folders.
    Records that loaded too late for their day go to `<out>/too_late`.
    Returns all finished days: legs, gaps in the route and the longest run of
    late departures.
    """
    spark = stream.sparkSession
    closes = F.unix_date("flight_date") + OPEN_DAYS
    in_time = F.unix_micros("loaded_at") < closes.cast("long") * 86_400_000_000
    late_columns = [c.split()[0] for c in TOO_LATE_SCHEMA.split(", ")]

    def take_in(batch: DataFrame, epoch: int) -> None:
        valid = valid_flights(batch)
        epochs.write_epoch(valid.where(~in_time).select(*late_columns), f"{out}/too_late", epoch)
        epochs.write_epoch(valid.where(in_time).select(*RAW_COLUMNS, "flight_date"), f"{out}/records", epoch)

    def records(names: Iterable[str]) -> DataFrame:
        schema = T.StructType([*RAW_FLIGHT_SCHEMA.fields, T.StructField("flight_date", T.DateType())])
        return spark.read.schema(schema).parquet(*[f"{out}/records/{n}" for n in names])

    earlier = epochs.committed_epochs(spark, f"{out}/records")
    _run(stream.writeStream.option("checkpointLocation", f"{checkpoint}/records").foreachBatch(take_in))
    landed = epochs.committed_epochs(spark, f"{out}/records")

    # Finished days are kept under the number of the day up to which they were complete.
    done = max(epochs.committed_epochs(spark, f"{out}/days"), default=None)
    closed = F.lit(False) if done is None else _closed(dt.date.fromordinal(done))
    new = [name for epoch, name in landed.items() if epoch not in earlier]
    lost = records(new).where(closed).count() if done and new else 0
    if lost:
        warnings.warn(f"{lost} flight records came after their day was finished and were left out", stacklevel=2)
    if landed and (done is None or complete_to.toordinal() > done):
        ready = records(landed.values()).where(_closed(complete_to) & ~closed)
        epochs.write_epoch(aircraft_days(latest_versions(ready)), f"{out}/days", complete_to.toordinal())
    return epochs.read_all(spark, f"{out}/days", DAY_SCHEMA)
