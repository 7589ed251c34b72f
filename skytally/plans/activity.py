"""Airline activity for any period, from small summaries that each refresh extends.

Distinct aircraft and delay quantiles do not add up as counts do.  Each airline
and month therefore keeps two sketches beside its counts: one of the aircraft
seen, one of the spread of delays.  Sketches of new flights merge into saved
ones, and sketches of months into those of quarters and years, without another
look at the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.flights import code
from skytally.operators.cleaning import valid_flights
from skytally.plans import storage

AIRCRAFT_BITS = 14
"""2^14 counters: distinct aircraft are off by about 0.8% (standard error)."""
DELAY_ITEMS = 2000
"""Delays that a sketch keeps of each level: quantiles are off by about 0.25% of the rows."""

_SUMMARIES = "airline string, month date, flights long, arrivals long, aircraft binary, delays binary"


def summaries(valid: DataFrame) -> DataFrame:
    """Counts and sketches of each airline and month over valid flights; repeated rows each count."""
    tail = F.when(F.col("tail_number") != "", F.col("tail_number"))
    return valid.groupBy(code("airline").alias("airline"), F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arrival_delay").alias("arrivals"),
        F.hll_sketch_agg(tail, F.lit(AIRCRAFT_BITS)).alias("aircraft"),
        F.kll_sketch_agg_bigint(F.col("arrival_delay").cast("long"), F.lit(DELAY_ITEMS)).alias("delays"),
    )


def merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Summaries of the given keys from those of their parts."""
    return parts.groupBy(*keys).agg(
        F.sum("flights").alias("flights"),
        F.sum("arrivals").alias("arrivals"),
        F.hll_union_agg("aircraft").alias("aircraft"),
        F.kll_merge_agg_bigint("delays", F.lit(DELAY_ITEMS)).alias("delays"),
    )


def by_period(saved: DataFrame) -> DataFrame:
    """Flights, aircraft and arrival delays of each airline by month, quarter, year and in all."""
    year = F.date_format("month", "yyyy")
    quarter = F.concat(year, F.lit("-Q"), F.quarter("month"))
    periods = F.array(F.date_format("month", "yyyy-MM"), quarter, year, F.lit("all"))

    def delay(share: float) -> F.Column:
        return F.when(F.col("arrivals") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(share))).cast("int")

    return merged(saved.withColumn("period", F.explode(periods)), "airline", "period").select(
        "airline",
        "period",
        "flights",
        F.hll_sketch_estimate("aircraft").cast("double").alias("aircraft"),
        "arrivals",
        delay(0.5).alias("p50"),
        delay(0.9).alias("p90"),
    )


def refresh_activity(spark: SparkSession, flights: DataFrame, root: str) -> DataFrame:
    """Merge flights loaded since the last run into the summaries under `root`; returns all summaries.

    Only rows with a later load time than any counted before are read, so
    rows must appear in the order of their load times.
    """

    def build(earlier: list[str], version: str) -> None:
        base = f"{root}/versions/{version}"
        new, old, through = valid_flights(flights), None, None
        if earlier:
            before = f"{root}/versions/{earlier[-1]}"
            old = spark.read.schema(_SUMMARIES).parquet(f"{before}/summaries")
            through = spark.read.parquet(f"{before}/through").first()[0]
        if through is not None:
            new = new.where(F.col("loaded_at") > F.lit(through))
        newest = new.agg(F.max("loaded_at")).first()[0] or through
        found = summaries(new.where(F.col("loaded_at") <= F.lit(newest)))
        found = found if old is None else merged(old.unionByName(found), "airline", "month")
        found.write.parquet(f"{base}/summaries")
        spark.createDataFrame([(newest,)], "through timestamp").coalesce(1).write.parquet(f"{base}/through")

    version = storage.commit_next(spark, f"{root}/log", build)
    return spark.read.schema(_SUMMARIES).parquet(f"{root}/versions/{version}/summaries")
