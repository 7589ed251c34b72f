"""Approximate answers and sampling.

Quantiles and distinct counts use Spark's mergeable sketches
(`percentile_approx`, HyperLogLog++ in `approx_count_distinct`), which are
combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import code
from skytally.operators.analytics import route_counts
from skytally.schema import RAW_COLUMNS
from skytally.session import materialize

# percentile_approx accuracy: rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def arrival_delay_quantiles(valid: DataFrame) -> DataFrame:
    values = valid.where(F.col("arrival_delay").isNotNull())
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = values.groupBy(code("airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return per.select(
        "airline",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_tails(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        valid.where(F.col("tail_number").isNotNull() & (F.col("tail_number") != ""))
        .groupBy(code("airline").alias("airline"))
        .agg(F.approx_count_distinct("tail_number", rsd).cast("double").alias("approx_tails"))
    )


def heavy_routes(valid: DataFrame, share: float = 0.002) -> DataFrame:
    """Routes holding at least `share` of all valid flights.

    Route counts come from one partial-aggregated shuffle whose size is the
    number of routes, so exact counts cost no more than a sketch here and
    meet any error bound.  The counts are saved once; the total is their sum.
    """
    routes = materialize(route_counts(valid))
    total = routes.agg(F.sum("flights")).first()[0] or 0
    return routes.where(F.col("flights") >= F.lit(share * total)).select(
        "origin_airport", "destination_airport", F.col("flights").cast("long").alias("est_flights")
    )


def bernoulli_sample(valid: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    Every airline is sampled at the same rate, so each stratum's sample size
    is binomial around fraction times its size.  A hash of the seed, the file
    name and the row's place in the file decides, so the same seed and input
    files give the same sample however the files are split into tasks.
    `valid` must come from Parquet files and have the columns `file_name` and
    `row_index` of their metadata.
    """
    place = F.xxhash64(F.lit(seed), "file_name", "row_index")
    return valid.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(*RAW_COLUMNS)
