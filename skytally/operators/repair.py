"""Replace airport codes that the airport list does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENDPOINTS = ("origin", "destination")


def code_suggestions(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """For each unknown code of a flight number, the known code it uses most at the same end.

    Ties go to the smallest code.  Rows without airline or flight number take
    no part.  Flights are counted per code first; the window sees one row for
    each code of a flight number.
    """
    ends = F.explode(F.array(*[
        F.struct(F.lit(e).alias("endpoint"), F.col(f"{e}_airport").alias("code")) for e in ENDPOINTS
    ])).alias("e")
    counts = (
        flights.where("airline is not null and flight_number is not null")
        .select("airline", "flight_number", ends)
        .select("airline", "flight_number", "e.*")
        .where("code is not null")
        .groupBy("airline", "flight_number", "endpoint", "code")
        .agg(F.count(F.lit(1)).alias("affected_rows"))
    )
    known = airports.select(F.col("iata_code").alias("code")).distinct().withColumn("known", F.lit(True))
    order = F.struct((-F.col("affected_rows")).alias("less"), F.col("code").alias("code"))
    same = Window.partitionBy("airline", "flight_number", "endpoint")
    return (
        counts.join(known, "code", "left")
        .withColumn("best", F.min(F.when(F.col("known"), order)).over(same))
        .where("known is null")
        .select(
            "airline", "flight_number", "endpoint", "code", "affected_rows",
            F.col("best.code").alias("suggested_code"),
            F.coalesce(-F.col("best.less"), F.lit(0)).alias("matching_rows"),
        )
    )


def with_suggestions(flights: DataFrame, suggestions: DataFrame) -> DataFrame:
    """All flights with suggested codes filled in, the delivered codes in `delivered_<end>_airport`."""
    out = flights
    for end in ENDPOINTS:
        column = f"{end}_airport"
        better = suggestions.where((F.col("endpoint") == end) & F.col("suggested_code").isNotNull()).select(
            "airline", "flight_number", F.col("code").alias(column), "suggested_code"
        )
        out = (
            out.join(better, ["airline", "flight_number", column], "left")
            .withColumn(f"delivered_{column}", F.col(column))
            .withColumn(column, F.coalesce("suggested_code", column))
            .drop("suggested_code")
        )
    return out.select(*flights.columns, *[f"delivered_{e}_airport" for e in ENDPOINTS])
