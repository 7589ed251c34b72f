"""Views over flown legs: delay causes traced along an aircraft's day, fair delays, flights in the air.

All of them take the newest version of each flight leg
(`skytally.operators.cleaning.latest_versions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import code, scheduled_hour, zero_if_null
from skytally.schema import CAUSE_COLUMNS
from skytally.session import materialize, tasks_for

LATE_MINUTES = 15
OWN_CAUSES = [c for c in CAUSE_COLUMNS if c != "late_aircraft_delay"]


def _not_set(name: str) -> Column:
    return zero_if_null(name) != 1


def airline_delay_versus_expected(legs: DataFrame) -> DataFrame:
    """Each airline's mean arrival delay against what is usual at its airports and hours.

    A leg's expected delay is the mean over all airlines' legs from the same
    airport in the same scheduled hour.  Only sums per airline, airport and
    hour are shuffled again, so a busy airport is no hot group.
    """
    sums = (
        legs.where(_not_set("cancelled") & _not_set("diverted") & (F.col("origin_airport") != ""))
        .where("arrival_delay is not null and scheduled_departure is not null")
        .groupBy(
            code("airline").alias("airline"), "origin_airport", F.substring("scheduled_departure", 1, 2).alias("hour")
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("arrival_delay").alias("delay"))
    )
    slot = Window.partitionBy("origin_airport", "hour")
    usual = F.sum("delay").over(slot) / F.sum("n").over(slot)
    means = (
        sums.withColumn("expected", usual * F.col("n"))
        .groupBy("airline")
        .agg(
            F.sum("n").alias("flights"),
            (F.sum("delay") / F.sum("n")).alias("mean_delay"),
            (F.sum("expected") / F.sum("n")).alias("expected_delay"),
        )
    )
    return means.withColumn("excess_delay", F.round(F.col("mean_delay") - F.col("expected_delay"), 6))


def late_aircraft_root_causes(legs: DataFrame) -> DataFrame:
    """Minutes blamed on late aircraft, credited to the cause that first delayed the aircraft that day.

    The root of a late leg is the nearest earlier leg of the aircraft's day
    that was not itself late for its aircraft.  Always five rows.  `legs` is
    read several times, so a costly one is best written to a table before.
    """
    flown = legs.where(_not_set("cancelled"))
    minutes = F.greatest(zero_if_null("late_aircraft_delay"), F.lit(0)).cast("long")
    most = F.greatest(*[zero_if_null(c) for c in OWN_CAUSES])
    cause = F.lit("UNKNOWN")
    for c in reversed(OWN_CAUSES):
        cause = F.when((most > 0) & (zero_if_null(c) == most), c.upper()).otherwise(cause)
    named = F.col("tail_number") != ""
    day = (
        Window.partitionBy("tail_number", "flight_date")
        .orderBy(code("scheduled_departure"), code("airline"), "flight_number", code("origin_airport"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    traced = (
        flown.where(named)
        .repartition(*tasks_for(legs), "tail_number", "flight_date")
        .select("*", minutes.alias("minutes"), F.when(minutes == 0, cause).alias("cause"))
        .select("minutes", F.last("cause", ignorenulls=True).over(day).alias("root"))
        .unionByName(flown.where(~F.coalesce(named, F.lit(False))).select(minutes.alias("minutes"), F.lit(None).cast("string").alias("root")))
        .groupBy(F.coalesce("root", F.lit("UNKNOWN")).alias("reason"))
        .agg(F.sum("minutes").alias("traced_minutes"))
    )
    stack = ", ".join(f"'{c.upper()}', `{c}`" for c in OWN_CAUSES)
    own = (
        flown.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in OWN_CAUSES])
        .withColumn("none", F.lit(0).cast("long"))
        .selectExpr(f"stack({len(OWN_CAUSES) + 1}, {stack}, 'UNKNOWN', none) AS (reason, own_minutes)")
    )
    return own.join(traced, "reason", "left").select(
        "reason", "own_minutes", F.coalesce("traced_minutes", F.lit(0)).alias("traced_minutes")
    )


def aircraft_days(legs: DataFrame) -> DataFrame:
    """Each aircraft's day: legs flown, gaps in its route and its longest run of late departures.

    A gap is a leg that leaves from another airport than the one before flew to.
    """
    day = Window.partitionBy("tail_number", "flight_date").orderBy(
        code("scheduled_departure"), code("airline"), "flight_number", code("origin_airport")
    )
    late = F.coalesce(F.col("departure_delay") >= LATE_MINUTES, F.lit(False))
    return (
        legs.where(_not_set("cancelled") & (F.col("tail_number") != ""))
        .select(
            "tail_number",
            "flight_date",
            F.coalesce(F.lag(code("destination_airport")).over(day) != code("origin_airport"), F.lit(False)).alias("gap"),
            F.sum(F.when(late, 0).otherwise(1)).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("on_time"),
            late.alias("late"),
        )
        .groupBy("tail_number", "flight_date", "on_time")
        .agg(F.count(F.lit(1)).alias("legs"), F.count_if("gap").alias("gaps"), F.count_if("late").alias("late"))
        .groupBy("tail_number", "flight_date")
        .agg(F.sum("legs").alias("legs"), F.sum("gaps").alias("gaps"), F.max("late").alias("late_run"))
    )


def departure_minute(zone: str = "time_zone") -> Column:
    """Minutes since 1970 UTC of the scheduled departure on the clock of its airport.

    A clock time that a clock change skips keeps the offset from before it; a
    repeated one means its first occurrence.
    """
    clock = scheduled_hour() * 60 + F.substring("scheduled_departure", 3, 2).cast("int")
    local = F.timestamp_seconds(F.unix_date("flight_date").cast("long") * 86400 + clock * 60)
    return F.floor(F.unix_seconds(F.to_utc_timestamp(local, F.col(zone))) / 60)


def airborne_flights_by_hour(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC hour, the flights in the air at any time of it and the most at the same minute.

    Take-offs and landings are counted per minute first, so everything after
    that grows with the calendar, not with the flights.
    """
    start = departure_minute() + F.col("departure_delay") + F.col("taxi_out")
    aloft = (
        legs.where(_not_set("cancelled") & _not_set("diverted") & (F.col("air_time") > 0))
        .join(zones, F.col("origin_airport") == F.col("iata_code"))
        .select(start.alias("start"), "air_time")
        .where("start is not null")
    )
    minutes = (
        aloft.select(F.explode(F.array(
            F.struct(F.col("start").alias("minute"), F.lit(1).alias("up"), F.lit(0).alias("down")),
            F.struct((F.col("start") + F.col("air_time")).alias("minute"), F.lit(0).alias("up"), F.lit(1).alias("down")),
        )).alias("e"))
        .groupBy("e.minute")
        .agg(F.sum("e.up").alias("up"), F.sum("e.down").alias("down"))
        .withColumn("hour", F.floor(F.col("minute") / 60))
    )
    on_the_hour = F.col("minute") == F.col("hour") * 60
    hours = materialize(
        minutes.withColumn("level", F.sum(F.col("up") - F.col("down")).over(Window.partitionBy("hour").orderBy("minute")))
        .groupBy("hour")
        .agg(
            F.sum("up").alias("up"),
            F.sum(F.col("up") - F.col("down")).alias("change"),
            F.sum(F.when(on_the_hour, F.col("down")).otherwise(0)).alias("gone"),
            F.max("level").alias("most"),
            F.max(on_the_hour).alias("at_start"),
        )
    )
    calendar = Window.orderBy("hour")  # one row for each hour of the calendar
    known = hours.select(
        "*",
        F.coalesce(F.sum("change").over(calendar.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("hour").over(calendar).alias("next"),
    )
    before, after = F.col("before"), F.col("before") + F.col("change")
    busy = known.select(
        "hour",
        (before - F.col("gone") + F.col("up")).alias("flights"),
        F.greatest(before + F.col("most"), F.when(~F.col("at_start"), before)).alias("peak"),
    )
    quiet = known.where((after > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), after.alias("flights"), after.alias("peak")
    )
    return busy.unionByName(quiet).where("flights > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "flights", "peak"
    )
