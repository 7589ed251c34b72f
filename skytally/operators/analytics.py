"""Analytic views over valid flights: routes, airports, airlines, time and aircraft.

Pattern used throughout: aggregate the fact to the grain of the answer
first (one partial-aggregated shuffle), and join dimensions only to that
aggregate.  Dimension joins therefore see one row per code, whatever the
size of the fact, and a hot airport or airline never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import (
    code,
    haversine_miles,
    iso_weekday,
    percent_share,
    scheduled_hour,
    zero_if_null,
)
from skytally.operators.cleaning import latest_versions
from skytally.operators.ranking import ranked_top_n, top_per_group
from skytally.schema import CAUSE_COLUMNS, RAW_COLUMNS
from skytally.session import tasks_for


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _is(col: str, value: int) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def weekday_mean_delay_by_airline(valid: DataFrame) -> DataFrame:
    return valid.groupBy(code("airline").alias("airline"), F.col("day_of_week").alias("day")).agg(
        (F.sum(zero_if_null("arrival_delay").cast("long")).cast("double") / F.count(F.lit(1))).alias(
            "delay"
        )
    )


def departures_by_scheduled_hour(valid: DataFrame) -> DataFrame:
    dep = F.col("departure_delay")
    return (
        valid.withColumn("hour", scheduled_hour())
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(dep).alias("mean_departure_delay"),
            F.try_divide(_flag(dep >= 15).cast("double"), F.count(dep).cast("double")).alias(
                "late_share"
            ),
        )
    )


def _flown_legs(valid: DataFrame) -> DataFrame:
    return valid.where(
        ~_is("cancelled", 1) & F.col("tail_number").isNotNull() & (F.col("tail_number") != "")
    )


def aircraft_daily_utilization(valid: DataFrame) -> DataFrame:
    return (
        _flown_legs(valid)
        .groupBy("tail_number", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.coalesce(F.sum(F.col("elapsed_time").cast("long")), F.lit(0)).cast("long").alias(
                "block_minutes"
            ),
        )
    )


def previous_legs(valid: DataFrame, carry: list[str]) -> DataFrame:
    """Flown legs that have an earlier leg of the same aircraft that day, with `prev_<col>` of it.

    Versions are first reduced to one per flight key, and legs are ordered by
    scheduled departure, flight number and origin.
    """
    day = Window.partitionBy("tail_number", "flight_date").orderBy("scheduled_departure", "flight_number", "origin_airport")
    previous = [F.lag(c).over(day).alias(f"prev_{c}") for c in carry]
    tasks = tasks_for(valid)
    legs = _flown_legs(latest_versions(valid, tasks=tasks)).repartition(*tasks, "tail_number", "flight_date")
    return legs.select("*", F.row_number().over(day).alias("_place"), *previous).where("_place > 1").drop("_place")


def aircraft_delay_propagation(valid: DataFrame) -> DataFrame:
    """How often a late inbound leg is followed by a late departure of the same aircraft that day."""
    paired = previous_legs(valid, ["arrival_delay"])
    late_in = F.coalesce(F.col("prev_arrival_delay") >= 15, F.lit(False))
    late_out = F.coalesce(F.col("departure_delay") >= 15, F.lit(False))
    return paired.groupBy("airline").agg(
        F.count(F.lit(1)).alias("pairs"),
        _flag(late_in).alias("late_inbound"),
        _flag(late_in & late_out).alias("late_both"),
    )


def _clock_minutes(text: Column) -> Column:
    """Minutes after midnight of an HHMM text (2400 is midnight), null unless four ASCII digits."""
    ok = text.rlike(r"^[0-9]{4}$")
    minutes = F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 3, 2).cast("int")
    return F.when(ok, minutes % F.lit(1440))


def _gap(later: Column, earlier: Column) -> Column:
    """Minutes from one local clock time to a later one, wrapping past midnight."""
    return (later - earlier + F.lit(1440)) % F.lit(1440)


TURN_SHORT_MINUTES = 30


def airport_turnaround_minutes(valid: DataFrame) -> DataFrame:
    """Ground time between an aircraft's arrival at an airport and its next departure from it.

    A turn is a leg whose previous leg that day (same aircraft) arrived at
    the airport it departs from.  Both clock times are local to that
    airport, so their difference needs no time zone; a turn past midnight
    wraps.  Per airport: turns, mean scheduled and actual ground minutes,
    and turns shorter than 30 minutes on the ground.
    """
    paired = previous_legs(valid, ["destination_airport", "scheduled_arrival", "arrival_time"]).where(
        F.col("prev_destination_airport") == F.col("origin_airport")
    )
    scheduled = _gap(_clock_minutes(F.col("scheduled_departure")), _clock_minutes(F.col("prev_scheduled_arrival")))
    actual = _gap(_clock_minutes(F.col("departure_time")), _clock_minutes(F.col("prev_arrival_time")))
    return paired.groupBy(F.col("origin_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg(scheduled).alias("mean_scheduled_minutes"),
        F.avg(actual).alias("mean_actual_minutes"),
        _flag(F.coalesce(actual < TURN_SHORT_MINUTES, F.lit(False))).alias("short_turns"),
    )


def airline_delay_cause_trend(valid: DataFrame) -> DataFrame:
    """Per airline, month and cause: flights that cause delayed and its minutes."""
    per = valid.groupBy(
        code("airline").alias("airline"),
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
    ).agg(
        *[_flag(zero_if_null(c) > 0).alias(f"{c}_n") for c in CAUSE_COLUMNS],
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(c) for c in CAUSE_COLUMNS],
    )
    triples = ", ".join(f"'{c.upper()}', `{c}_n`, `{c}`" for c in CAUSE_COLUMNS)
    long = per.selectExpr(
        "airline", "year", "month", f"stack({len(CAUSE_COLUMNS)}, {triples}) AS (reason, flights, minutes)"
    )
    return long.select(
        "airline", "year", "month", "reason", F.col("flights").cast("long"), F.col("minutes").cast("long")
    )


def taxi_out_by_airport(valid: DataFrame) -> DataFrame:
    return (
        valid.where(F.col("taxi_out").isNotNull())
        .groupBy(code("origin_airport").alias("origin_airport"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("taxi_out").alias("mean_taxi_out"),
            F.max("taxi_out").alias("max_taxi_out"),
        )
    )


def airline_airport_month_cube(valid: DataFrame) -> DataFrame:
    """Counts per (airline, airport, month) with airline, airport and grand subtotals.

    The fine grain is aggregated first; the grouping sets then run over that
    small table.
    """
    fine = valid.groupBy(
        code("airline").alias("airline"),
        code("origin_airport").alias("airport"),
        F.date_format("flight_date", "yyyy-MM").alias("month"),
    ).agg(F.count(F.lit(1)).alias("flights"))
    sets = fine.groupingSets(
        [["airline", "airport", "month"], ["airline"], ["airport"], []],
        "airline",
        "airport",
        "month",
    ).agg(F.sum("flights").cast("long").alias("flights"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, "airline_airport_month")
        .when(F.col("_g") == 3, "airline")
        .when(F.col("_g") == 5, "airport")
        .otherwise("total")
    )
    return sets.select(level.alias("level"), "airline", "airport", "month", "flights")


def _departures_per_origin(valid: DataFrame) -> DataFrame:
    return valid.groupBy(code("origin_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("count")
    )


def state_departures(valid: DataFrame, airports: DataFrame) -> DataFrame:
    dims = airports.select("iata_code", "state").dropDuplicates()
    per = _departures_per_origin(valid)
    return (
        per.join(dims, per["airport"] == dims["iata_code"], "left")
        .groupBy("state")
        .agg(F.sum("count").cast("long").alias("departures"))
    )


def great_circle_distance_check(valid: DataFrame, airports: DataFrame) -> DataFrame:
    routes = (
        valid.where(F.col("distance").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"))
    )
    coords = (
        airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("iata_code", "latitude", "longitude")
        .dropDuplicates()
    )
    o = coords.select(
        F.col("iata_code").alias("o_code"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon")
    )
    d = coords.select(
        F.col("iata_code").alias("d_code"), F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon")
    )
    j = routes.join(o, routes["origin_airport"] == o["o_code"]).join(
        d, routes["destination_airport"] == d["d_code"]
    )
    miles = haversine_miles(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon"))
    return j.select(
        "origin_airport",
        "destination_airport",
        "min_distance",
        "max_distance",
        miles.alias("computed_miles"),
    ).withColumn(
        "relative_gap",
        F.when(
            F.col("computed_miles") != 0,
            (F.col("max_distance") - F.col("computed_miles")) / F.col("computed_miles"),
        ),
    )


def airline_scorecard(valid: DataFrame, airlines: DataFrame) -> DataFrame:
    arrived = (
        F.col("arrival_delay").isNotNull() & ~_is("cancelled", 1) & ~_is("diverted", 1)
    )
    per = valid.groupBy(code("airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"),
        _flag(_is("cancelled", 1)).alias("n_cancelled"),
        _flag(_is("diverted", 1)).alias("n_diverted"),
        _flag(arrived).alias("arrived"),
        _flag(arrived & (F.col("arrival_delay") < 15)).alias("on_time"),
        F.sum(F.when(arrived, F.col("arrival_delay").cast("long"))).alias("arrival_sum"),
    )
    names = airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name")).dropDuplicates(
        ["iata_code"]
    )
    j = per.join(names, per["airline"] == names["iata_code"], "left")
    return j.select(
        "airline",
        "airline_name",
        "flights",
        (F.col("n_cancelled") / F.col("flights")).alias("cancel_rate"),
        (F.col("n_diverted") / F.col("flights")).alias("divert_rate"),
        F.try_divide(F.col("on_time").cast("double"), F.col("arrived").cast("double")).alias("on_time_rate"),
        F.try_divide(F.col("arrival_sum").cast("double"), F.col("arrived").cast("double")).alias(
            "mean_arrival_delay"
        ),
    )


def distinct_tails_per_airline(valid: DataFrame) -> DataFrame:
    """Exact distinct aircraft per airline.

    Spark plans the distinct count as an aggregate on (airline, tail) first,
    so a large airline is spread over its tails before the final count.
    """
    return (
        valid.where(F.col("tail_number").isNotNull() & (F.col("tail_number") != ""))
        .groupBy(code("airline").alias("airline"))
        .agg(F.count_distinct("tail_number").alias("tails"), F.count(F.lit(1)).alias("flights"))
    )


def airport_report_with_names(valid: DataFrame, airports: DataFrame) -> DataFrame:
    dims = airports.select(
        "iata_code", F.col("airport").alias("airport_name"), "city", "state"
    ).dropDuplicates()
    per = _departures_per_origin(valid)
    return per.join(dims, per["airport"] == dims["iata_code"], "left").select(
        "airport", "airport_name", "city", "state", "count"
    )


def airline_report_with_names(operated: DataFrame, airlines: DataFrame) -> DataFrame:
    names = airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name")).dropDuplicates(
        ["iata_code"]
    )
    return operated.join(names, operated["airline"] == names["iata_code"], "left").select(
        "airline", "airline_name", "count"
    )


def top_airlines_per_airport(credits: DataFrame, n: int = 3) -> DataFrame:
    """Top n airlines per airport from (airline, airport, count) credits.

    The per-airport window sees at most one row per airline.
    """
    ranked = top_per_group(credits, ["airport"], "count", ["airline"], n)
    return ranked.select("airport", "rank", "airline", "count")


def _route_groups() -> list[Column]:
    return [code("origin_airport").alias("origin_airport"), code("destination_airport").alias("destination_airport")]


def route_flight_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(*_route_groups()).agg(
        F.count(F.lit(1)).alias("flights"),
        _flag(_is("cancelled", 1)).alias("cancelled"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
    )


def route_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(*_route_groups()).agg(F.count(F.lit(1)).alias("flights"))


def busiest_routes_top_n(valid: DataFrame, n: int = 20) -> DataFrame:
    best = ranked_top_n(
        route_counts(valid), "flights", ["origin_airport", "destination_airport"], "desc", n
    )
    return best.select("rank", "origin_airport", "destination_airport", "flights")


def _arrived() -> Column:
    return ~_is("cancelled", 1) & ~_is("diverted", 1) & F.col("arrival_delay").isNotNull()


def monthly_airline_on_time_rate(valid: DataFrame) -> DataFrame:
    per = (
        valid.where(_arrived())
        .groupBy(
            code("airline").alias("airline"),
            F.year("flight_date").alias("year"),
            F.month("flight_date").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("arrived"), _flag(F.col("arrival_delay") < 15).alias("on_time"))
    )
    return per.withColumn("rate", F.col("on_time") / F.col("arrived"))


def daily_airport_departures(valid: DataFrame) -> DataFrame:
    return valid.groupBy(code("origin_airport").alias("origin_airport"), "flight_date").agg(
        F.count(F.lit(1)).alias("departures"), _flag(_is("cancelled", 1)).alias("cancelled")
    )


def rolling_7day_airport_delay(valid: DataFrame) -> DataFrame:
    """Trailing seven calendar days of departure delay per airport.

    Flights are reduced to one row per airport and day before the window, so
    the window partition of even the busiest airport holds one row per day.
    """
    daily = valid.groupBy(code("origin_airport").alias("origin_airport"), "flight_date").agg(
        F.count("departure_delay").alias("n"),
        F.sum(F.col("departure_delay").cast("long")).alias("s"),
    )
    w = (
        Window.partitionBy("origin_airport")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    n = F.sum("n").over(w)
    s = F.sum("s").over(w)
    return daily.select(
        "origin_airport",
        "flight_date",
        n.cast("long").alias("window_rows"),
        F.try_divide(s.cast("double"), n.cast("double")).alias("mean_departure_delay"),
    )


def cancellation_rate_by_airline_month(valid: DataFrame) -> DataFrame:
    per = valid.groupBy(
        code("airline").alias("airline"),
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("flights"), _flag(_is("cancelled", 1)).alias("cancelled"))
    return per.withColumn("rate", F.col("cancelled") / F.col("flights"))


def cancellation_reasons_by_month(valid: DataFrame) -> DataFrame:
    return (
        valid.where(_is("cancelled", 1))
        .groupBy(
            F.year("flight_date").alias("year"),
            F.month("flight_date").alias("month"),
            code("cancellation_reason").alias("cancellation_reason"),
        )
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )


def delay_cause_shares_by_airline(valid: DataFrame) -> DataFrame:
    per = valid.groupBy(code("airline").alias("airline")).agg(
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(c) for c in CAUSE_COLUMNS]
    )
    total = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    pairs = ", ".join(f"'{c.upper()}', `{c}`" for c in CAUSE_COLUMNS)
    long = per.withColumn("_total", total).selectExpr(
        "airline", "_total", f"stack({len(CAUSE_COLUMNS)}, {pairs}) AS (reason, minutes)"
    )
    return long.select(
        "airline",
        "reason",
        F.col("minutes").cast("long").alias("minutes"),
        percent_share(F.col("minutes"), F.col("_total")).alias("percent"),
    )


def airline_share_by_airport(valid: DataFrame) -> DataFrame:
    """Departure share of each airline at each origin.

    The per-airport window runs over the (airport, airline) aggregate, at most
    one row per airline.
    """
    per = valid.groupBy(
        code("origin_airport").alias("origin_airport"), code("airline").alias("airline")
    ).agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy("origin_airport"))
    return per.withColumn("share", F.col("departures") / total)


def departure_delay_histogram(valid: DataFrame) -> DataFrame:
    bucket = (F.floor(F.col("departure_delay") / F.lit(15)) * 15).cast("int")
    return (
        valid.where(F.col("departure_delay").isNotNull())
        .groupBy(code("airline").alias("airline"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def delay_cause_sum_check(valid: DataFrame) -> DataFrame:
    has = F.lit(False)
    for c in CAUSE_COLUMNS:
        has = has | F.col(c).isNotNull()
    total = sum((zero_if_null(c).cast("long") for c in CAUSE_COLUMNS[1:]), zero_if_null(CAUSE_COLUMNS[0]).cast("long"))
    mismatch = ~total.eqNullSafe(zero_if_null("arrival_delay").cast("long"))
    return (
        valid.where(has)
        .groupBy(code("airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("rows_with_causes"), _flag(mismatch).alias("mismatched"))
    )


def weekday_mismatch_audit(valid: DataFrame) -> DataFrame:
    actual = iso_weekday(F.col("flight_date"))
    return valid.where(F.col("day_of_week") != actual).select(
        "source_file",
        "loaded_at",
        "flight_date",
        "airline",
        "flight_number",
        "origin_airport",
        F.col("day_of_week").alias("stated_day"),
        actual.alias("actual_day"),
    )


def orphan_airport_codes(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport codes used by any flight row that the airport dimension lacks."""
    dep = raw.where(F.col("origin_airport").isNotNull()).groupBy(
        F.col("origin_airport").alias("code")
    ).agg(F.count(F.lit(1)).alias("departures"))
    arr = raw.where(F.col("destination_airport").isNotNull()).groupBy(
        F.col("destination_airport").alias("code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    used = dep.join(arr, "code", "full_outer")
    known = airports.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    return used.join(known, "code", "left_anti").select(
        "code",
        F.coalesce(F.col("departures"), F.lit(0)).cast("long").alias("departures"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals"),
    )


def orphan_airline_codes(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier codes the airline dimension lacks, and whether a trimmed upper-case form matches."""
    used = raw.where(F.col("airline").isNotNull()).groupBy(F.col("airline").alias("code")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = airlines.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    orphans = used.join(known, "code", "left_anti")
    norm = F.upper(F.regexp_replace(F.col("code"), r"^\s+|\s+$", ""))
    cand = orphans.withColumn("_norm", norm)
    k = known.select(F.col("code").alias("_known"))
    j = cand.join(k, cand["_norm"] == k["_known"], "left")
    return j.select(
        "code", F.col("rows").cast("long").alias("rows"), F.col("_known").isNotNull().alias("normalised_match")
    )


def file_quality_summary(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, invalid rows, repeated rows and load time range.

    Rows are first combined per distinct row (all columns), which is also how
    repeats are counted; the per-file totals then run over that aggregate.
    """
    from skytally.operators.cleaning import equal_rows_together, invalid_reason

    per_row = equal_rows_together(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(invalid_reason().isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias(
            "invalid_rows"
        ),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def route_delay_by_hour(valid: DataFrame) -> DataFrame:
    """Arrival performance per directed route and scheduled departure hour.

    flights: valid rows with a valid HHMM scheduled departure; arrived: those
    not cancelled or diverted with a known arrival delay; mean arrival delay
    and share arriving 15+ minutes late are over arrived flights.
    """
    arrived = ~_is("cancelled", 1) & ~_is("diverted", 1) & F.col("arrival_delay").isNotNull()
    return (
        valid.withColumn("hour", scheduled_hour())
        .where(F.col("hour").isNotNull())
        .groupBy(*_route_groups(), "hour")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _flag(arrived).alias("arrived"),
            F.avg(F.when(arrived, F.col("arrival_delay"))).alias("mean_arrival_delay"),
            F.try_divide(
                _flag(arrived & (F.col("arrival_delay") >= 15)).cast("double"), _flag(arrived).cast("double")
            ).alias("late_share"),
        )
    )
