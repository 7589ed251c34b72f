"""The six ranked reports, expressed as additive state.

Every report is a *finish* step over additive totals kept in one long table
(the report state: metric_name, airline, airport, day, reason, flights,
minutes).  Counts and sums add up across batches, so merging saved totals
with the totals of new flights gives the same report as one pass over all
flights; means and shares are only computed when a report is published.

Flights reach the state in two aggregations:

1. `batch_totals` groups valid flights by the few code columns the selected
   reports need and sums 17 flag and minute measures.  It is one scan with a
   map-side partial aggregate, so it shuffles one row per group and task, and
   a hot airport or airline cannot skew it.
2. `state_from_totals` reshapes those totals into state rows per report and
   sums them per key.  Its input is bounded by the number of code groups, not
   by the number of flights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.flights import code, percent_share, zero_if_null
from skytally.schema import (
    CAUSE_COLUMNS,
    DELAY_PERCENTS,
    DELAY_REASONS,
    FLIGHTS_BY_DAY_OF_WEEK,
    ON_TIME_AIRLINES,
    REPORT_NAMES,
    STATE_COLUMNS,
    STATE_KEYS,
    STATE_SCHEMA,
    TOP_AIRLINES_AND_AIRPORTS,
    TOP_AIRPORTS,
)

# Flight columns a report groups its totals by, with null codes as "".
_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "airline": lambda: code("airline"),
    "origin_airport": lambda: code("origin_airport"),
    "destination_airport": lambda: code("destination_airport"),
    "day_of_week": lambda: F.col("day_of_week"),
}


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _measures() -> list[Column]:
    """The additive measures every report is derived from."""
    measures = [
        F.count(F.lit(1)).alias("rows"),
        _count_if(zero_if_null("cancelled") == 0).alias("operated"),
        _count_if(zero_if_null("departure_delay") <= 0).alias("on_time"),
        F.sum(zero_if_null("arrival_delay").cast("long")).alias("arrival_minutes"),
    ]
    for c in CAUSE_COLUMNS:
        measures.append(_count_if(zero_if_null(c) > 0).alias(f"{c}_flights"))
        measures.append(F.sum(zero_if_null(c).cast("long")).alias(f"{c}_minutes"))
    measures.append(F.min("flight_date").alias("first_date"))
    measures.append(F.max("flight_date").alias("last_date"))
    return measures


def _state_rows(metric: str, df: DataFrame, **cols: Column) -> DataFrame:
    """Shape rows into the state layout: unused keys and measures are null."""
    typed = {
        "airline": "string",
        "airport": "string",
        "day": "int",
        "reason": "string",
        "flights": "long",
        "minutes": "long",
    }
    exprs = [F.lit(metric).alias("metric_name")]
    for name, dtype in typed.items():
        exprs.append((cols[name] if name in cols else F.lit(None)).cast(dtype).alias(name))
    return df.select(*exprs)


def _unpivot_causes(totals: DataFrame, suffix: str, value: str) -> DataFrame:
    """One row per (totals row, cause) holding that cause's measure."""
    pairs = ", ".join(f"'{c.upper()}', `{c}_{suffix}`" for c in CAUSE_COLUMNS)
    return totals.selectExpr(f"stack({len(CAUSE_COLUMNS)}, {pairs}) AS (reason, {value})")


def _airport_state(t: DataFrame) -> DataFrame:
    return _state_rows(TOP_AIRPORTS, t, airport=F.col("origin_airport"), flights=F.col("rows"))


def _airline_state(t: DataFrame) -> DataFrame:
    t = t.where(F.col("operated") > 0)
    return _state_rows(ON_TIME_AIRLINES, t, airline=F.col("airline"), flights=F.col("operated"))


def _airline_airport_state(t: DataFrame) -> DataFrame:
    t = t.where(F.col("on_time") > 0)
    ends = t.select(
        "airline",
        "on_time",
        F.explode(F.array(F.col("origin_airport"), F.col("destination_airport"))).alias("airport"),
    )
    return _state_rows(
        TOP_AIRLINES_AND_AIRPORTS,
        ends,
        airline=F.col("airline"),
        airport=F.col("airport"),
        flights=F.col("on_time"),
    )


def _weekday_state(t: DataFrame) -> DataFrame:
    return _state_rows(
        FLIGHTS_BY_DAY_OF_WEEK,
        t,
        day=F.col("day_of_week"),
        flights=F.col("rows"),
        minutes=F.col("arrival_minutes"),
    )


def _cause_count_state(t: DataFrame) -> DataFrame:
    rows = _unpivot_causes(t, "flights", "flights").where(F.col("flights") > 0)
    return _state_rows(DELAY_REASONS, rows, reason=F.col("reason"), flights=F.col("flights"))


def _cause_minutes_state(t: DataFrame) -> DataFrame:
    rows = _unpivot_causes(t, "minutes", "minutes")
    minutes = F.coalesce(F.col("minutes"), F.lit(0))
    return _state_rows(DELAY_PERCENTS, rows, reason=F.col("reason"), minutes=minutes)


def _count_report(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Counts per key; a saved null counts as 0, and a null airline or airport is the same key as ""."""

    def finish(state: DataFrame) -> DataFrame:
        keys = [code(k).alias(k) if k in ("airline", "airport") else F.col(k) for k in key]
        return state.groupBy(*keys).agg(F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("count"))

    return finish


def _weekday_report(state: DataFrame) -> DataFrame:
    totals = state.groupBy("day").agg(
        F.sum("minutes").alias("minutes"), F.sum("flights").alias("flights")
    )
    return totals.select(
        "day", F.try_divide(F.col("minutes").cast("double"), F.col("flights")).alias("delay")
    )


def _cause_share_report(state: DataFrame) -> DataFrame:
    spark = state.sparkSession
    minutes = state.groupBy("reason").agg(F.sum("minutes").alias("minutes"))
    # Always five rows: causes without saved minutes count 0.  The frame is
    # at most five rows, so the unpartitioned window is bounded.
    causes = spark.createDataFrame([(c.upper(),) for c in CAUSE_COLUMNS], "reason string")
    five = causes.join(minutes, "reason", "left").select(
        "reason", F.coalesce(F.col("minutes"), F.lit(0)).cast("long").alias("minutes")
    )
    total = F.sum("minutes").over(Window.partitionBy())
    return five.select("reason", percent_share(F.col("minutes"), total).alias("percent"))


@dataclass(frozen=True)
class Report:
    """A report: how flights add to its state and how the state becomes the report."""

    name: str
    keys: tuple[str, ...]
    measure: str
    measure_type: str
    dimensions: tuple[str, ...]
    to_state: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.measure]


REPORTS: dict[str, Report] = {
    TOP_AIRPORTS: Report(
        TOP_AIRPORTS, ("airport",), "count", "bigint",
        ("origin_airport",), _airport_state, _count_report(["airport"]),
    ),
    ON_TIME_AIRLINES: Report(
        ON_TIME_AIRLINES, ("airline",), "count", "bigint",
        ("airline",), _airline_state, _count_report(["airline"]),
    ),
    TOP_AIRLINES_AND_AIRPORTS: Report(
        TOP_AIRLINES_AND_AIRPORTS, ("airline", "airport"), "count", "bigint",
        ("airline", "origin_airport", "destination_airport"),
        _airline_airport_state, _count_report(["airline", "airport"]),
    ),
    FLIGHTS_BY_DAY_OF_WEEK: Report(
        FLIGHTS_BY_DAY_OF_WEEK, ("day",), "delay", "double",
        ("day_of_week",), _weekday_state, _weekday_report,
    ),
    DELAY_REASONS: Report(
        DELAY_REASONS, ("reason",), "count", "bigint",
        (), _cause_count_state, _count_report(["reason"]),
    ),
    DELAY_PERCENTS: Report(
        DELAY_PERCENTS, ("reason",), "percent", "double",
        (), _cause_minutes_state, _cause_share_report,
    ),
}


def report(name: str) -> Report:
    """Look up a report by its control-table name; unknown names fail."""
    try:
        return REPORTS[name]
    except KeyError:
        raise ValueError(f"unknown report {name!r}; known: {', '.join(REPORT_NAMES)}") from None


def dimensions_for(names: Iterable[str]) -> list[str]:
    """The union of code columns the named reports group by, in a fixed order."""
    wanted = {d for n in names for d in report(n).dimensions}
    return [d for d in _DIMENSIONS if d in wanted]


def batch_totals(valid: DataFrame, names: Iterable[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Additive measures of valid flights, grouped by the named reports' dimensions.

    `extra` adds grouping columns (the refresh job adds the batch segment).
    """
    dims = dimensions_for(names)
    groups = [*extra, *[_DIMENSIONS[d]().alias(d) for d in dims]]
    return valid.groupBy(*groups).agg(*_measures())


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def state_from_totals(totals: DataFrame, name: str) -> DataFrame:
    """State rows of one report from batch totals, one row per key."""
    r = report(name)
    return sum_state(r.to_state(totals))


def state_entries(names: Iterable[str]) -> Column:
    """What one row of batch totals adds to the state of the named reports, as an array of state rows.

    Unlike one `to_state` for each report, this reads the totals once and lets
    them carry further columns, such as the file they come from.
    """
    kinds = {f.name: f.dataType for f in STATE_SCHEMA.fields}

    def entry(name: str, **cols: Column) -> Column:
        cols["metric_name"] = F.lit(name)
        return F.struct(*[cols.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in STATE_COLUMNS])

    def ends(name: str) -> list[Column]:
        airports = (F.col("origin_airport"), F.col("destination_airport"))
        return [entry(name, airline=F.col("airline"), airport=a, flights=F.col("on_time")) for a in airports]

    def causes(name: str, measure: str) -> list[Column]:
        return [
            entry(name, reason=F.lit(c.upper()), **{measure: F.coalesce(F.col(f"{c}_{measure}"), F.lit(0))})
            for c in CAUSE_COLUMNS
        ]

    made = {
        TOP_AIRPORTS: lambda n: [entry(n, airport=F.col("origin_airport"), flights=F.col("rows"))],
        ON_TIME_AIRLINES: lambda n: [entry(n, airline=F.col("airline"), flights=F.col("operated"))],
        TOP_AIRLINES_AND_AIRPORTS: ends,
        FLIGHTS_BY_DAY_OF_WEEK: lambda n: [
            entry(n, day=F.col("day_of_week"), flights=F.col("rows"), minutes=F.col("arrival_minutes"))
        ],
        DELAY_REASONS: lambda n: causes(n, "flights"),
        DELAY_PERCENTS: lambda n: causes(n, "minutes"),
    }
    every = F.array(*[e for n in names for e in made[report(n).name](n)])
    return F.filter(every, lambda e: e["flights"].isNull() | (e["flights"] > 0))


def sum_state(state: DataFrame) -> DataFrame:
    """Sum state rows per report and key; null keys are equal to each other."""
    return state.groupBy("metric_name", *STATE_KEYS).agg(
        F.sum("flights").cast("long").alias("flights"),
        F.sum("minutes").cast("long").alias("minutes"),
    ).select(*STATE_COLUMNS)


def state_from_flights(valid: DataFrame, names: Iterable[str] = REPORT_NAMES) -> DataFrame:
    """State of the named reports over the given valid flights."""
    names = list(names)
    totals = batch_totals(valid, names)
    parts = [report(n).to_state(totals) for n in names]
    return sum_state(reduce(DataFrame.unionByName, parts))


def finish_report(state: DataFrame, name: str) -> DataFrame:
    """The published report of `name` from its state rows (other reports' rows are ignored)."""
    r = report(name)
    rows = state.where(F.col("metric_name") == F.lit(name))
    return r.finish(rows).select(*r.columns)


def report_values(state: DataFrame, names: Iterable[str] = REPORT_NAMES) -> DataFrame:
    """The named reports in long form (metric_name, keys, value) from additive state."""
    kinds = {"airline": "string", "airport": "string", "day": "int", "reason": "string"}
    parts = []
    for name in names:
        r = report(name)
        keys = [(F.col(k) if k in r.keys else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()]
        value = F.col(r.measure).cast("double").alias("value")
        parts.append(finish_report(state, name).select(F.lit(name).alias("metric_name"), *keys, value))
    return reduce(DataFrame.unionByName, parts)


def report_from_flights(valid: DataFrame, name: str) -> DataFrame:
    """A report recomputed over all the given valid flights.

    The report's own grouping sums the state rows, so they are not summed
    per key first: one exchange for the batch totals, and at most one more
    over those (small) totals.
    """
    r = report(name)
    return r.finish(r.to_state(batch_totals(valid, [name]))).select(*r.columns)


def cause_minutes(valid: DataFrame) -> DataFrame:
    """Total minutes per delay cause: always five rows, 0 when nothing."""
    state = state_from_flights(valid, [DELAY_PERCENTS]).where(
        F.col("metric_name") == DELAY_PERCENTS
    )
    spark = valid.sparkSession
    causes = spark.createDataFrame([(c.upper(),) for c in CAUSE_COLUMNS], "reason string")
    return causes.join(state.select("reason", "minutes"), "reason", "left").select(
        "reason", F.coalesce(F.col("minutes"), F.lit(0)).cast("long").alias("minutes")
    )


def cause_events(valid: DataFrame) -> DataFrame:
    """One row per valid flight and cause with positive minutes."""
    pairs = ", ".join(f"'{c.upper()}', `{c}`" for c in CAUSE_COLUMNS)
    return valid.selectExpr(
        "flight_date",
        "airline",
        "flight_number",
        "origin_airport",
        f"stack({len(CAUSE_COLUMNS)}, {pairs}) AS (reason, minutes)",
    ).where(F.col("minutes") > 0)


# Named building blocks of the report jobs, for use on their own.


def filter_after_watermark(valid: DataFrame, watermark) -> DataFrame:
    """Flights dated strictly after a report's watermark: the batch its next refresh adds."""
    return valid.where(F.col("flight_date") > F.lit(watermark))


def filter_not_cancelled(valid: DataFrame) -> DataFrame:
    """Flights that were not cancelled (null counts as not cancelled); diverted flights stay."""
    return valid.where(zero_if_null("cancelled") == 0)


def filter_on_time_departure(valid: DataFrame) -> DataFrame:
    """Flights that left on time: departure delay at most 0, a blank delay counting as 0."""
    return valid.where(zero_if_null("departure_delay") <= 0)


def explode_endpoints(flights: DataFrame) -> DataFrame:
    """Two rows per flight, (airline, origin) and (airline, destination); equal ends give two rows."""
    return flights.select(
        code("airline").alias("airline"),
        F.explode(F.array(code("origin_airport"), code("destination_airport"))).alias("airport"),
    )


def unpivot_delay_causes(flights: DataFrame, positive_only: bool = True) -> DataFrame:
    """One (reason, minutes) row per flight and delay cause, keeping positive minutes by default."""
    pairs = ", ".join(f"'{c.upper()}', `{c}`" for c in CAUSE_COLUMNS)
    rows = flights.selectExpr(f"stack({len(CAUSE_COLUMNS)}, {pairs}) AS (reason, minutes)")
    return rows.where(F.col("minutes") > 0) if positive_only else rows


def batch_date_range(batch: DataFrame) -> DataFrame:
    """First and last flight date of a batch, with its size; null dates for an empty batch."""
    return batch.agg(
        F.min("flight_date").alias("date_from"),
        F.max("flight_date").alias("date_to"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_state(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Saved totals plus the totals of new flights, summed per report and key."""
    return sum_state(saved.select(*STATE_COLUMNS).unionByName(fresh.select(*STATE_COLUMNS)))


def add_totals(saved: DataFrame, fresh: DataFrame, names: Sequence[str]) -> DataFrame:
    """Saved totals of the named reports plus fresh ones, one row per key.

    A null measure counts as 0 where the report uses it and stays null where
    it does not.  A null code is the same key as "" in reports keyed by it.
    """
    name = F.col("metric_name")

    def key(column: str) -> Column:
        keyed = [n for n in names if column in report(n).keys]
        return F.when(name.isin(keyed), F.coalesce(F.col(column), F.lit(""))).otherwise(F.col(column))

    def total(column: str, used: Column) -> Column:
        return F.when(F.first(used), F.coalesce(F.sum(column), F.lit(0))).cast("long").alias(column)

    both = saved.select(*STATE_COLUMNS).unionByName(fresh.select(*STATE_COLUMNS)).where(name.isin(list(names)))
    return (
        both.withColumns({c: key(c) for c in ("airline", "airport")})
        .groupBy("metric_name", *STATE_KEYS)
        .agg(
            total("flights", name != DELAY_PERCENTS),
            total("minutes", name.isin(DELAY_PERCENTS, FLIGHTS_BY_DAY_OF_WEEK)),
        )
        .select(*STATE_COLUMNS)
    )


def zero_cause_minutes(spark: SparkSession) -> DataFrame:
    """State rows that give every delay cause 0 minutes."""
    return spark.createDataFrame(
        [(DELAY_PERCENTS, None, None, None, c.upper(), None, 0) for c in CAUSE_COLUMNS],
        "metric_name string, airline string, airport string, day int, reason string, "
        "flights long, minutes long",
    )
