"""Reports that follow corrected flights, and reports as they stood at an earlier time.

A flight may be delivered again with other figures.  Saved totals then hold
what its earlier version added.  A refresh with corrections takes that back
and adds the newest version instead, so each flight counts once, as it is
known now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.flights import code
from skytally.operators.cleaning import valid_flights, versions_as_of
from skytally.operators.reports import add_totals, batch_totals, state_entries, zero_cause_minutes
from skytally.plans import storage
from skytally.plans.refresh import check_store, publish_reports, read_store
from skytally.schema import (
    CAUSE_COLUMNS,
    DELAY_PERCENTS,
    FLIGHTS_BY_DAY_OF_WEEK,
    REPORT_NAMES,
    STATE_COLUMNS,
    STATE_KEYS,
    STORE_COLUMNS,
    STORE_SCHEMA,
)
from skytally.session import tasks_for

NEVER, EVER = dt.date(1, 1, 1), dt.date(9999, 12, 31)
_COUNTED = "metric_name string, loaded_before long, date_to date"


def day_after(day: dt.date) -> int:
    """Microseconds from 1970 to 00:00 UTC of the day after."""
    return (day.toordinal() + 1 - dt.date(1970, 1, 1).toordinal()) * 86_400_000_000


def corrected_totals(valid: DataFrame, saved: DataFrame, counted: Mapping[str, tuple[int, dt.date]]) -> DataFrame:
    """Saved totals with each flight's counted version replaced by its newest, in the state's layout.

    `counted` tells for each report what its saved totals hold: flights dated
    up to a date, in the newest version loaded before a time (in
    microseconds).  Only flights with something new are gathered: a version
    loaded since then, or a date not counted before.
    """
    names = list(counted)
    cuts = sorted({cut for cut, _ in counted.values()})
    new = (F.unix_micros("loaded_at") >= cuts[0]) | (F.col("flight_date") > min(day for _, day in counted.values()))
    key = {"_airline": code("airline"), "_origin": code("origin_airport")}
    flight = ["flight_date", "flight_number", *key]
    changed = valid.where(new).withColumns(key).select(*flight).distinct()
    versions = versions_as_of(valid.withColumns(key).join(changed, flight, "left_semi"), cuts, tasks_for(valid), once=True)

    def sign(cut: int, day: dt.date) -> Column:
        at = cuts.index(cut)
        before = (F.col("since") <= at) & (F.col("until") > at) & (F.col("flight_date") <= F.lit(day))
        return (F.col("until") > len(cuts)).cast("int") - before.cast("int")

    signs = F.array(*[sign(*counted[n]) for n in names])
    moved = versions.withColumn("signs", signs).where(F.exists("signs", lambda s: s != 0))
    entries = batch_totals(moved, names, extra=[F.col("signs")]).select("signs", F.inline(state_entries(names)))
    times = F.element_at("signs", F.array_position(F.lit(names), F.col("metric_name")).cast("int"))
    fresh = entries.where(times != 0).withColumns({c: F.col(c) * times for c in ("flights", "minutes")})
    if DELAY_PERCENTS in names:
        fresh = fresh.select(*STATE_COLUMNS).unionByName(zero_cause_minutes(valid.sparkSession))
    causes = F.col("metric_name").eqNullSafe(DELAY_PERCENTS) & F.col("reason").isin([c.upper() for c in CAUSE_COLUMNS])
    return add_totals(saved, fresh, names).where(causes | (F.col("flights") != 0) | (F.col("minutes") != 0))


def refresh_with_corrections(
    spark: SparkSession,
    flights: DataFrame,
    store: DataFrame,
    state: DataFrame,
    root: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Refresh all reports of the control table so that corrected flights replace their earlier versions.

    `state` and the dates of `store` count on the first run under `root`: the
    totals then hold flights up to `date_to`, loaded by the end of the day
    `date`.  Later runs go on from the newest version under `root`, which
    holds every flight loaded until then.  Returns the new totals.
    """
    settings = read_store(store)
    check_store(settings)
    valid = valid_flights(flights)
    through, first, last = valid.agg(F.max(F.unix_micros("loaded_at")), F.min("flight_date"), F.max("flight_date")).first()

    def build(earlier: list[str], version: str) -> None:
        counted = {r.metric_name: (day_after(r.date or NEVER), r.date_to or NEVER) for r in settings}
        saved = state
        if earlier:
            base = f"{root}/versions/{earlier[-1]}"
            saved = spark.read.parquet(f"{base}/state")
            found = spark.read.schema(_COUNTED).parquet(f"{base}/counted").collect()
            counted |= {r["metric_name"]: (r["loaded_before"], r["date_to"]) for r in found if r["metric_name"] in counted}
        base = f"{root}/versions/{version}"
        until = max([c for c, _ in counted.values()] if through is None else [through + 1])
        corrected_totals(valid.where(F.unix_micros("loaded_at") < until), saved, counted).write.parquet(f"{base}/state")
        today = run_date or dt.datetime.now(dt.timezone.utc).date()
        rows = [(r.metric_name, r.top, r.order, today, first, last, r.path, r.path_all) for r in settings]
        publish_reports(spark.read.parquet(f"{base}/state"), settings, base)
        spark.createDataFrame(rows, STORE_SCHEMA).select(*STORE_COLUMNS).coalesce(1).write.parquet(f"{base}/store")
        spark.createDataFrame([(r.metric_name, until, EVER) for r in settings], _COUNTED).coalesce(1).write.parquet(f"{base}/counted")

    version = storage.commit_next(spark, f"{root}/log", build)
    return spark.read.parquet(f"{root}/versions/{version}/state").select(*STATE_COLUMNS)


def reports_as_known(valid: DataFrame, at: int, date_to: dt.date) -> DataFrame:
    """Totals of all reports over flights up to `date_to`: as loaded by the time `at`, and as known now.

    `at` is in microseconds since 1970.  One row per key found on either side;
    a side without it has 0.
    """
    versions = versions_as_of(valid.where(F.col("flight_date") <= F.lit(date_to)), [at + 1])
    sides = {"then": F.col("since") == 0, "now": F.col("until") > 1}
    totals = batch_totals(versions, REPORT_NAMES, extra=[c.alias(n) for n, c in sides.items()])
    entries = totals.select(*sides, F.inline(state_entries(REPORT_NAMES)))
    causes = zero_cause_minutes(valid.sparkSession).select(F.lit(False).alias("then"), F.lit(False).alias("now"), "*")
    used = {
        "flights": F.col("metric_name") != DELAY_PERCENTS,
        "minutes": F.col("metric_name").isin(DELAY_PERCENTS, FLIGHTS_BY_DAY_OF_WEEK),
    }
    found = entries.where("then or now").unionByName(causes).groupBy("metric_name", *STATE_KEYS).agg(
        *[F.sum(F.when(F.col(s), F.col(m)).otherwise(0)).cast("long").alias(f"{s}_{m}") for m in used for s in sides]
    )
    return found.withColumns({f"{s}_{m}": F.when(used[m], F.col(f"{s}_{m}")) for m in used for s in sides})
