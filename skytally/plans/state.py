"""Jobs over saved report totals: pending batches, rebuild, reconcile, publish, checks.

All of them read the flights at most once.  Per-report conditions that
differ only by watermark are folded into one scan, either as conditional
aggregates of a single global aggregate or by tagging each flight with its
watermark segment (see `skytally.plans.refresh`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.ranking import ranked_top_n
from skytally.operators.reports import (
    REPORTS,
    add_totals,
    batch_totals,
    finish_report,
    report,
    sum_state,
    zero_cause_minutes,
)
from skytally.plans import storage
from skytally.plans.refresh import StoreRow, check_store, read_store, report_location, run_concurrently
from skytally.session import materialize
from skytally.schema import (
    CAUSE_COLUMNS,
    DELAY_PERCENTS,
    FLIGHTS_BY_DAY_OF_WEEK,
    REPORT_NAMES,
    STATE_COLUMNS,
    STATE_KEYS,
)

_FLOOR = dt.date(1, 1, 1)


def segment_of(marks: Sequence[dt.date]) -> Column:
    """Number of the sorted watermarks that lie strictly before flight_date."""
    terms = [F.when(F.col("flight_date") > F.lit(m), 1).otherwise(0) for m in marks]
    return reduce(lambda a, b: a + b, terms, F.lit(0)).alias("segment")


def _per_report_rows(spark: SparkSession, names: Sequence[str], one_row: DataFrame, cols) -> DataFrame:
    """Unpivot a one-row aggregate with columns `<i>_<measure>` into one row per report."""
    stack = ", ".join(
        f"'{n}', " + ", ".join(f"`{i}_{c}`" for c in cols) for i, n in enumerate(names)
    )
    return one_row.selectExpr(f"stack({len(names)}, {stack}) AS (metric_name, {', '.join(cols)})")


def pending_counts(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Per report: valid flights after its watermark, with their first and last date."""
    rows = read_store(store)
    oldest = min((r.date_to or _FLOOR for r in rows), default=_FLOOR)
    # Coarse bound the Parquet reader can use, then the exact one.
    valid = valid.where(F.col("year") >= F.lit(oldest.year)).where(F.col("flight_date") > F.lit(oldest))
    aggs = []
    for i, r in enumerate(rows):
        cond = F.col("flight_date") > F.lit(r.date_to or _FLOOR)
        aggs += [
            F.count(F.when(cond, 1)).cast("long").alias(f"{i}_pending_rows"),
            F.min(F.when(cond, F.col("flight_date"))).alias(f"{i}_date_from"),
            F.max(F.when(cond, F.col("flight_date"))).alias(f"{i}_date_to"),
        ]
    one = valid.agg(*aggs)
    return _per_report_rows(
        valid.sparkSession, [r.metric_name for r in rows], one, ["pending_rows", "date_from", "date_to"]
    )


def _is_late(row: StoreRow) -> Column:
    """Whether a flight is dated up to the report's watermark but was loaded after its last run day."""
    after_run = dt.datetime.combine((row.date or _FLOOR) + dt.timedelta(days=1), dt.time())
    cutoff = int(after_run.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    return (F.col("flight_date") <= F.lit(row.date_to or _FLOOR)) & (
        F.unix_micros(F.col("loaded_at")) >= F.lit(cutoff)
    )


def late_rows(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Per report: rows dated on or before its watermark but loaded after its last run day."""
    rows = read_store(store)
    newest = max((r.date_to or _FLOOR for r in rows), default=_FLOOR)
    first_run = min((r.date or _FLOOR for r in rows), default=_FLOOR)
    first_cut = dt.datetime.combine(first_run + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    # Coarse bounds the Parquet reader can use (flight year, load time), then the exact ones.
    valid = valid.where(F.col("year") <= F.lit(newest.year)).where(
        F.col("loaded_at") >= F.lit(first_cut)
    )
    aggs = []
    for i, r in enumerate(rows):
        cond = _is_late(r)
        aggs += [
            F.count(F.when(cond, 1)).cast("long").alias(f"{i}_late_rows"),
            F.min(F.when(cond, F.col("flight_date"))).alias(f"{i}_first_flight_date"),
            F.max(F.when(cond, F.col("flight_date"))).alias(f"{i}_last_flight_date"),
        ]
    one = valid.agg(*aggs)
    return _per_report_rows(
        valid.sparkSession,
        [r.metric_name for r in rows],
        one,
        ["late_rows", "first_flight_date", "last_flight_date"],
    )


def totals_up_to(valid: DataFrame, rows: Sequence[StoreRow]) -> DataFrame:
    """Batch totals of all reports from one scan of the flights up to the newest watermark."""
    marks = sorted({r.date_to or _FLOOR for r in rows})
    upto = valid.where(F.col("year") <= F.lit(marks[-1].year)).where(F.col("flight_date") <= F.lit(marks[-1]))
    return batch_totals(upto, [r.metric_name for r in rows], extra=[segment_of(marks)])


def rebuild_state(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Every report's totals over valid flights dated on or before its watermark."""
    rows = [r for r in read_store(store) if r.metric_name in REPORTS]
    spark = valid.sparkSession
    index = {m: i + 1 for i, m in enumerate(sorted({r.date_to or _FLOOR for r in rows}))}
    # Saved once: every report reads these totals, none reads the flights again.
    totals = materialize(totals_up_to(valid, rows))
    parts = []
    for r in rows:
        mine = totals.where(F.col("segment") < F.lit(index[r.date_to or _FLOOR]))
        parts.append(report(r.metric_name).to_state(mine))
        if r.metric_name == DELAY_PERCENTS:
            parts.append(zero_cause_minutes(spark))
    return sum_state(reduce(DataFrame.unionByName, parts))


def absorb_late(valid: DataFrame, saved: DataFrame, store: DataFrame) -> DataFrame:
    """Saved totals plus the flights that refreshes skip for good.

    Those are dated up to a report's watermark but were loaded after the day
    of its last run.  One scan serves all reports: each flight carries a bit
    for every report that missed it.
    """
    rows = [r for r in read_store(store) if r.metric_name in REPORTS]
    missed = F.lit(0)
    for i, r in enumerate(rows):
        missed += F.when(_is_late(r), 1 << i).otherwise(0)
    names = [r.metric_name for r in rows]
    late = valid.withColumn("missed", missed).where("missed > 0")
    totals = materialize(batch_totals(late, names, extra=[F.col("missed")]))
    parts = [zero_cause_minutes(valid.sparkSession)]
    for i, r in enumerate(rows):
        mine = totals.where(F.col("missed").bitwiseAND(1 << i) != 0)
        parts.append(report(r.metric_name).to_state(mine))
    return add_totals(saved, reduce(DataFrame.unionByName, parts), names)


def committed_versions(versions: DataFrame, *wanted: int) -> list[tuple[int, dt.date]]:
    """(version, date_to) of the wanted versions, or of the two newest committed ones, newest first.

    Fails when a wanted version is unknown or was never committed.
    """
    done = (
        versions.where("committed_at is not null and version is not null")
        .groupBy("version")
        .agg(F.max("date_to").alias("date_to"))
    )
    if wanted:
        done = done.where(F.col("version").isin(list(wanted)))
    found = [tuple(r) for r in done.orderBy(F.col("version").desc()).limit(2).collect()]
    missing = set(wanted) - {v for v, _ in found}
    if missing:
        raise ValueError(f"not committed: version {', '.join(map(str, sorted(missing)))}")
    return found


def replay(valid: DataFrame, saved_versions: DataFrame, base: int, date_to: dt.date) -> DataFrame:
    """Totals of version `base` plus all flights dated after its `date_to`."""
    after = valid.where(F.col("year") >= F.lit(date_to.year)).where(F.col("flight_date") > F.lit(date_to))
    totals = materialize(batch_totals(after, REPORT_NAMES))
    parts = [zero_cause_minutes(valid.sparkSession), *(report(n).to_state(totals) for n in REPORT_NAMES)]
    saved = saved_versions.where(F.col("version") == base)
    return add_totals(saved, reduce(DataFrame.unionByName, parts), REPORT_NAMES)


def drift(saved_versions: DataFrame, old: int, new: int) -> DataFrame:
    """How each report's totals moved from version `old` to version `new`, one row per key of either."""
    of = F.col("version")

    def total(column: str, version: int) -> Column:
        return F.sum(F.when(of == version, F.col(column))).cast("long")

    def change(column: str) -> Column:
        before, after = F.col(f"old_{column}"), F.col(f"new_{column}")
        moved = F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))
        return F.when(before.isNotNull() | after.isNotNull(), moved).alias(f"{column}_change")

    both = saved_versions.where(of.isin(old, new)).groupBy("metric_name", *STATE_KEYS).agg(
        F.max(of == old).alias("was"),
        F.max(of == new).alias("is"),
        *[total(c, v).alias(f"{n}_{c}") for c in ("flights", "minutes") for n, v in (("old", old), ("new", new))],
    )
    return both.select(
        "metric_name",
        *STATE_KEYS,
        F.lit(old).cast("long").alias("old_version"),
        F.lit(new).cast("long").alias("new_version"),
        F.when(~F.col("was"), "added").when(~F.col("is"), "removed").otherwise("kept").alias("status"),
        "old_flights", "new_flights", change("flights"), "old_minutes", "new_minutes", change("minutes"),
    )


_NULL_SAFE_KEYS = ["metric_name", *STATE_KEYS]


def _join_null_safe(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in _NULL_SAFE_KEYS]
    )
    return l.join(r, cond, how)


def reconcile(saved: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare saved totals with rebuilt ones per report and key."""
    s = sum_state(saved.select(*STATE_COLUMNS)).withColumn("_in", F.lit(True))
    b = rebuilt.withColumn("_in", F.lit(True))
    j = _join_null_safe(s, b, "full_outer")
    keys = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in _NULL_SAFE_KEYS]
    status = (
        F.when(F.col("r._in").isNull(), "only_saved")
        .when(F.col("l._in").isNull(), "only_rebuilt")
        .when(
            F.col("l.flights").eqNullSafe(F.col("r.flights"))
            & F.col("l.minutes").eqNullSafe(F.col("r.minutes")),
            "match",
        )
        .otherwise("differs")
    )
    return j.select(
        *keys,
        F.col("l.flights").alias("saved_flights"),
        F.col("r.flights").alias("rebuilt_flights"),
        F.col("l.minutes").alias("saved_minutes"),
        F.col("r.minutes").alias("rebuilt_minutes"),
        status.alias("status"),
    )


def _value(name: str, rows: DataFrame) -> DataFrame:
    """Long-form report values from summed state rows of one report."""
    if name == FLIGHTS_BY_DAY_OF_WEEK:
        value = F.try_divide(F.col("minutes").cast("double"), F.col("flights").cast("double"))
        return rows.withColumn("value", F.when(F.col("flights") != 0, value))
    if name == DELAY_PERCENTS:
        from skytally.functions.flights import percent_share

        # At most one row per cause, so the report-wide total is a bounded window.
        total = F.sum("minutes").over(Window.partitionBy("metric_name"))
        return rows.withColumn("value", percent_share(F.col("minutes"), total))
    return rows.withColumn("value", F.col("flights").cast("double"))


def ranked_reports(state: DataFrame, rows: Sequence[StoreRow]) -> DataFrame:
    """Top N of every report in long form: metric_name, rank, keys, measure.

    All reports are stacked in one frame and ranked by a window per report;
    a report holds one row per key, bounded by the number of codes rather
    than of flights.  Pass a saved state: each report's branch prunes its
    input differently, so a lazy state would be recomputed per report.
    """
    parts = []
    for r in rows:
        rep = report(r.metric_name)
        full = finish_report(state, r.metric_name)
        measure = F.col(rep.measure).cast("double")
        cols = [F.lit(r.metric_name).alias("metric_name")]
        for k in STATE_KEYS:
            cols.append((F.col(k) if k in rep.keys else F.lit(None)).cast(
                "int" if k == "day" else "string").alias(k))
        cols += [
            measure.alias("measure"),
            (measure if r.order == "asc" else -measure).alias("_sort"),
            F.lit(max(int(r.top or 0), 0)).alias("_top"),
        ]
        parts.append(full.select(*cols))
    stacked = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("metric_name").orderBy(
        F.col("_sort").asc_nulls_last(), *[F.col(k).asc() for k in STATE_KEYS]
    )
    ranked = stacked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.col("_top")).select(
        "metric_name", "rank", *STATE_KEYS, "measure"
    )


def publish_from_state(
    spark: SparkSession, saved: DataFrame, store: DataFrame, root: str
) -> DataFrame:
    """Publish every report, full and top N, from saved totals alone.

    Files go to a new version folder under `root`; a repeat run writes the
    same content to a new folder and never touches earlier output.
    """
    rows = read_store(store)
    check_store(rows)
    summed = materialize(sum_state(saved.select(*STATE_COLUMNS)))
    base = f"{root}/{storage.new_version()}"
    parts = []
    writes = []
    for r in rows:
        rep = report(r.metric_name)
        mine = _value(r.metric_name, summed.where(F.col("metric_name") == r.metric_name))
        best = ranked_top_n(mine, "value", rep.keys, r.order, r.top).select(
            *_NULL_SAFE_KEYS, F.col("rank").alias("top_rank")
        )
        ranked = _join_null_safe(mine, best, "left").select(
            *[F.col(f"l.{k}").alias(k) for k in _NULL_SAFE_KEYS],
            F.col("l.value").alias("value"),
            F.col("r.top_rank").alias("top_rank"),
        )
        parts.append(ranked)
        full = mine.select(*rep.keys, F.col("value").cast(rep.measure_type).alias(rep.measure))
        if r.path_all:
            p_all = report_location(base, r.path_all)
            writes.append(lambda full=full, p=p_all: full.write.option("header", True).csv(p))
        if r.path:
            top = ranked_top_n(full, rep.measure, rep.keys, r.order, r.top).drop("rank").coalesce(1)
            p_top = report_location(base, r.path)
            writes.append(lambda top=top, p=p_top: top.write.option("header", True).csv(p))
    run_concurrently(writes)
    return reduce(DataFrame.unionByName, parts)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def store_issues(store: DataFrame) -> DataFrame:
    """Every problem of the control table, one row per (metric_name, issue)."""
    spark = store.sparkSession
    known = F.col("metric_name").isin(*REPORT_NAMES)
    checks = [
        F.when(F.col("metric_name").isNull() | ~known, F.lit("unknown_metric")),
        F.when(F.col("order").isNull() | ~F.col("order").isin("asc", "desc"), F.lit("bad_order")),
        F.when(F.col("top").isNull() | (F.col("top") < 0), F.lit("negative_top")),
        F.when(
            F.col("date").isNull()
            | F.col("date_from").isNull()
            | F.col("date_to").isNull()
            | (F.col("date_from") > F.col("date_to")),
            F.lit("bad_dates"),
        ),
        F.when(_blank("path") | _blank("path_all"), F.lit("missing_path")),
    ]
    per_row = store.select("metric_name", F.explode(F.array(*checks)).alias("issue")).where(
        F.col("issue").isNotNull()
    )
    dup = (
        store.groupBy("metric_name")
        .count()
        .where(F.col("count") > 1)
        .select("metric_name", F.lit("duplicate_metric").alias("issue"))
    )
    names = spark.createDataFrame([(n,) for n in REPORT_NAMES], "metric_name string")
    missing = names.join(store.select("metric_name"), "metric_name", "left_anti").select(
        "metric_name", F.lit("missing_metric").alias("issue")
    )
    return per_row.unionByName(dup).unionByName(missing).distinct()
