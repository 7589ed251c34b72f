"""Incremental refresh of the six reports with versioned, restartable state.

One refresh run:

1. Reads the control table (one row per report: N, direction, watermark,
   output paths) and fails on an unknown report or a direction other than
   asc/desc before any work starts.
2. Scans the flights **once** for all selected reports.  Each report has its
   own watermark (the newest flight date already counted); a flight belongs
   to the batch of every report whose watermark lies before its date.  The
   distinct watermarks cut the time axis into segments, the scan tags each
   flight with its segment and aggregates per segment and code group, so
   one partial-aggregated shuffle yields every report's batch totals.
3. Merges each report's batch totals into its saved totals and writes the
   merged state as a new version.  A report with an empty batch keeps its
   state rows and watermark unchanged.
4. Publishes every report in full and as its top N from the new state.
5. Commits the next control table last, by entering the version in the log
   under the root.  A run that stops earlier leaves only an uncommitted
   version that the next run ignores, so no flight is counted twice.  Of two
   runs at once only one can take the next place in the log; the other counts
   again on top of it.

The first run under a root starts from the supplied control table and saved
state; later runs continue from the newest committed version.  N, direction
and output paths always come from the supplied control table, so edits to
them apply on the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.cleaning import valid_flights
from skytally.operators.ranking import check_direction, top_n
from skytally.operators.reports import batch_totals, finish_report, report, sum_state
from skytally.plans import storage
from skytally.schema import STATE_COLUMNS, STORE_COLUMNS, STORE_SCHEMA

# A control table lists one row per report; more rows than this is not a control table.
MAX_STORE_ROWS = 10_000


@dataclass(frozen=True)
class StoreRow:
    metric_name: str
    top: int | None
    order: str | None
    date: dt.date | None
    date_from: dt.date | None
    date_to: dt.date | None
    path: str | None
    path_all: str | None

    def as_tuple(self) -> tuple:
        return tuple(getattr(self, c) for c in STORE_COLUMNS)


def read_store(store: DataFrame) -> list[StoreRow]:
    """Collect the control table (a handful of rows) in its given order."""
    rows = store.select(*STORE_COLUMNS).limit(MAX_STORE_ROWS + 1).collect()
    if len(rows) > MAX_STORE_ROWS:
        raise ValueError(f"control table has more than {MAX_STORE_ROWS} rows")
    return [StoreRow(*r) for r in rows]


def check_store(rows: Sequence[StoreRow]) -> None:
    """Fail on anything that would make a refresh misbehave."""
    seen: set[str] = set()
    for r in rows:
        report(r.metric_name)
        check_direction(r.order)
        if r.metric_name in seen:
            raise ValueError(f"report {r.metric_name!r} is listed twice in the control table")
        seen.add(r.metric_name)


@dataclass
class RefreshResult:
    version: str
    root: str
    store: DataFrame
    state: DataFrame
    batch_rows: dict[str, int]

    def full_report(self, name: str) -> DataFrame:
        return finish_report(self.state, name)


def _segment(watermarks: Sequence[dt.date]) -> F.Column:
    """Number of watermarks strictly before the flight date."""
    terms = [
        F.when(F.col("flight_date") > F.lit(w), F.lit(1)).otherwise(F.lit(0)) for w in watermarks
    ]
    return reduce(lambda a, b: a + b, terms).alias("segment")


def report_location(base: str, path: str) -> str:
    """Where the version in folder `base` puts a report configured as `path`.

    An absolute path or URI gets a folder named after the version, so nothing
    there is overwritten; a relative path lies inside the version folder.
    """
    if path.startswith("/") or "://" in path:
        return f"{path.rstrip('/')}/{base.rsplit('/', 1)[-1]}"
    return f"{base}/{path}"


PUBLISHED_SCHEMA = "metric_name string, path string, path_all string"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The version that the newest committed refresh under `root` wrote."""
    entries = storage.log_entries(spark, f"{root}/log")
    # Histories begun before there was a log are ordered by name.
    return entries[-1] if entries else storage.latest_committed(spark, f"{root}/store")


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """Where the newest committed refresh put each report: `metric_name`, `path` (top N) and `path_all`."""
    version = newest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/versions/{version}/published")


def pending_batches(
    flights: DataFrame, rows: Sequence[StoreRow]
) -> tuple[DataFrame | None, dict[str, tuple[int, int]], list[dt.date]]:
    """Batch totals of all given reports from one scan.

    Returns the totals (grouped by segment and the reports' code columns), the
    segment range of each report, and the sorted watermarks.
    """
    floor = dt.date(1, 1, 1)
    marks = sorted({r.date_to or floor for r in rows})
    seg_of = {m: i + 1 for i, m in enumerate(marks)}
    valid = valid_flights(flights)
    # A coarse bound on `year` reaches the Parquet reader and skips row groups
    # that lie wholly before the oldest watermark; the exact bound follows.
    valid = valid.where(F.col("year") >= F.lit(marks[0].year)).where(
        F.col("flight_date") > F.lit(marks[0])
    )
    totals = batch_totals(valid, [r.metric_name for r in rows], extra=[_segment(marks)])
    ranges = {r.metric_name: (seg_of[r.date_to or floor], len(marks)) for r in rows}
    return totals, ranges, marks


def refresh_reports(
    spark: SparkSession,
    flights: DataFrame,
    store: DataFrame,
    state: DataFrame,
    root: str,
    run_date: dt.date | None = None,
    only: Iterable[str] | None = None,
    recovered: bool = False,
) -> RefreshResult:
    """Refresh the reports of the control table (or only some of them) under `root`.

    `flights` is the raw flight table, `store` the control table and `state`
    the saved totals (used only when `root` has no committed version yet).
    With `recovered`, the run continues from the newest totals that
    `save_recovered` left under `root` instead of the newest refresh.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    settings = read_store(store)
    check_store(settings)
    selected = set(only) if only is not None else {r.metric_name for r in settings}
    for name in selected:
        report(name)
    done: dict[str, RefreshResult] = {}

    def build(earlier: list[str], version: str) -> None:
        if recovered:
            previous = storage.latest_committed(spark, f"{root}/recovered")
            if not previous:
                raise ValueError(f"no recovered totals under {root}")
            control = f"{root}/recovered/{previous}"
        else:
            previous = earlier[-1] if earlier else storage.latest_committed(spark, f"{root}/store")
            control = f"{root}/store/{previous}"
        if previous:
            marks = {r.metric_name: r for r in read_store(spark.read.parquet(control))}
            totals = spark.read.parquet(f"{root}/versions/{previous}/state")
        else:
            marks, totals = {}, state.select(*STATE_COLUMNS)
        current = [
            replace(s, date=m.date, date_from=m.date_from, date_to=m.date_to)
            for s in settings for m in [marks.get(s.metric_name, s)]
        ]
        done[version] = _build_version(spark, flights, current, selected, totals, root, version, run_date)

    return done[storage.commit_next(spark, f"{root}/log", build)]


def _build_version(
    spark: SparkSession,
    flights: DataFrame,
    current: Sequence[StoreRow],
    selected: set[str],
    prev_state: DataFrame,
    root: str,
    version: str,
    run_date: dt.date,
) -> RefreshResult:
    """Write one version: batch totals, merged state, published reports and the next control table."""
    todo = [r for r in current if r.metric_name in selected]
    base = f"{root}/versions/{version}"

    batch_rows: dict[str, int] = {}
    fresh: dict[str, DataFrame] = {}
    next_rows: dict[str, StoreRow] = {r.metric_name: r for r in current}
    if todo:
        totals, ranges, marks_sorted = pending_batches(flights, todo)
        totals.write.parquet(f"{base}/batch")
        totals = spark.read.parquet(f"{base}/batch")
        per_segment = {
            r["segment"]: r
            for r in totals.groupBy("segment")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("rows").alias("rows"),
            )
            .collect()
        }
        for r in todo:
            lo, hi = ranges[r.metric_name]
            segs = [per_segment[s] for s in range(lo, hi + 1) if s in per_segment]
            n = sum(int(s["rows"]) for s in segs)
            batch_rows[r.metric_name] = n
            if n == 0:
                continue
            first = min(s["first_date"] for s in segs)
            last = max(s["last_date"] for s in segs)
            next_rows[r.metric_name] = StoreRow(
                r.metric_name, r.top, r.order, run_date, first, last, r.path, r.path_all
            )
            mine = totals.where(F.col("segment") >= F.lit(lo))
            fresh[r.metric_name] = report(r.metric_name).to_state(mine)

    names_fresh = list(fresh)
    kept = prev_state.where(~F.col("metric_name").isin(names_fresh)) if names_fresh else prev_state
    parts = [kept.select(*STATE_COLUMNS)]
    if names_fresh:
        old = prev_state.where(F.col("metric_name").isin(names_fresh)).select(*STATE_COLUMNS)
        parts.append(sum_state(reduce(DataFrame.unionByName, [old, *fresh.values()])))
    reduce(DataFrame.unionByName, parts).write.parquet(f"{base}/state")
    new_state = spark.read.parquet(f"{base}/state")

    publish_reports(new_state, [next_rows[r.metric_name] for r in current], base)

    store_rows = [next_rows[r.metric_name] for r in current]
    spark.createDataFrame([r.as_tuple() for r in store_rows], STORE_SCHEMA).coalesce(1).write.parquet(
        f"{root}/store/{version}"
    )
    committed_store = spark.read.parquet(f"{root}/store/{version}").select(*STORE_COLUMNS)
    return RefreshResult(version, root, committed_store, new_state, batch_rows)


def save_recovered(
    state: DataFrame, rows: Sequence[StoreRow], root: str, publish: bool = False
) -> DataFrame:
    """Save repaired totals and their control rows as a new version; returns the saved totals.

    Earlier versions stay as they are, and a refresh uses the new one only
    when it is called with `recovered`.  The control rows are written last and
    commit the version.
    """
    spark = state.sparkSession
    version = storage.new_version()
    base = f"{root}/versions/{version}"
    state.select(*STATE_COLUMNS).write.parquet(f"{base}/state")
    saved = spark.read.parquet(f"{base}/state")
    if publish:
        publish_reports(saved, rows, base)
    spark.createDataFrame([r.as_tuple() for r in rows], STORE_SCHEMA).coalesce(1).write.parquet(
        f"{root}/recovered/{version}"
    )
    return saved


def run_concurrently(writes: Sequence[Callable[[], None]], max_parallel: int = 6) -> None:
    """Run independent Spark writes from a few threads so their jobs overlap."""
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def refresh_report(
    spark: SparkSession,
    flights: DataFrame,
    store: DataFrame,
    state: DataFrame,
    root: str,
    name: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Refresh one report; returns its merged full report.  Other reports keep their rows."""
    result = refresh_reports(spark, flights, store, state, root, run_date=run_date, only=[name])
    return result.full_report(name)


def publish_reports(state: DataFrame, rows: Sequence[StoreRow], base: str) -> None:
    """Write each report in full to its path_all and its top N to its path, as CSV with a header.

    The twelve writes are independent small jobs over the merged state, so
    they are submitted together.  A table beside them tells where each
    report went.
    """
    writes: list[Callable[[], None]] = []
    places = [(r.metric_name, *(p and report_location(base, p) for p in (r.path, r.path_all))) for r in rows]
    pointer = state.sparkSession.createDataFrame(places, PUBLISHED_SCHEMA).coalesce(1)
    writes.append(lambda: pointer.write.parquet(f"{base}/published"))
    for r in rows:
        rep = report(r.metric_name)
        full = finish_report(state, r.metric_name)
        if r.path_all:
            path_all = report_location(base, r.path_all)
            writes.append(lambda full=full, p=path_all: full.write.option("header", True).csv(p))
        if r.path:
            best = top_n(full, rep.measure, rep.keys, r.order, r.top).coalesce(1)
            path = report_location(base, r.path)
            writes.append(lambda best=best, p=path: best.write.option("header", True).csv(p))
    run_concurrently(writes)
