"""Control-table checks and repeatable publishing."""

from __future__ import annotations

import datetime as dt
import glob

from skytally.operators import cleaning, reports
from skytally.plans import state as state_plan
from skytally.schema import REPORT_NAMES, STORE_SCHEMA
from tests.rows import edge_flights

D = dt.date


def test_store_issues_lists_every_problem(spark):
    # A made-up control table with one problem per row.
    rows = [
        ("TopAirportsByFlights", 10, "desc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "a", "b"),
        ("OnTimeAirlines", 10, "DESC", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "a", "b"),
        ("TopAirlinesAndAirports", -1, "asc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "a", "b"),
        ("FlightsByDayOfWeek", 7, "asc", D(2024, 1, 3), D(2024, 1, 5), D(2024, 1, 2), "a", "b"),
        ("DelayReasons", 5, "desc", None, D(2024, 1, 1), D(2024, 1, 2), "", "b"),
        ("DelayReasons", 5, "desc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "a", "b"),
        ("Nonsense", 5, "desc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "a", None),
    ]
    got = {tuple(r) for r in state_plan.store_issues(spark.createDataFrame(rows, STORE_SCHEMA)).collect()}
    assert got == {
        ("OnTimeAirlines", "bad_order"),
        ("TopAirlinesAndAirports", "negative_top"),
        ("FlightsByDayOfWeek", "bad_dates"),
        ("DelayReasons", "bad_dates"),
        ("DelayReasons", "missing_path"),
        ("DelayReasons", "duplicate_metric"),
        ("Nonsense", "unknown_metric"),
        ("Nonsense", "missing_path"),
        ("DelayPercents", "missing_metric"),
    }


def test_clean_store_has_no_issues(spark):
    rows = [(n, 3, "desc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), "t", "a") for n in REPORT_NAMES]
    assert state_plan.store_issues(spark.createDataFrame(rows, STORE_SCHEMA)).count() == 0


def _files(folder: str) -> dict[str, list[str]]:
    out = {}
    for path in sorted(glob.glob(f"{folder}/**/*.csv/part-*", recursive=True)):
        key = path[len(folder):].split("/part-")[0]
        with open(path, encoding="utf-8") as f:
            out.setdefault(key, []).extend(sorted(f.read().splitlines()))
    return out


def _by_path(files: dict[str, list[str]]) -> dict[str, list[str]]:
    """Key files by their path inside the version folder."""
    return {k.split("/", 2)[-1]: v for k, v in files.items()}


def test_publishing_twice_writes_identical_files(spark, scratch):
    saved = reports.state_from_flights(cleaning.valid_flights(edge_flights(spark)))
    rows = [(n, 2, "desc", D(2024, 1, 10), D(2024, 1, 1), D(2024, 1, 9), f"top/{n}.csv", f"all/{n}.csv")
            for n in REPORT_NAMES]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    first = state_plan.publish_from_state(spark, saved, store, f"{scratch}/one")
    second = state_plan.publish_from_state(spark, saved, store, f"{scratch}/two")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    a, b = _files(f"{scratch}/one"), _files(f"{scratch}/two")
    assert _by_path(a) == _by_path(b) and len(a) == 12
    top = _by_path(a)["top/TopAirportsByFlights.csv"]
    assert top == sorted(["airport,count", "CCC,3", "AAA,2"])


def test_load_time_rules_do_not_depend_on_the_session_time_zone(spark, sf01):
    from skytally import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(tuple(r) for r in jobs.late_rows_behind_watermark(spark, sf01).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(tuple(r) for r in jobs.late_rows_behind_watermark(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def _rows_of(state, names):
    return sorted(tuple(x) for x in state.where(state.metric_name.isin(names)).collect())


def test_single_report_refresh_leaves_the_others_alone(spark, scratch):
    from skytally.plans import refresh

    saved = reports.state_from_flights(cleaning.valid_flights(edge_flights(spark, first_batch_only=True)))
    rows = [(n, 2, "desc", D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), f"top/{n}", f"all/{n}")
            for n in REPORT_NAMES]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    result = refresh.refresh_reports(
        spark, edge_flights(spark), store, saved, f"{scratch}/one", run_date=D(2024, 1, 10),
        only=["TopAirportsByFlights"],
    )
    after = {r["metric_name"]: tuple(r) for r in result.store.collect()}
    for r in rows:
        if r[0] == "TopAirportsByFlights":
            assert after[r[0]][3:6] == (D(2024, 1, 10), D(2024, 1, 8), D(2024, 1, 9))
        else:
            assert after[r[0]] == r
    untouched = [n for n in REPORT_NAMES if n != "TopAirportsByFlights"]
    assert _rows_of(result.state, untouched) == _rows_of(saved, untouched)
    full = {r["airport"]: r["count"] for r in result.full_report("TopAirportsByFlights").collect()}
    assert full == {"CCC": 3, "AAA": 2, "BBB": 2}
