"""The six reports on a seven-leg fixture, in one pass and merged across two batches."""

from __future__ import annotations

import datetime as dt

import pytest

from skytally.operators import cleaning, reports
from skytally.plans import refresh
from skytally.schema import (
    DELAY_PERCENTS,
    DELAY_REASONS,
    FLIGHTS_BY_DAY_OF_WEEK,
    ON_TIME_AIRLINES,
    REPORT_NAMES,
    STORE_SCHEMA,
    TOP_AIRLINES_AND_AIRPORTS,
    TOP_AIRPORTS,
)
from tests.rows import edge_flights

BATCH_ONE = {
    TOP_AIRPORTS: {("AAA",): 2, ("BBB",): 2, ("CCC",): 1},
    ON_TIME_AIRLINES: {("X1",): 2, ("Y2",): 1, ("Z3",): 1},
    TOP_AIRLINES_AND_AIRPORTS: {
        ("Y2", "BBB"): 3, ("X1", "AAA"): 2, ("X1", "BBB"): 1, ("X1", "CCC"): 1, ("Y2", "AAA"): 1,
    },
    FLIGHTS_BY_DAY_OF_WEEK: {(1,): 10.0, (2,): 2.0},
    DELAY_REASONS: {("AIRLINE_DELAY",): 1, ("AIR_SYSTEM_DELAY",): 1},
    DELAY_PERCENTS: {
        ("AIRLINE_DELAY",): 88.0, ("AIR_SYSTEM_DELAY",): 13.0, ("SECURITY_DELAY",): 0.0,
        ("LATE_AIRCRAFT_DELAY",): 0.0, ("WEATHER_DELAY",): 0.0,
    },
}

BOTH = {
    TOP_AIRPORTS: {("CCC",): 3, ("AAA",): 2, ("BBB",): 2},
    ON_TIME_AIRLINES: {("X1",): 3, ("Z3",): 2, ("Y2",): 1},
    TOP_AIRLINES_AND_AIRPORTS: {
        ("Y2", "BBB"): 3, ("X1", "AAA"): 2, ("X1", "BBB"): 2, ("X1", "CCC"): 2, ("Y2", "AAA"): 1,
    },
    FLIGHTS_BY_DAY_OF_WEEK: {(1,): 47.5, (2,): 2.0, (7,): -6.0},
    DELAY_REASONS: {
        ("AIRLINE_DELAY",): 2, ("AIR_SYSTEM_DELAY",): 1, ("LATE_AIRCRAFT_DELAY",): 1, ("WEATHER_DELAY",): 1,
    },
    DELAY_PERCENTS: {
        ("LATE_AIRCRAFT_DELAY",): 50.0, ("AIRLINE_DELAY",): 28.0, ("WEATHER_DELAY",): 20.0,
        ("AIR_SYSTEM_DELAY",): 3.0, ("SECURITY_DELAY",): 0.0,
    },
}


def as_dict(df, name):
    r = reports.report(name)
    return {tuple(row[k] for k in r.keys): row[r.measure] for row in df.collect()}


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_one_pass_first_batch(spark, name):
    valid = cleaning.valid_flights(edge_flights(spark, first_batch_only=True))
    assert as_dict(reports.report_from_flights(valid, name), name) == BATCH_ONE[name]


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_one_pass_both_batches(spark, name):
    valid = cleaning.valid_flights(edge_flights(spark))
    assert as_dict(reports.report_from_flights(valid, name), name) == BOTH[name]


def _store(spark, watermark, top=2, order="desc"):
    rows = [
        (n, top, order, dt.date(2024, 1, 3), dt.date(2024, 1, 1), watermark, f"top/{n}", f"all/{n}")
        for n in REPORT_NAMES
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_refresh_merges_saved_state_with_later_batch(spark, scratch):
    first = cleaning.valid_flights(edge_flights(spark, first_batch_only=True))
    saved = reports.state_from_flights(first)
    result = refresh.refresh_reports(
        spark, edge_flights(spark), _store(spark, dt.date(2024, 1, 2)), saved, f"{scratch}/r",
        run_date=dt.date(2024, 1, 10),
    )
    for name in REPORT_NAMES:
        assert as_dict(result.full_report(name), name) == BOTH[name], name
    store = {r["metric_name"]: r for r in result.store.collect()}
    for name in REPORT_NAMES:
        assert store[name]["date_from"] == dt.date(2024, 1, 8)
        assert store[name]["date_to"] == dt.date(2024, 1, 9)
        assert store[name]["date"] == dt.date(2024, 1, 10)
        assert result.batch_rows[name] == 2


def test_refresh_in_two_steps_equals_one_pass(spark, scratch):
    empty = reports.empty_state(spark)
    root = f"{scratch}/steps"
    refresh.refresh_reports(
        spark, edge_flights(spark, first_batch_only=True), _store(spark, dt.date(2023, 12, 31)),
        empty, root, run_date=dt.date(2024, 1, 3),
    )
    second = refresh.refresh_reports(
        spark, edge_flights(spark), _store(spark, dt.date(2023, 12, 31)), empty, root,
        run_date=dt.date(2024, 1, 10),
    )
    for name in REPORT_NAMES:
        assert as_dict(second.full_report(name), name) == BOTH[name], name
    assert all(n == 2 for n in second.batch_rows.values())


def test_rerun_counts_nothing_twice_and_keeps_watermark(spark, scratch):
    root = f"{scratch}/rerun"
    args = (spark, edge_flights(spark), _store(spark, dt.date(2023, 12, 31)), reports.empty_state(spark), root)
    first = refresh.refresh_reports(*args, run_date=dt.date(2024, 1, 10))
    again = refresh.refresh_reports(*args, run_date=dt.date(2024, 1, 11))
    assert all(n == 0 for n in again.batch_rows.values())
    assert sorted(first.store.collect()) == sorted(again.store.collect())
    for name in REPORT_NAMES:
        assert as_dict(again.full_report(name), name) == BOTH[name]


def test_uncommitted_run_is_ignored(spark, scratch):
    """A version folder without a committed store does not advance the watermark."""
    root = f"{scratch}/crash"
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/versions/v999999999999999-dead/state")
    result = refresh.refresh_reports(
        spark, edge_flights(spark), _store(spark, dt.date(2023, 12, 31)), reports.empty_state(spark), root,
        run_date=dt.date(2024, 1, 10),
    )
    assert all(n == 7 for n in result.batch_rows.values())


def test_unknown_report_fails(spark, scratch):
    bad = spark.createDataFrame(
        [("NoSuchReport", 5, "desc", dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 1), "a", "b")],
        STORE_SCHEMA,
    )
    with pytest.raises(ValueError, match="unknown report"):
        refresh.refresh_reports(spark, edge_flights(spark), bad, reports.empty_state(spark), f"{scratch}/u")


def test_bad_direction_fails(spark, scratch):
    with pytest.raises(ValueError, match="asc"):
        refresh.refresh_reports(
            spark, edge_flights(spark), _store(spark, dt.date(2024, 1, 1), order="up"),
            reports.empty_state(spark), f"{scratch}/d",
        )


def test_top_n_breaks_ties_by_key_and_clamps_n(spark):
    from skytally.operators.ranking import ranked_top_n

    full = reports.report_from_flights(cleaning.valid_flights(edge_flights(spark, True)), TOP_AIRPORTS)
    best = ranked_top_n(full, "count", ["airport"], "desc", 2).collect()
    assert [(r["rank"], r["airport"]) for r in best] == [(1, "AAA"), (2, "BBB")]
    assert ranked_top_n(full, "count", ["airport"], "asc", 1).collect()[0]["airport"] == "CCC"
    assert ranked_top_n(full, "count", ["airport"], "desc", -3).count() == 0


def test_invalid_rows_are_quarantined(spark):
    from tests.rows import flights

    raw = flights(
        spark,
        ["year", "month", "day", "day_of_week", "flight_number", "airline"],
        [
            (2023, 2, 30, 4, 1, "A"),  # impossible date
            (2023, 13, 1, 4, 2, "A"),  # month 13
            (None, 1, 1, 4, 3, "A"),  # missing year
            (2023, 2, 30, None, 4, "A"),  # missing weekday wins over the bad date
            (2024, 2, 29, 4, 5, "A"),  # leap day: valid
        ],
    )
    reasons = sorted((r["flight_number"], r["reason"]) for r in cleaning.quarantined_flights(raw).collect())
    assert reasons == [
        (1, "impossible_date"), (2, "impossible_date"), (3, "missing_required"), (4, "missing_required"),
    ]
    assert [r["flight_number"] for r in cleaning.valid_flights(raw).collect()] == [5]


def test_named_building_blocks(spark):
    valid = cleaning.valid_flights(edge_flights(spark))
    assert reports.filter_after_watermark(valid, dt.date(2024, 1, 2)).count() == 2
    assert reports.filter_not_cancelled(valid).count() == 6
    assert reports.filter_on_time_departure(valid).count() == 5
    ends = reports.explode_endpoints(reports.filter_on_time_departure(valid))
    assert ends.count() == 10
    causes = reports.unpivot_delay_causes(valid)
    assert sorted((r["reason"], r["minutes"]) for r in causes.collect()) == sorted(
        [("AIR_SYSTEM_DELAY", 5), ("AIRLINE_DELAY", 35), ("AIRLINE_DELAY", 20),
         ("LATE_AIRCRAFT_DELAY", 100), ("WEATHER_DELAY", 40)]
    )
    rng = reports.batch_date_range(reports.filter_after_watermark(valid, dt.date(2024, 1, 2))).first()
    assert (rng["date_from"], rng["date_to"], rng["rows"]) == (dt.date(2024, 1, 8), dt.date(2024, 1, 9), 2)
    empty = reports.batch_date_range(reports.filter_after_watermark(valid, dt.date(2025, 1, 1))).first()
    assert empty["date_from"] is None and empty["rows"] == 0
    first = reports.state_from_flights(cleaning.valid_flights(edge_flights(spark, True)))
    later = reports.state_from_flights(reports.filter_after_watermark(valid, dt.date(2024, 1, 2)))
    merged = reports.merge_state(first, later)
    for name in REPORT_NAMES:
        assert as_dict(reports.finish_report(merged, name), name) == BOTH[name]
