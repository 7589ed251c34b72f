"""Repaired totals: late flights, replay from an earlier version, drift, and refreshing on from them."""

from __future__ import annotations

import datetime as dt

import pytest

from skytally.operators import reports
from skytally.operators.cleaning import valid_flights
from skytally.plans import refresh, state
from skytally.schema import REPORT_NAMES, STORE_SCHEMA
from tests.rows import edge_flights

D = dt.date


def _store(spark, date, date_to):
    return spark.createDataFrame(
        [(n, 3, "desc", date, D(2024, 1, 1), date_to, f"top/{n}", f"all/{n}") for n in REPORT_NAMES], STORE_SCHEMA
    )


def _rows(totals):
    """Rows with a value other than 0, which both ways of counting must share."""
    return sorted((tuple(r) for r in totals.collect() if r["flights"] or r["minutes"]), key=repr)


def test_late_flights_are_added_once_and_a_refresh_goes_on_from_them(spark, scratch):
    every = valid_flights(edge_flights(spark))
    some = valid_flights(edge_flights(spark, first_batch_only=True))
    complete = reports.state_from_flights(every)
    # All flights landed on 10 January; the last run was on the 9th and had seen the first five.
    store = _store(spark, D(2024, 1, 9), D(2024, 1, 9))
    late = state.absorb_late(every.exceptAll(some), reports.state_from_flights(some), store)
    assert _rows(late) == _rows(complete)
    rows = refresh.read_store(_store(spark, D(2024, 1, 10), D(2024, 1, 9)))
    saved = refresh.save_recovered(late, rows, scratch)
    assert _rows(state.absorb_late(every, saved, _store(spark, D(2024, 1, 10), D(2024, 1, 9)))) == _rows(complete)
    after = refresh.refresh_reports(spark, edge_flights(spark), store, saved.limit(0), scratch, recovered=True)
    assert set(after.batch_rows.values()) == {0}
    assert _rows(after.state) == _rows(complete)
    with pytest.raises(ValueError, match="no recovered totals"):
        refresh.refresh_reports(spark, edge_flights(spark), store, saved, f"{scratch}/other", recovered=True)


def test_replay_counts_everything_after_the_version(spark):
    every = valid_flights(edge_flights(spark))
    first = reports.state_from_flights(valid_flights(edge_flights(spark, first_batch_only=True)))
    versions = first.selectExpr("7L AS version", "*")
    assert _rows(state.replay(every, versions, 7, D(2024, 1, 2))) == _rows(reports.state_from_flights(every))


def test_only_committed_versions_count(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, D(2024, 1, 1), at), (2, D(2024, 1, 2), None), (3, D(2024, 1, 3), at), (4, D(2024, 1, 4), at)]
    versions = spark.createDataFrame(rows, "version long, date_to date, committed_at timestamp")
    assert state.committed_versions(versions) == [(4, D(2024, 1, 4)), (3, D(2024, 1, 3))]
    assert state.committed_versions(versions, 1) == [(1, D(2024, 1, 1))]
    for unknown in (2, 9):
        with pytest.raises(ValueError, match="not committed"):
            state.committed_versions(versions, unknown)


def test_drift_tells_added_removed_and_changed_keys(spark):
    name = "TopAirportsByFlights"
    rows = [(1, "AAA", 5), (1, "AAA", 2), (1, "BBB", 1), (1, "DDD", None), (2, "AAA", 4), (2, "CCC", 3), (2, "DDD", None)]
    saved = spark.createDataFrame(rows, "version long, airport string, flights long").selectExpr(
        "version", f"'{name}' AS metric_name", "string(null) AS airline", "airport", "int(null) AS day",
        "string(null) AS reason", "flights", "bigint(null) AS minutes",
    )
    found = state.drift(saved, 1, 2).select("airport", "status", "old_flights", "new_flights", "flights_change")
    assert {tuple(r) for r in found.collect()} == {
        ("AAA", "kept", 7, 4, -3), ("BBB", "removed", 1, None, -1), ("CCC", "added", None, 3, 3), ("DDD", "kept", None, None, None),
    }
