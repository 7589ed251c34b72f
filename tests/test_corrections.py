"""Corrected, late and withdrawn deliveries, compared with recounting invented flights in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from skytally.operators.cleaning import valid_flights
from skytally.plans import activity, corrections, files, refresh, storage
from skytally.schema import REPORT_NAMES, STATE_SCHEMA, STORE_SCHEMA
from tests.rows import VERSION_COLUMNS, delivered_versions, flights, newest, plain_totals

UTC = dt.timezone.utc
USED = {"DelayPercents": (False, True), "FlightsByDayOfWeek": (True, True)}


def _dicts(rows):
    return [r for r in (dict(zip(VERSION_COLUMNS, row)) for row in rows) if r["day_of_week"] is not None]


def _state(totals):
    """Totals as rows of saved state, unused measures null."""
    return [(*key, *(v if used else None for v, used in zip(values, USED.get(key[0], (True, False))))) for key, values in totals.items()]


def _store(spark, dates):
    rows = [(n, 2, "desc", date, None, date_to, f"top/{n}", f"all/{n}") for n, (date, date_to) in zip(REPORT_NAMES, dates)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrected_flights_replace_their_earlier_versions(spark, scratch):
    rows = delivered_versions()
    dates = [(dt.date(2024, 1, 12), dt.date(2024, 1, 5)), (dt.date(2024, 1, 7), dt.date(2024, 1, 8))] * 3
    saved = {}
    for name, (date, date_to) in zip(REPORT_NAMES, dates):
        loaded = [r for r in _dicts(rows) if r["loaded_at"].date() <= date]
        counted = plain_totals([r for r in newest(loaded) if r["day"] <= date_to.day])
        saved |= {k: v for k, v in counted.items() if k[0] == name}
    want = sorted(_state({k: v for k, v in plain_totals(newest(_dicts(rows))).items() if any(v) or k[0] == "DelayPercents"}), key=repr)
    table, store = flights(spark, VERSION_COLUMNS, rows), _store(spark, dates)
    state = spark.createDataFrame(_state(saved), STATE_SCHEMA)
    first = corrections.refresh_with_corrections(spark, table, store, state, f"{scratch}/a")
    assert _sorted(first) == want
    again = corrections.refresh_with_corrections(spark, table, store, state, f"{scratch}/a")
    assert _sorted(again) == want

    # The same flights in two deliveries end in the same totals.
    early = flights(spark, VERSION_COLUMNS, [r for r in rows if r[-1] < dt.datetime(2024, 1, 15, tzinfo=UTC)])
    corrections.refresh_with_corrections(spark, early, store, state, f"{scratch}/b")
    later = corrections.refresh_with_corrections(spark, table, store, state, f"{scratch}/b")
    assert _sorted(later) == want
    full = spark.read.option("header", True).csv(refresh_place(spark, f"{scratch}/b", "OnTimeAirlines"))
    assert {(r["airline"] or "", int(r["count"])) for r in full.collect()} == {(r[1], r[5]) for r in want if r[0] == "OnTimeAirlines"}


def refresh_place(spark, root, name):
    places = refresh.current_reports(spark, root).where(f"metric_name = '{name}'").first()
    return places["path_all"]


def test_reports_as_known_then_and_now(spark):
    rows = delivered_versions(seed=2)
    at = sorted(r[-1] for r in rows)[150]
    known = [r for r in _dicts(rows) if r["day"] <= 8]
    now, then = plain_totals(newest(known)), plain_totals(newest([r for r in known if r["loaded_at"] <= at]))
    table = valid_flights(flights(spark, VERSION_COLUMNS, rows))
    found = corrections.reports_as_known(table, round(at.timestamp() * 1e6), dt.date(2024, 1, 8)).collect()
    want = {}
    for key in now | then:
        uses = USED.get(key[0], (True, False))
        pairs = [(then.get(key, [0, 0])[i], now.get(key, [0, 0])[i]) if uses[i] else (None, None) for i in (0, 1)]
        want[key] = (*pairs[0], *pairs[1])
    columns = ["then_flights", "now_flights", "then_minutes", "now_minutes"]
    assert {tuple(r[:5]): tuple(r[c] for c in columns) for r in found} == want
    none = corrections.reports_as_known(table, 0, dt.date(2023, 1, 1)).collect()
    assert len(none) == 5 and all(r["now_minutes"] == 0 for r in none)


def test_files_count_once_in_any_order_and_can_be_withdrawn(spark, scratch, monkeypatch):
    rows = delivered_versions(seed=3) + [(2024, 2, 30, 1, *[None] * 13, "bad.csv", dt.datetime(2024, 2, 1, tzinfo=UTC))]
    store = _store(spark, [(None, None)] * 6)
    want = set()
    for name in {r["source_file"] for r in _dicts(rows)} - {"bad.csv"}:
        want |= {(name, *row) for row in _state(plain_totals([r for r in _dicts(rows) if r["source_file"] == name]))}
    table = flights(spark, VERSION_COLUMNS, rows)
    some, rest = table.where("source_file < '11.csv'"), table.where("source_file >= '07.csv'")
    files.refresh_by_file(spark, rest, store, scratch)

    # Another refresh counts all files while this one is at work, so this one has nothing left to add.
    publish, runs = files.publish_reports, []

    def overtaken(*args):
        runs.append(1)
        if len(runs) == 1:
            files.refresh_by_file(spark, table, store, scratch)
        publish(*args)

    monkeypatch.setattr(files, "publish_reports", overtaken)
    assert set(map(tuple, files.refresh_by_file(spark, some, store, scratch).collect())) == want
    assert len(storage.log_entries(spark, f"{scratch}/log")) == len(runs) == 3

    left = files.withdraw_file(spark, "09.csv", store, scratch)
    assert set(map(tuple, left.collect())) == {r for r in want if r[0] != "09.csv"}
    again = files.refresh_by_file(spark, table, store, scratch)
    assert set(map(tuple, again.collect())) == {r for r in want if r[0] != "09.csv"}
    with pytest.raises(ValueError, match="never counted"):
        files.withdraw_file(spark, "new.csv", store, scratch)


def test_activity_stays_within_its_bounds_after_many_merges(spark, scratch):
    columns = ["year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number", "arrival_delay", "loaded_at"]
    rows = [
        (2023 + i % 2, 1 + i % 12, 1, 1, None if i % 5 == 0 else "X1", 1, [None, "", f"N{i % 997}"][min(i % 50, 2)],
         None if i % 7 == 0 or i < 6 else i * i % 1009, dt.datetime(2024, 1, 1 + i % 9, tzinfo=UTC))
        for i in range(9000)
    ] + [(2022, 5, 1, 1, "Q", 1, None, None, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    table = flights(spark, columns, rows)
    for day in range(2, 12, 3):
        saved = activity.refresh_activity(spark, table.where(f"loaded_at < '2024-01-{day:02d}'"), scratch)
    found = {(r["airline"], r["period"]): r for r in activity.by_period(saved).collect()}
    groups = {}
    for r in (dict(zip(columns, row)) for row in rows):
        for period in (f"{r['year']}-{r['month']:02d}", f"{r['year']}-Q{(r['month'] + 2) // 3}", str(r["year"]), "all"):
            groups.setdefault((r["airline"] or "", period), []).append(r)
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        got = found[key]
        tails = {r["tail_number"] for r in group if r["tail_number"]}
        delays = [r["arrival_delay"] for r in group if r["arrival_delay"] is not None]
        assert (got["flights"], got["arrivals"]) == (len(group), len(delays))
        assert abs(got["aircraft"] - len(tails)) <= 0.05 * len(tails)
        for q, value in ((0.5, got["p50"]), (0.9, got["p90"])):
            if not delays:
                assert value is None
                continue
            assert value in delays
            assert sum(d < value for d in delays) <= (q + 0.01) * len(delays)
            assert sum(d <= value for d in delays) >= (q - 0.01) * len(delays)
