"""Aircraft days from streamed records in any order, stopped and restarted, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pytest

from skytally.streaming import aircraft
from skytally.streaming import flights as S
from tests.rows import flights

COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number", "origin_airport",
    "destination_airport", "scheduled_departure", "departure_delay", "cancelled", "source_file", "loaded_at",
]


def _records(n: int = 600) -> list[tuple]:
    """Invented records of ten days; flights come again with other figures, some under another aircraft, some too late."""
    rnd = random.Random(11)

    def maybe(value):
        return None if rnd.random() < 0.07 else value

    rows = []
    for i in range(n):
        day = rnd.randint(1, 10)
        loaded = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rnd.choice([5, 20, 40, 71, 72, 90]))
        rows.append((
            2024, 1, day, 1, maybe(rnd.choice("XY")), rnd.randint(1, 20), maybe(rnd.choice(["N1", "N2", "N3", ""])),
            maybe(rnd.choice(["AAA", "BBB"])), maybe(rnd.choice(["AAA", "BBB"])), maybe(f"{rnd.randint(5, 22):02d}00"),
            maybe(rnd.choice([-3, 14, 15, 60])), maybe(rnd.choice([0, 0, 0, 1])), f"{i:04d}", loaded,
        ))
    return rows


def _closes(r: dict) -> dt.datetime:
    return dt.datetime(2024, 1, r["day"], tzinfo=dt.timezone.utc) + dt.timedelta(days=3)


def _days(rows: list[dict]) -> dict[tuple, tuple]:
    newest: dict[tuple, dict] = {}
    for r in sorted(rows, key=lambda r: (r["loaded_at"], r["source_file"])):
        if r["loaded_at"] < _closes(r):
            newest[r["day"], r["airline"] or "", r["flight_number"], r["origin_airport"] or ""] = r
    legs = defaultdict(list)
    for r in newest.values():
        if r["cancelled"] != 1 and r["tail_number"]:
            legs[r["tail_number"], dt.date(2024, 1, r["day"])].append(r)
    out = {}
    for key, day in legs.items():
        day.sort(key=lambda r: (r["scheduled_departure"] or "", r["airline"] or "", r["flight_number"], r["origin_airport"] or ""))
        gaps = sum((a["destination_airport"] or "") != (b["origin_airport"] or "") for a, b in zip(day, day[1:]))
        run = best = 0
        for r in day:
            run = run + 1 if (r["departure_delay"] or 0) >= 15 else 0
            best = max(best, run)
        out[key] = (len(day), gaps, best)
    return out


@pytest.mark.filterwarnings("error::UserWarning")
def test_each_day_is_reported_once_in_any_order_and_across_restarts(spark, scratch):
    rows = _records()
    random.Random(5).shuffle(rows)
    cut = dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc)
    parts = [[r for r in rows if r[-1] < cut], [r for r in rows if r[-1] >= cut]]
    records = [dict(zip(COLUMNS, r)) for r in rows]
    for k, part in enumerate(parts):
        for i in range(3):  # several files, so several batches, whose records are in no order
            flights(spark, COLUMNS, part[i::3]).coalesce(1).write.parquet(f"{scratch}/land/p{k}{i}")
        stream = S.flight_stream(spark, f"{scratch}/land/*/*.parquet", max_files_per_trigger=1)
        until = cut.date() if k == 0 else dt.date(2024, 2, 1)
        found = aircraft.finished_days(stream, f"{scratch}/cp", f"{scratch}/out", until).collect()
        got = {tuple(r[:2]): tuple(r[2:]) for r in found}
        assert len(got) == len(found)
        assert got == {key: v for key, v in _days(records).items() if key[1] + dt.timedelta(days=3) <= until}
    assert not list(Path(scratch).glob("cp/**/state"))  # records wait in a table, not in memory
    late = spark.read.parquet(f"{scratch}/out/too_late/*")
    assert sorted(r["source_file"] for r in late.collect()) == sorted(r["source_file"] for r in records if r["loaded_at"] >= _closes(r))

    # A record that breaks the promise is left out with a warning.
    flights(spark, COLUMNS, [(*rows[0][:6], "N9", "AAA", "BBB", "0600", 0, 0, "z", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))]).write.parquet(f"{scratch}/land/z")
    with pytest.warns(UserWarning, match="1 flight records came after"):
        again = aircraft.finished_days(stream, f"{scratch}/cp", f"{scratch}/out", dt.date(2024, 2, 1)).collect()
    assert sorted(again) == sorted(found)
