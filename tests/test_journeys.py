"""Onward flights and same-day journeys compared with a plain search over invented legs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from skytally.operators import journeys
from skytally.operators.cleaning import valid_flights
from skytally.operators.connections import planned_legs
from tests.rows import flights

COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "origin_airport", "destination_airport",
    "scheduled_departure", "scheduled_time", "cancelled",
]


def _legs(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)

    def maybe(value):
        return None if rnd.random() < 0.06 else value

    clocks = ["0000", "0559", "0930", "1200", "1201", "1445", "2010", "2359", "2400", "9:30", "12000", "1260"]
    return [
        (2024, 3, rnd.randint(1, 6), 1, maybe(rnd.choice(["X1", "Y2", ""])), i % 40, maybe(rnd.choice(["AAA", "BBB", "CCC", "DDD"])),
         maybe(rnd.choice(["AAA", "BBB", "EEE", "DDD"])), maybe(rnd.choice(clocks)), maybe(rnd.choice([0, 40, 90, 300])),
         maybe(int(rnd.random() < 0.3)))
        for i in range(n)
    ]


def _minute(r: dict) -> int | None:
    clock = r["scheduled_departure"] or ""
    if len(clock) != 4 or not clock.isdigit() or clock[:2] > "23" or clock[2:] > "59":
        return None
    return r["day"] * 1440 + int(clock[:2]) * 60 + int(clock[2:])


def test_next_flight_on_the_same_route(spark):
    rows = [dict(zip(COLUMNS, r)) for r in _legs(400, 1)]
    want = []
    for r in rows:
        if r["cancelled"] != 1:
            continue
        at, ends = _minute(r), (r["origin_airport"], r["destination_airport"])
        later = [
            (_minute(o), o["airline"] or "", o["flight_number"], o) for o in rows
            if o["cancelled"] != 1 and None not in ends and (o["origin_airport"], o["destination_airport"]) == ends
            and at is not None and _minute(o) is not None and _minute(o) > at
        ]
        best = min(later, key=lambda x: x[:3], default=None)
        found = (dt.date(2024, 3, best[3]["day"]), best[1], best[2], best[0] - at) if best else (None, "", None, None)
        want.append((r["day"], r["airline"], r["flight_number"], *ends, *found))
    got = journeys.next_flights(valid_flights(flights(spark, COLUMNS, _legs(400, 1)))).collect()
    assert sorted(((r[0].day, *r[1:6], r[6] or "", *r[7:]) for r in got), key=repr) == sorted(want, key=repr)
    assert any(w[-1] for w in want) and any(w[-1] is None for w in want)


@pytest.mark.parametrize("block", [1, 8_000_000])
def test_journeys_match_a_search_from_every_leg(spark, monkeypatch, block):
    monkeypatch.setattr("skytally.operators.journeys.BLOCK", block)
    rows = [r for r in _legs(160, 2) if r[8] is None or len(r[8]) == 4 and r[8] < "2360" and r[8] != "1260" and ":" not in r[8]]
    days = defaultdict(list)
    for r in (dict(zip(COLUMNS, row)) for row in rows):
        if r["scheduled_time"] and r["scheduled_departure"] and r["origin_airport"] and r["destination_airport"] and r["origin_airport"] != "DDD":
            days[r["day"]].append((r["origin_airport"], r["destination_airport"], _minute(r), _minute(r) + r["scheduled_time"]))
    reach = defaultdict(dict)
    for day, legs in days.items():
        for first in legs:
            open_legs, seen = [first], {first}
            while open_legs:
                leg = open_legs.pop()
                if leg[1] != first[0]:
                    spent = leg[3] - first[2]
                    direct, least = reach[first[0], leg[1]].get(day, (False, spent))
                    reach[first[0], leg[1]][day] = (direct or leg == first, min(least, spent))
                more = {n for n in legs if n[0] == leg[1] and n[2] >= leg[3] + 30} - seen
                seen |= more
                open_legs += more
    want = {k: (len(v), sum(d for d, _ in v.values()), min(m for _, m in v.values())) for k, v in reach.items()}
    zones = spark.createDataFrame([(c, "UTC") for c in ("AAA", "BBB", "CCC")], "iata_code string, time_zone string")
    planned = planned_legs(valid_flights(flights(spark, COLUMNS, rows)), zones)
    found = journeys.same_day_journeys(planned).collect()
    assert {(r["origin"], r["destination"]): tuple(r[2:]) for r in found} == want
    assert any(days > direct for days, direct, _ in want.values())
    assert journeys.same_day_journeys(planned.limit(0)).collect() == []
