"""Views over flown legs and code repair, compared with plain Python over small invented flights."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

from skytally.operators import legs, repair
from skytally.operators.cleaning import valid_flights
from tests.rows import flights

COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number", "origin_airport",
    "destination_airport", "scheduled_departure", "departure_delay", "taxi_out", "air_time", "arrival_delay",
    "cancelled", "diverted", "air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay",
    "weather_delay",
]
CAUSES = ["air_system_delay", "security_delay", "airline_delay", "weather_delay"]


def _random_legs(n: int = 400) -> list[tuple]:
    """Invented flights around a clock change, with blanks in every optional column."""
    rnd = random.Random(3)

    def maybe(value):
        return None if rnd.random() < 0.1 else value

    return [
        (2024, 3, rnd.randint(9, 11), 1, maybe(rnd.choice("XY")), i, maybe(rnd.choice(["N1", "N2", ""])),
         maybe(rnd.choice(["AAA", "BBB", "CCC", ""])), "DDD", maybe(f"{rnd.randint(0, 23):02d}{rnd.choice([0, 30]):02d}"),
         maybe(rnd.randint(-5, 90)), maybe(10), maybe(rnd.choice([0, 20, 50, 200])), maybe(rnd.randint(-20, 60)),
         maybe(int(rnd.random() < 0.1)), maybe(int(rnd.random() < 0.1)),
         *[maybe(rnd.choice([0, 0, 7, 9])) for _ in range(5)])
        for i in range(n)
    ]


def test_flights_in_the_air_match_a_count_by_the_minute(spark):
    zones = {"AAA": "America/New_York", "BBB": "America/Denver"}
    aloft = defaultdict(set)
    rows = _random_legs()
    for i, row in enumerate(rows):
        r = dict(zip(COLUMNS, row))
        if r["cancelled"] == 1 or r["diverted"] == 1 or r["origin_airport"] not in zones or not r["air_time"]:
            continue
        if None in (r["scheduled_departure"], r["departure_delay"], r["taxi_out"]):
            continue
        clock = r["scheduled_departure"]
        local = dt.datetime(2024, 3, r["day"], int(clock[:2]), int(clock[2:]), tzinfo=ZoneInfo(zones[r["origin_airport"]]))
        start = int(local.timestamp()) // 60 + r["departure_delay"] + r["taxi_out"]
        for minute in range(start, start + r["air_time"]):
            aloft[minute].add(i)
    want = defaultdict(lambda: [set(), 0])
    for minute, who in aloft.items():
        hour = want[minute // 60]
        hour[0] |= who
        hour[1] = max(hour[1], len(who))
    table = spark.createDataFrame(list(zones.items()), "iata_code string, time_zone string")
    found = legs.airborne_flights_by_hour(valid_flights(flights(spark, COLUMNS, rows)), table)
    got = {r[0] // 3600: (r[1], r[2]) for r in found.selectExpr("unix_seconds(hour_start)", "flights", "peak").collect()}
    assert got == {h: (len(who), peak) for h, (who, peak) in want.items()}


def test_late_minutes_go_to_the_cause_that_came_first(spark):
    rows = [dict(zip(COLUMNS, r)) for r in _random_legs()]
    days, own, traced = defaultdict(list), Counter(), Counter()
    for r in rows:
        if r["cancelled"] != 1:
            days[r["tail_number"] or r["flight_number"], r["day"]].append(r)
            own.update({c.upper(): r[c] or 0 for c in CAUSES})
    for day in days.values():
        root = "UNKNOWN"
        for r in sorted(day, key=lambda r: (r["scheduled_departure"] or "", r["airline"] or "", r["flight_number"])):
            if (r["late_aircraft_delay"] or 0) > 0:
                traced[root] += r["late_aircraft_delay"]
            else:
                best = max(CAUSES, key=lambda c: r[c] or 0)
                root = best.upper() if (r[best] or 0) > 0 else "UNKNOWN"
    found = legs.late_aircraft_root_causes(valid_flights(flights(spark, COLUMNS, _random_legs())))
    reasons = [*(c.upper() for c in CAUSES), "UNKNOWN"]
    assert {tuple(r) for r in found.collect()} == {(c, own[c], traced[c]) for c in reasons}


def test_expected_delay_is_the_mean_of_the_same_airport_and_hour(spark):
    rows = [dict(zip(COLUMNS, r)) for r in _random_legs()]
    used = [
        r for r in rows
        if r["cancelled"] != 1 and r["diverted"] != 1 and r["origin_airport"]
        and r["arrival_delay"] is not None and r["scheduled_departure"]
    ]
    slots, airlines = defaultdict(list), defaultdict(list)
    for r in used:
        slots[r["origin_airport"], r["scheduled_departure"][:2]].append(r["arrival_delay"])
    for r in used:
        usual = slots[r["origin_airport"], r["scheduled_departure"][:2]]
        airlines[r["airline"] or ""].append((r["arrival_delay"], sum(usual) / len(usual)))
    found = {r["airline"]: r for r in legs.airline_delay_versus_expected(
        valid_flights(flights(spark, COLUMNS, _random_legs()))).collect()}
    assert found.keys() == airlines.keys()
    for name, pairs in airlines.items():
        n, mean, usual = len(pairs), sum(a for a, _ in pairs) / len(pairs), sum(b for _, b in pairs) / len(pairs)
        assert found[name]["flights"] == n
        assert abs(found[name]["mean_delay"] - mean) < 1e-9 and abs(found[name]["expected_delay"] - usual) < 1e-9
        assert abs(found[name]["excess_delay"] - (mean - usual)) < 1e-5


def test_unknown_codes_get_the_code_the_flight_uses_most(spark):
    columns = ["airline", "flight_number", "origin_airport", "destination_airport"]
    rows = [
        ("X", 1, "AAA", "BBB"), ("X", 1, "BBB", "aaa"), ("X", 1, "aaa", None), ("X", 1, "aaa", "BBB"),
        ("X", 2, "???", "AAA"), (None, 1, "???", "AAA"), ("X", None, "???", "AAA"),
    ]
    delivered = flights(spark, columns, rows)
    airports = spark.createDataFrame([("AAA",), ("BBB",), ("BBB",), (None,)], "iata_code string")
    found = repair.code_suggestions(delivered, airports)
    assert {tuple(r) for r in found.collect()} == {
        ("X", 1, "origin", "aaa", 2, "AAA", 1),
        ("X", 1, "destination", "aaa", 1, "BBB", 2),
        ("X", 2, "origin", "???", 1, None, 0),
    }
    fixed = repair.with_suggestions(delivered, found)
    got = Counter(tuple(r) for r in fixed.select(*columns, "delivered_origin_airport", "delivered_destination_airport").collect())
    better = {("X", 1, "BBB", "aaa"): ("BBB", "BBB"), ("X", 1, "aaa", None): ("AAA", None), ("X", 1, "aaa", "BBB"): ("AAA", "BBB")}
    assert got == Counter((*r[:2], *better.get(r, r[2:]), *r[2:]) for r in rows)
