"""Missed connections compared with listing every pair of invented legs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from skytally.operators.cleaning import valid_flights
from skytally.operators.connections import missed_connections, planned_legs, weight_at_least
from tests.rows import flights

COLUMNS = [
    "year", "month", "day", "day_of_week", "flight_number", "origin_airport", "destination_airport",
    "scheduled_departure", "scheduled_time", "departure_delay", "arrival_delay", "cancelled", "diverted",
]


def test_weight_at_least_matches_a_plain_sum():
    rng = np.random.default_rng(5)
    for n in (1, 2, 9, 200):
        values, weights = rng.integers(0, n, n), rng.integers(0, 5, n)
        low = rng.integers(0, n + 1, 50)
        high = np.minimum(low + rng.integers(0, n + 1, 50), n)
        least = rng.integers(-2, n + 2, 50)
        want = [weights[a:b][values[a:b] >= t].sum() for a, b, t in zip(low, high, least)]
        assert weight_at_least(values, weights, low, high, least).tolist() == want


def test_every_pair_is_counted_once(spark):
    rnd = random.Random(4)

    def maybe(value):
        return None if rnd.random() < 0.08 else value

    rows = [
        (2024, 3, rnd.randint(9, 11), 1, i, maybe(rnd.choice(["HUB", "HUB", "AAA", "BBB", "XXX"])),
         maybe(rnd.choice(["HUB", "HUB", "AAA", "BBB"])), maybe(f"{rnd.randint(0, 23):02d}{rnd.choice([0, 30, 59]):02d}"),
         maybe(rnd.choice([1, 45, 200])), maybe(rnd.randint(-20, 200)), maybe(rnd.randint(-20, 200)),
         maybe(int(rnd.random() < 0.1)), maybe(int(rnd.random() < 0.1)))
        for i in range(700)
    ]
    legs = []
    for r in (dict(zip(COLUMNS, row)) for row in rows):
        if None in (r["origin_airport"], r["destination_airport"], r["scheduled_departure"], r["scheduled_time"]):
            continue
        if r["origin_airport"] != "XXX":
            clock = r["scheduled_departure"]
            r["departs"] = int(dt.datetime(2024, 3, r["day"], int(clock[:2]), int(clock[2:])).timestamp()) // 60
            legs.append(r)
    want = defaultdict(lambda: [0, 0])
    for a in legs:
        for b in legs:
            wait = b["departs"] - a["departs"] - a["scheduled_time"]
            if a["destination_airport"] == b["origin_airport"] and b["destination_airport"] != a["origin_airport"] and 30 <= wait <= 180:
                flown = wait - (a["arrival_delay"] or 0) + (b["departure_delay"] or 0)
                missed = a["cancelled"] == 1 or b["cancelled"] == 1 or a["diverted"] == 1 or flown < 30
                want[b["origin_airport"]][0] += 1
                want[b["origin_airport"]][1] += missed
    zones = spark.createDataFrame([(c, "UTC") for c in ("HUB", "AAA", "BBB")], "iata_code string, time_zone string")
    found = missed_connections(planned_legs(valid_flights(flights(spark, COLUMNS, rows)), zones)).collect()
    assert {r["airport"]: [r["connections"], r["missed"]] for r in found} == dict(want)
    assert all(r["missed_share"] == r["missed"] / r["connections"] for r in found)
    assert missed_connections(planned_legs(valid_flights(flights(spark, COLUMNS, rows[:0])), zones)).collect() == []


def test_legs_are_shuffled_once_to_where_their_pairs_are_counted(spark):
    zones = spark.createDataFrame([("AAA", "UTC")], "iata_code string, time_zone string")
    planned = planned_legs(valid_flights(flights(spark, COLUMNS, [])), zones.hint("broadcast"))
    plan = missed_connections(planned)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("FlatMapGroupsInArrow")[-1]
    assert below.count("Exchange hashpartitioning") == 1
