"""Build small raw flight tables from a few named columns; the rest are null."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from skytally.schema import RAW_COLUMNS, RAW_FLIGHT_SCHEMA

LOADED = dt.datetime(2024, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def flights(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        values.setdefault("source_file", "test.csv")
        values.setdefault("loaded_at", LOADED)
        full.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_FLIGHT_SCHEMA)


# Seven invented legs: the first five are one batch (up to 2024-01-02), the last two a later one.
EDGE_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "origin_airport",
    "destination_airport", "departure_delay", "arrival_delay", "diverted", "cancelled",
    "air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay",
]
EDGE_ROWS = [
    (2024, 1, 1, 1, "X1", 1, "AAA", "BBB", -3, -10, 0, 0, None, None, None, None, None),
    (2024, 1, 1, 1, "X1", 2, "AAA", "CCC", 0, 40, 0, 0, 5, 0, 35, 0, 0),
    (2024, 1, 1, 1, "Y2", 3, "BBB", "AAA", None, None, 0, 1, None, None, None, None, None),
    (2024, 1, 2, 2, "Y2", 4, "BBB", "BBB", -1, None, 1, 0, None, None, None, None, None),
    (2024, 1, 2, 2, "Z3", 5, "CCC", "AAA", 9, 4, 0, 0, None, None, None, None, None),
    (2024, 1, 8, 1, "Z3", 6, "CCC", "AAA", 150, 160, 0, 0, 0, 0, 20, 100, 40),
    (2024, 1, 9, 7, "X1", 7, "CCC", "BBB", -5, -6, 0, 0, None, None, None, None, None),
]


def edge_flights(spark: SparkSession, first_batch_only: bool = False) -> DataFrame:
    rows = EDGE_ROWS[:5] if first_batch_only else EDGE_ROWS
    return flights(spark, EDGE_COLUMNS, rows)


VERSION_COLUMNS = [*EDGE_COLUMNS, "source_file", "loaded_at"]


def delivered_versions(n: int = 300, seed: int = 1) -> list[tuple]:
    """Invented flights of January 2024, many delivered again later with other figures, in files of one day each."""
    rnd = random.Random(seed)

    def maybe(value):
        return None if rnd.random() < 0.1 else value

    rows = []
    for _ in range(n):
        day, loaded = rnd.randint(1, 10), rnd.randint(1, 20)
        at = dt.datetime(2024, 1, loaded, rnd.randint(0, 23), tzinfo=dt.timezone.utc)
        rows.append((
            2024, 1, day, maybe(rnd.randint(1, 7)), maybe(rnd.choice(["X1", "Y2", ""])), rnd.randint(1, 12),
            maybe(rnd.choice(["AAA", "BBB"])), maybe(rnd.choice(["AAA", "CCC"])), maybe(rnd.randint(-9, 30)),
            maybe(rnd.randint(-9, 60)), 0, maybe(rnd.choice([0, 0, 1])), *[maybe(rnd.choice([0, 0, 7, 20])) for _ in range(5)],
            f"{loaded:02d}.csv", at,
        ))
    return rows


def newest(rows: list[dict]) -> list[dict]:
    """The newest version of each flight, by plain Python."""
    found: dict[tuple, dict] = {}
    for r in rows:
        flight = (r["day"], r["airline"] or "", r["flight_number"], r["origin_airport"] or "")
        order = [r["loaded_at"], r["source_file"], *((r[c] is not None, r[c] or 0 if c in NUMBERS else r[c] or "") for c in EDGE_COLUMNS)]
        if flight not in found or order > found[flight][0]:
            found[flight] = (order, r)
    return [r for _, r in found.values()]


NUMBERS = [c for c in EDGE_COLUMNS if c not in ("airline", "origin_airport", "destination_airport")]
CAUSES = EDGE_COLUMNS[-5:]


def plain_totals(rows: list[dict]) -> dict[tuple, list[int]]:
    """(report, airline, airport, day, reason) -> [flights, minutes] of all six reports, by plain Python."""
    out: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])

    def add(key, flights, minutes=0):
        out[key][0] += flights
        out[key][1] += minutes

    for r in rows:
        airline = r["airline"] or ""
        add(("TopAirportsByFlights", None, r["origin_airport"] or "", None, None), 1)
        if not r["cancelled"]:
            add(("OnTimeAirlines", airline, None, None, None), 1)
        if (r["departure_delay"] or 0) <= 0:
            for end in (r["origin_airport"], r["destination_airport"]):
                add(("TopAirlinesAndAirports", airline, end or "", None, None), 1)
        add(("FlightsByDayOfWeek", None, None, r["day_of_week"], None), 1, r["arrival_delay"] or 0)
        for c in CAUSES:
            if (r[c] or 0) > 0:
                add(("DelayReasons", None, None, None, c.upper()), 1)
            add(("DelayPercents", None, None, None, c.upper()), 0, r[c] or 0)
    return dict(out)
