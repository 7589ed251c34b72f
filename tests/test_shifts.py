"""Delay levels compared with weighing every split of short series, and with planted shifts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from skytally.operators.cleaning import valid_flights
from skytally.operators.shifts import delay_level_shifts, level_starts
from tests.rows import flights


def _every_split(values: np.ndarray, shortest: int) -> list[int]:
    n = len(values)
    fee = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0

    def splits(start):
        yield [start]
        for cut in range(start + shortest, n - shortest + 1):
            yield from ([start, *rest] for rest in splits(cut))

    def cost(starts):
        periods = np.split(values, starts[1:])
        return round(sum(((p - p.mean()) ** 2).sum() + fee for p in periods), 7), len(starts), starts

    return min(splits(0), key=cost)


@pytest.mark.parametrize("seed", range(30))
def test_short_series_match_weighing_every_split(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 16))
    values = rng.integers(0, 4, n) + np.where(np.arange(n) > n // 2, rng.integers(0, 9), 0).astype(float)
    assert level_starts(values, 3) == (_every_split(values, 3) if n >= 6 else [0])


def test_planted_shifts_are_found_and_steady_airports_stay_quiet(spark):
    rng = np.random.default_rng(7)
    columns = ["year", "month", "day", "day_of_week", "flight_number", "origin_airport", "departure_delay", "cancelled"]
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(300)]
    rows = []
    for i, day in enumerate(days):
        level = 10 if i < 120 else 25 if i < 200 else 5
        for airport, mean in (("NEW", level), ("OLD", 10), ("FLAT", None)):
            delay = 7 if mean is None else int(mean + rng.integers(-4, 5))
            rows += [(day.year, day.month, day.day, 1, n, airport, delay + n, 0) for n in (0, 1)]
        rows.append((day.year, day.month, day.day, 1, 9, "NEW", 900, 1))
    rows += [(2023, 1, 1, 1, 1, "ONE", 3, None), (2023, 1, 1, 1, 2, "", 3, 0), (2023, 1, 1, 1, 3, None, 3, 0), (2023, 1, 1, 1, 4, "NIL", None, 0)]
    found = delay_level_shifts(valid_flights(flights(spark, columns, rows))).orderBy("airport", "first_day").collect()
    assert [(r["airport"], r["first_day"], r["last_day"], r["days"]) for r in found] == [
        ("FLAT", days[0], days[-1], 300), ("NEW", days[0], days[119], 120), ("NEW", days[120], days[199], 80),
        ("NEW", days[200], days[-1], 100), ("OLD", days[0], days[-1], 300), ("ONE", days[0], days[0], 1),
    ]
    changes = [r["change"] for r in found]
    assert changes[0] is changes[1] is changes[4] is changes[5] is None
    assert abs(changes[2] - 15) < 1.5 and abs(changes[3] + 20) < 1.5
    assert (found[0]["mean_delay"], found[5]["mean_delay"]) == (7.5, 3.0)
