"""Days on which an airport's usual departure delay moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import zero_if_null

SHORTEST = 28
"""Days with flights that a level lasts at least."""


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where each period of a series starts when it is split at the least total cost.

    A period costs the squared deviations from its mean plus a fee that grows
    with the day-to-day noise, so noise alone never pays for a split.  Every
    possible split is weighed, from the end of the series backwards.  Of
    equally good ones, fewer periods win, then earlier starts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values[0]  # a flat series then has no rounding errors
    fee = float(np.mean(np.diff(values) ** 2)) * np.log(n)
    sums = np.concatenate([[0], np.cumsum(values)])
    squares = np.concatenate([[0], np.cumsum(values**2)])
    equal = 1e-12 * squares[-1]
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total**2 / (ends - start) + cost[ends]
        best = ends[costs <= costs.min() + equal]
        end[start] = best[np.argmin(periods[best])]
        cost[start], periods[start] = costs.min() + fee, periods[end[start]] + 1
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def delay_level_shifts(legs: DataFrame) -> DataFrame:
    """Periods of a steady departure delay for each airport, and by how much each differs from the one before.

    `legs` holds one row per flight.  A series has one value for each day with
    departures, the mean delay of that day, so its length is bounded by the
    calendar.
    """
    daily = (
        legs.where((zero_if_null("cancelled") != 1) & (F.col("origin_airport") != "") & F.col("departure_delay").isNotNull())
        .groupBy(F.col("origin_airport").alias("airport"), "flight_date")
        .agg(F.avg("departure_delay").alias("delay"))
    )

    def periods(series: pa.Table) -> pa.Table:
        series = series.sort_by("flight_date")
        delays, days = series.column("delay").to_numpy(), series.column("flight_date")
        starts = np.array(level_starts(delays))
        lengths = np.diff(starts, append=len(delays))
        means = np.add.reduceat(delays, starts) / lengths
        change = pa.array(np.diff(means, prepend=0), mask=starts == 0)
        columns = [series.column("airport").take(starts), days.take(starts), days.take(starts + lengths - 1), lengths, means, change]
        return pa.table(columns, names=["airport", "first_day", "last_day", "days", "mean_delay", "change"])

    schema = "airport string, first_day date, last_day date, days long, mean_delay double, change double"
    found = daily.groupBy("airport").applyInArrow(periods, schema)
    return found.withColumns({c: F.round(c, 6) for c in ("mean_delay", "change")})
