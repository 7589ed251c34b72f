"""How passengers get on: the next flight after a cancelled one, and where one day of flying takes them."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import code, zero_if_null

CHANGE_MINUTES = 30
"""Least time between a planned arrival and the next planned departure."""
BLOCK = 8_000_000
"""Arrival times that one step keeps in memory."""
NEVER = np.int64(1) << 60

REBOOKING_COLUMNS = [
    "flight_date", "airline", "flight_number", "origin_airport", "destination_airport", "scheduled_departure", "cancelled",
]


def next_flights(legs: DataFrame) -> DataFrame:
    """For every cancelled flight, the next one on its route that was not cancelled, and the wait for it.

    `legs` holds one row per flight with `REBOOKING_COLUMNS`.  Flights are
    first reduced to one offer for each route and minute, so the search along
    a route is bounded by the calendar, however many flights it has.
    """
    clock = F.col("scheduled_departure")
    minute = F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 3, 2).cast("int")
    at = F.when(clock.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"), F.unix_date("flight_date").cast("long") * 1440 + minute)
    timed = legs.withColumn("at", at)
    cancelled = zero_if_null("cancelled") == 1
    route = ["origin_airport", "destination_airport"]
    # Ordered by airline, then flight number.
    offer = F.struct(code("airline").alias("first"), "flight_number", "airline", "flight_date", "at")
    offers = (
        timed.where("origin_airport is not null and destination_airport is not null and at is not null")
        .groupBy(*route, "at")
        .agg(F.min(F.when(~cancelled, offer)).alias("offer"))
    )
    later = Window.partitionBy(*route).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    following = offers.select(*route, "at", F.last("offer", ignorenulls=True).over(later).alias("next"))
    return timed.where(cancelled).join(following, [*route, "at"], "left").select(
        "flight_date",
        "airline",
        "flight_number",
        *route,
        F.col("next.flight_date").alias("next_date"),
        F.col("next.airline").alias("next_airline"),
        F.col("next.flight_number").alias("next_flight_number"),
        (F.col("next.at") - F.col("at")).alias("wait_minutes"),
    )


def fastest_of_day(
    origin: np.ndarray, destination: np.ndarray, departs: np.ndarray, arrives: np.ndarray, airports: int, wanted: range
) -> np.ndarray:
    """Least minutes from each airport to each wanted one over all journeys of a day; `NEVER` where there is none.

    Legs are taken from the last departure to the first.  What can be reached
    after a leg is then known already: it is what the onward legs from its
    destination reach that leave late enough.
    """
    fastest = np.full((airports, len(wanted)), NEVER)
    reached = np.full((len(origin), len(wanted)), NEVER)
    # For each airport, its legs so far and their departures, both from the last one on.
    rows: list[list[int]] = [[] for _ in range(airports)]
    times: list[list[int]] = [[] for _ in range(airports)]
    order = np.argsort(-departs, kind="stable")
    legs = zip(*(x[order].tolist() for x in (origin, destination, departs, arrives)), strict=True)
    for i, (a, b, leaves, lands) in enumerate(legs):
        onward = bisect_right(times[b], -(lands + CHANGE_MINUTES))
        if onward:
            reached[i] = reached[rows[b][onward - 1]]
        if b in wanted:
            reached[i, b - wanted.start] = lands
        np.minimum(fastest[a], reached[i] - leaves, out=fastest[a])
        if rows[a]:
            np.minimum(reached[i], reached[rows[a][-1]], out=reached[i])
        rows[a].append(i)
        times[a].append(-leaves)
    return np.where(fastest < NEVER // 2, fastest, NEVER)


def same_day_journeys(planned: DataFrame) -> DataFrame:
    """Airports that can be reached from each other within one flight date, on how many days and how fast.

    `planned` comes from `skytally.operators.connections.planned_legs`.  A
    journey changes planes as often as it needs to, at least `CHANGE_MINUTES`
    after each planned arrival.  Legs that share all their times are one leg.
    """
    legs = (
        planned.where("scheduled_time > 0")
        .select("flight_date", "origin_airport", "destination_airport", "departs", "arrives")
        .distinct()
    )

    def journeys(day: pa.Table) -> pa.Table:
        ends = [day.column(c).to_numpy(zero_copy_only=False) for c in ("origin_airport", "destination_airport")]
        names, place = np.unique(np.concatenate(ends), return_inverse=True)
        a, b = place[: len(day)], place[len(day) :]
        times = [day.column(c).to_numpy() for c in ("departs", "arrives")]
        width = max(1, BLOCK // len(day))
        parts = [
            fastest_of_day(a, b, *times, len(names), range(low, min(low + width, len(names))))
            for low in range(0, len(names), width)
        ]
        minutes = np.concatenate(parts, axis=1)
        direct = np.zeros(minutes.shape, bool)
        direct[a, b] = True
        np.fill_diagonal(minutes, NEVER)
        start, end = np.nonzero(minutes < NEVER)
        columns = [pa.array(names[start], pa.string()), pa.array(names[end], pa.string()), direct[start, end], minutes[start, end]]
        return pa.table(columns, names=["origin", "destination", "direct", "minutes"])

    found = legs.groupBy("flight_date").applyInArrow(journeys, "origin string, destination string, direct boolean, minutes long")
    return found.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("direct"), 1)).alias("direct_days"),
        F.min("minutes").alias("fastest_minutes"),
    )
