"""Planned connections between flights, and how many of them were missed.

An inbound and an onward leg form a connection when the wait between them lies
in a range; it holds when the wait that was flown is long enough as well.  At a
hub the pairs are far too many to list.  Legs are first counted by planned and
actual minute, and the pairs at an airport are then counted by halving the
range of actual minutes again and again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import zero_if_null
from skytally.operators.legs import departure_minute

PERIOD = 28 * 1440
"""Minutes of an airport's connections that are counted together."""


def planned_legs(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Legs with the UTC minutes of their planned departure (`departs`) and arrival (`arrives`).

    Legs without codes, clock time or planned duration, or from an airport
    without a time zone, are left out.
    """
    known = legs.where("origin_airport is not null and destination_airport is not null and scheduled_time is not null")
    return (
        known.join(zones.select(F.col("iata_code").alias("_code"), "time_zone"), F.col("origin_airport") == F.col("_code"))
        .withColumn("departs", departure_minute())
        .where("departs is not null")
        .withColumn("arrives", F.col("departs") + F.col("scheduled_time"))
        .drop("_code", "time_zone")
    )


def weight_at_least(
    values: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray
) -> np.ndarray:
    """For each query, the weight of the places from `low` up to `high` whose value is `least` or more.

    Places are split by one bit of their value's rank at a time, from the
    highest, keeping their order; a query's range stays a range in each half.
    All queries move together, so the work is places plus queries for each bit.
    """
    ranks, place = np.unique(values, return_inverse=True)
    least = np.searchsorted(ranks, least)
    total = np.zeros(len(low), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        one = (place >> bit & 1).astype(bool)
        ones = np.concatenate([[0], np.cumsum(one)])
        weight = np.concatenate([[0], np.cumsum(np.where(one, weights, 0))])
        up = (least >> bit & 1).astype(bool)
        total += np.where(up, 0, weight[high] - weight[low])
        zeros = len(place) - ones[-1]
        low = np.where(up, zeros + ones[low], low - ones[low])
        high = np.where(up, zeros + ones[high], high - ones[high])
        order = np.argsort(one, kind="stable")
        place, weights = place[order], weights[order]
    sums = np.concatenate([[0], np.cumsum(weights)])
    return total + sums[high] - sums[low]


def _pairs(inbound: pa.Table, onward: pa.Table, key: str | None, shortest: int, longest: int) -> tuple[int, int]:
    """(planned, held) connections; with `key`, only those between legs that share it."""

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).to_numpy().astype(np.int64)

    # Each shared key gets a stretch of time of its own, so that one search serves all keys.
    first = min(column(t, "planned").min() for t in (inbound, onward))
    span = max(column(t, "planned").max() for t in (inbound, onward)) - first + longest + 1
    if key:
        names = np.unique(np.concatenate([t.column(key).to_numpy(zero_copy_only=False) for t in (inbound, onward)]))
    planned = [
        column(t, "planned") - first
        + (span * np.searchsorted(names, t.column(key).to_numpy(zero_copy_only=False)) if key else 0)
        for t in (inbound, onward)
    ]
    order = np.argsort(planned[1], kind="stable")
    low = np.searchsorted(planned[1][order], planned[0] + shortest, "left")
    high = np.searchsorted(planned[1][order], planned[0] + longest, "right")
    many, more = column(inbound, "legs"), column(onward, "legs")[order]
    sums = np.concatenate([[0], np.cumsum(more)])
    flown = [column(t, "flown").astype(bool) for t in (inbound, onward)]
    held = weight_at_least(
        column(onward, "actual")[order], np.where(flown[1][order], more, 0), low, high, column(inbound, "actual") + shortest
    )
    return int((many * (sums[high] - sums[low])).sum()), int((many * held)[flown[0]].sum())


def missed_connections(planned: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport: planned connections, how many were missed, and their share.

    `planned` comes from `planned_legs`.  The onward leg is planned to leave
    `shortest` to `longest` minutes after the inbound leg arrives and does not
    fly back to where that came from.  The connection is missed when either
    leg is cancelled, the inbound one is diverted, or delays leave less than
    `shortest` minutes.
    """
    gone = zero_if_null("cancelled") == 1
    inbound = F.struct(
        F.col("destination_airport").alias("airport"), F.col("origin_airport").alias("other"), F.lit(True).alias("inbound"),
        F.col("arrives").alias("planned"), (F.col("arrives") + zero_if_null("arrival_delay")).alias("actual"),
        (~gone & (zero_if_null("diverted") != 1)).alias("flown"), F.floor(F.col("arrives") / PERIOD).alias("period"),
    )

    def onward(period: F.Column) -> F.Column:
        return F.struct(
            F.col("origin_airport").alias("airport"), F.col("destination_airport").alias("other"), F.lit(False).alias("inbound"),
            F.col("departs").alias("planned"), (F.col("departs") + zero_if_null("departure_delay")).alias("actual"),
            (~gone).alias("flown"), period.alias("period"),
        )

    # An onward leg can follow arrivals of all periods that its wait reaches back to.
    periods = F.sequence(*[F.floor((F.col("departs") - wait) / PERIOD) for wait in (longest, shortest)])
    # Shuffled once, to where the pairs are counted: few legs share all their minutes within one part of the input.
    counted = (
        planned.select(F.inline(F.concat(F.array(inbound), F.transform(periods, onward))))
        .repartition("airport", "period")
        .groupBy("airport", "other", "inbound", "planned", "actual", "flown", "period")
        .agg(F.count(F.lit(1)).alias("legs"))
    )

    def count(group: pa.Table) -> pa.Table:
        sides = [group.filter(group.column("inbound") if side else pc.invert(group.column("inbound"))) for side in (1, 0)]
        total = np.zeros(2, np.int64)
        if all(map(len, sides)):
            total = np.subtract(_pairs(*sides, None, shortest, longest), _pairs(*sides, "other", shortest, longest))
        return pa.table({"airport": group.column("airport")[:1], "connections": [int(total[0])], "held": [int(total[1])]})

    return (
        counted.groupBy("airport", "period")
        .applyInArrow(count, "airport string, connections long, held long")
        .groupBy("airport")
        .agg(F.sum("connections").alias("connections"), F.sum(F.col("connections") - F.col("held")).alias("missed"))
        .where("connections > 0")
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )
