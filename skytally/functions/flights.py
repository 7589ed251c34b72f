"""Expressions over flight rows.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.schema import REQUIRED_COLUMNS


def flight_date() -> Column:
    """The calendar date of year/month/day, or null when it does not exist.

    30 February or month 13 give null instead of rolling into the next month.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), zero, zero, zero
    ).cast("date")


def missing_required() -> Column:
    """True when any required field (date parts, weekday, flight number) is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS])


def required_present() -> Column:
    """True when all required fields are present; written as IS NOT NULL so it reaches the scan."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS])


def is_valid_flight() -> Column:
    """A row is valid when the required fields are present and the date is real."""
    return required_present() & flight_date().isNotNull()


def code(name: str) -> Column:
    """A code column compared exactly as stored, with null grouped as the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def zero_if_null(name: str) -> Column:
    """An optional number where a blank means 0."""
    return F.coalesce(F.col(name), F.lit(0))


def cause_reason(cause_column: str) -> Column:
    """The reason label of a delay-cause column: its name in upper case."""
    return F.lit(cause_column.upper())


def percent_share(part: Column, total: Column) -> Column:
    """Whole-number percentage of part in total, halves away from zero, 0.0 on a zero total."""
    share = F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))
    return F.coalesce(F.round(share, 0), F.lit(0.0))


def iso_weekday(date_col: Column) -> Column:
    """Weekday of a date with Monday = 1 and Sunday = 7."""
    return ((F.dayofweek(date_col) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def scheduled_hour(name: str = "scheduled_departure") -> Column:
    """Hour 0..23 of an HHMM text, null unless it is four ASCII digits with a valid hour."""
    text = F.col(name)
    hour = F.substring(text, 1, 2).cast("int")
    ok = text.rlike(r"^[0-9]{4}$") & (F.substring(text, 1, 2) <= F.lit("23"))
    return F.when(ok, hour)


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles on a sphere of radius 3958.8 miles."""
    radius = 3958.8
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
