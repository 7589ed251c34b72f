"""Validation, blank filling, quarantine, de-duplication and correction merging.

A delivered flight row is *valid* when year, month, day, day_of_week and
flight_number are present and year-month-day is a real calendar date.  Every
report works on valid rows only; invalid rows are kept in a quarantine with
their reason so that they can be repaired.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import (
    code,
    flight_date,
    missing_required,
    required_present,
)
from skytally.schema import (
    FLIGHT_COLUMNS,
    OPTIONAL_INT_COLUMNS,
    RAW_COLUMNS,
    STRING_COLUMNS,
)
from skytally.session import tasks_for, written


def valid_flights(raw: DataFrame) -> DataFrame:
    """Valid rows of a raw flight table with `flight_date` added.

    The null checks are plain IS NOT NULL predicates, so Parquet receives them
    as pushed filters; the calendar check runs in generated code.
    """
    return (
        raw.where(required_present())
        .withColumn("flight_date", flight_date())
        .where(F.col("flight_date").isNotNull())
    )


def fill_blanks(df: DataFrame) -> DataFrame:
    """Optional integers become 0 and text columns become "" when null."""
    fills: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(0)) for c in OPTIONAL_INT_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit("")) for c in STRING_COLUMNS})
    return df.withColumns(fills)


def clean_flights(raw: DataFrame) -> DataFrame:
    """The typed clean flight table: valid rows, blanks filled, 31 columns plus flight_date."""
    return fill_blanks(valid_flights(raw)).select(*FLIGHT_COLUMNS, "flight_date")


def invalid_reason() -> Column:
    """Why a raw row is invalid, or null when it is valid."""
    return (
        F.when(missing_required(), F.lit("missing_required"))
        .when(flight_date().isNull(), F.lit("impossible_date"))
    )


QUARANTINE_COLUMNS = [
    "source_file",
    "loaded_at",
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "reason",
]


def quarantined_flights(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, one per input row, with the reason."""
    return (
        raw.withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def check_strict(raw: DataFrame) -> None:
    """Fail on the first invalid row: used by strict loads."""
    bad = quarantined_flights(raw).limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(
            f"invalid flight row ({row['reason']}) in {row['source_file']}: "
            f"{row['year']}-{row['month']}-{row['day']} {row['airline']} {row['flight_number']}"
        )


def equal_rows_together(raw: DataFrame) -> DataFrame:
    """Raw rows shuffled so that equal rows meet in one task, before anything is grouped.

    Hardly any row repeats within one part of the input.  Grouping there first,
    as Spark does by itself, would hold and spill whole rows and save nothing.
    """
    return raw.select(*RAW_COLUMNS).repartition(*RAW_COLUMNS)


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns equal, nulls equal)."""
    return equal_rows_together(raw).dropDuplicates()


KEY_COLUMNS = ["flight_date", "_k_airline", "flight_number", "_k_origin"]
DATE_PARTS = ["year", "month", "day"]
WORD_BITS = 20
"""Flight keys delivered more than once are marked in 2^20 words of 64 bits, however many flights there are."""


def _newest(valid: DataFrame, within: Column | None, first: Column | None, by_date: bool, tasks: list[int]) -> DataFrame:
    """The newest version `_v` for each flight key, and each value of `within` if given."""
    # The date gives its parts back, and the load time and file lead the order, so none of them is carried twice.
    leading = [*([] if first is None else ["_first"]), "loaded_at", "source_file"]
    ordered = F.struct(*leading, *[c for c in RAW_COLUMNS if c not in [*leading, *DATE_PARTS]])
    carried = valid.select(
        "flight_date",
        *[c for c in RAW_COLUMNS if c not in DATE_PARTS],
        *[] if within is None else [within.alias("within")],
        *[] if first is None else [first.alias("_first")],
    )
    # Shuffled before it is grouped: few flights have two versions in one part of the input, which would be sorted whole.
    # A task sorts whole rows, so more rows go to more tasks.
    dates = ("flight_date", "flight_number")
    together = carried.repartitionByRange(*tasks, *dates) if by_date else carried.repartition(*tasks, *dates)
    keyed = together.withColumns({"_k_airline": code("airline"), "_k_origin": code("origin_airport")})
    return keyed.groupBy(*KEY_COLUMNS, *[] if within is None else ["within"]).agg(F.max(ordered).alias("_v"))


def _version_columns() -> list[Column]:
    """The raw columns of the rows that `_newest` returns."""
    parts = {"year": F.year("flight_date"), "month": F.month("flight_date"), "day": F.day("flight_date")}
    return [parts.get(c, F.col("_v")[c]).alias(c) for c in RAW_COLUMNS]


def _split_by_versions(valid: DataFrame, tasks: list[int]) -> tuple[DataFrame, DataFrame]:
    """Rows that are the only version of their flight, and all others.

    Hashes of the flight keys are counted, and those that occur again are
    marked in a table of bounded size that every task gets.  Where two keys
    share a mark, single versions are among the others as well.
    """
    key = F.xxhash64("flight_date", code("airline"), "flight_number", code("origin_airport"))
    word, bit = F.shiftrightunsigned("_key", 64 - WORD_BITS), F.col("_key").bitwiseAND(63).cast("int")
    marks = written(
        valid.select(key.alias("_key"))
        .repartition(*tasks, "_key")
        .groupBy("_key")
        .count()
        .where("count > 1")
        .select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mark"))
        .groupBy("_word")
        .agg(F.bit_or("_mark").alias("_marks"))
    )
    marked = valid.withColumn("_key", key).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    again = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return tuple(marked.where(c).drop("_key", "_word", "_marks") for c in (~again, again))


def latest_versions(
    valid: DataFrame,
    within: Column | None = None,
    first: Column | None = None,
    by_date: bool = False,
    tasks: list[int] | None = None,
) -> DataFrame:
    """The newest version of each flight leg among valid rows.

    Key: (flight_date, airline, flight_number, origin_airport), codes exact
    with null as "".  The newest version is the greatest loaded_at, then the
    greatest source_file, then the greatest row over all columns in output
    order, nulls first.  That is `max` of a struct led by the ordering columns.
    Only one version of a key is held at a time, however many there are.

    With `within`, the newest version for each value of that column is kept,
    and the value is returned as `within`.  With `first`, the greatest value
    of that column decides before the load time does, null being the lowest.
    With `by_date`, each task returns a range of flight dates in order, ready
    to be stored by date.  `tasks` is what `tasks_for` returns for `valid`, if
    that is known already.

    Of a large table, only flights with several versions are shuffled, unless
    `by_date` asks for all rows in order.  `valid` is then read several times.
    """
    extra = [] if within is None else ["within"]
    tasks = tasks_for(valid) if tasks is None else tasks
    alone, others = (None, valid) if by_date or not tasks else _split_by_versions(valid, tasks)
    newest = _newest(others, within, first, by_date, tasks).select(*_version_columns(), "flight_date", *extra)
    if alone is None:
        return newest
    return alone.select(*RAW_COLUMNS, "flight_date", *[] if within is None else [within.alias("within")]).unionByName(newest)


def versions_as_of(valid: DataFrame, cuts: Sequence[int], tasks: list[int] | None = None, once: bool = False) -> DataFrame:
    """The newest version of each flight leg at several load times.

    `cuts` are ascending times in microseconds since 1970.  A returned row was
    the newest one loaded before cut i (counted from 0) for all i from its
    column `since` up to but not including `until`; it is the newest of all if
    `until` is above `len(cuts)`.  `tasks` is as in `latest_versions`.  With
    `once`, `valid` is costly to compute, and all of it is shuffled instead of
    being read several times.
    """
    loaded = F.unix_micros("loaded_at")
    since = reduce(lambda a, b: a + b, [F.when(loaded >= c, 1).otherwise(0) for c in cuts], F.lit(0))
    until = F.lead("within", 1, len(cuts) + 1).over(Window.partitionBy(*KEY_COLUMNS).orderBy("within"))
    tasks = tasks_for(valid) if tasks is None else tasks
    alone, others = (None, valid) if once or not tasks else _split_by_versions(valid, tasks)
    versions = _newest(others, since, None, False, tasks).withColumn("until", until).select(
        *_version_columns(), "flight_date", F.col("within").alias("since"), "until"
    )
    if alone is None:
        return versions
    return alone.select(*RAW_COLUMNS, "flight_date", since.alias("since"), F.lit(len(cuts) + 1).alias("until")).unionByName(versions)


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: the curated table after applying a batch of incoming valid rows.

    Replaces a key when the incoming version is newer and inserts new keys.
    The rule is a maximum over versions, so applying batches in any order, or
    the same batch twice, gives the same table.
    """
    cols = RAW_COLUMNS + ["flight_date"]
    return latest_versions(current.select(*cols).unionByName(incoming.select(*cols)), by_date=True)
