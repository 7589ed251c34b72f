"""Top-N selection and per-group ranking.

A global top N is `orderBy(...).limit(n)`, which Spark plans as
TakeOrderedAndProject: every task keeps its own N best rows and only those
reach the final merge, so no full sort or single-partition shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = ("asc", "desc")


def check_direction(order: str | None) -> str:
    if order not in DIRECTIONS:
        raise ValueError(f"ranking direction must be 'asc' or 'desc', got {order!r}")
    return order


def sort_columns(measure: str, keys: Sequence[str], order: str) -> list[Column]:
    """Measure in the given direction, ties by the key columns ascending."""
    check_direction(order)
    m = F.col(measure).asc() if order == "asc" else F.col(measure).desc()
    return [m, *[F.col(k).asc() for k in keys]]


def top_n(df: DataFrame, measure: str, keys: Sequence[str], order: str, n: int | None) -> DataFrame:
    """The first n rows by measure; n <= 0 (or null) gives no rows."""
    cols = sort_columns(measure, keys, order)
    return df.orderBy(*cols).limit(max(int(n or 0), 0))


def ranked_top_n(
    df: DataFrame, measure: str, keys: Sequence[str], order: str, n: int | None
) -> DataFrame:
    """`top_n` with a 1-based `rank` column.

    The window runs after the limit, over at most n rows.
    """
    cols = sort_columns(measure, keys, order)
    best = df.orderBy(*cols).limit(max(int(n or 0), 0))
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_per_group(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """The n rows with the largest measure inside each group, ties by key ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in keys])
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
