"""Exactly-once micro-batch output for `foreachBatch` sinks.

A micro-batch that is replayed after a failure carries the same epoch id
and the same rows.  Each epoch is written to its own attempt folder and
counts only once committed (Spark's `_SUCCESS` marker); an epoch that is
already committed is skipped, so a replay writes nothing twice and nothing
is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import storage


def _epoch_prefix(epoch: int) -> str:
    return f"e{epoch:012d}-"


def committed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed attempt folder per epoch (the first committed one in name order)."""
    found: dict[int, str] = {}
    for name in storage.list_dirs(spark, root):
        if not name.startswith("e"):
            continue
        epoch = int(name[1:13])
        if epoch not in found and storage.committed(spark, f"{root}/{name}"):
            found[epoch] = name
    return found


def is_committed(spark: SparkSession, root: str, epoch: int) -> bool:
    prefix = _epoch_prefix(epoch)
    return any(
        n.startswith(prefix) and storage.committed(spark, f"{root}/{n}")
        for n in storage.list_dirs(spark, root)
    )


def write_epoch(df: DataFrame, root: str, epoch: int) -> bool:
    """Write one epoch's rows unless that epoch is already committed; True when written."""
    spark = df.sparkSession
    if is_committed(spark, root, epoch):
        return False
    df.write.parquet(f"{root}/{_epoch_prefix(epoch)}{uuid.uuid4().hex[:8]}")
    return True


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed epochs' rows, each epoch once."""
    found = committed_epochs(spark, root)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{n}" for n in found.values()])


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed epoch's rows."""
    path = latest_epoch(spark, root)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The folder of the newest committed epoch (before `before`).

    Walks back from the newest folder, so earlier epochs cost no look at
    their files.
    """
    for name in reversed(storage.list_dirs(spark, root)):
        early = name.startswith("e") and (before is None or int(name[1:13]) < before)
        if early and storage.committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None
