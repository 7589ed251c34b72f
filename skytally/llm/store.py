"""Intermediate tables in the shared folder, and count vectors summed over all tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skytally.session import ensure_checkpoint_dir

PART = 1 << 15


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps then start from files, so a lost executor costs only its
    own tasks, and a plan used twice is not computed twice.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(
    df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], length: int, kind: type = np.int64
) -> np.ndarray:
    """Add up a vector of counts of fixed length over all rows of `df`.

    `count(batch, vector)` adds one Arrow batch to its task's vector.  The
    vectors are cut into parts and each part is summed in one task, so what
    is shuffled depends on tasks times `length`, never on the rows, and the
    driver gets `length` numbers.  Sums stop at the largest value of `kind`.
    """
    length_up = -(-length // PART) * PART
    most = np.iinfo(kind).max

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length_up, kind)
        for batch in batches:
            count(batch, total[:length])
        for k, part in enumerate(total.reshape(-1, PART)):
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["part", "counts"]
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[k] = np.minimum(total.get(k, 0) + np.frombuffer(v, kind).astype(np.int64), most)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([v.astype(kind).tobytes() for v in total.values()], pa.binary())],
            names=["part", "counts"],
        )

    schema = "part int, counts binary"
    out = np.zeros(length_up, kind)
    for row in df.mapInArrow(counts, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["counts"], kind)
    return out[:length]


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(value, rows) for each run of equal values of an integer column; a run goes on across batches in parts."""
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield int(values[a]), batch.slice(a, b - a)
