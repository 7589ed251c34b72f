"""Write a table as shuffled shards of equal length, in two passes over external storage.

The first pass scatters all records into buckets by a seeded hash; each bucket
fits into memory.  The second pass gives every bucket a Fisher-Yates shuffle
and writes it.  The buckets in turn then hold the records in random order, and
shards are equal cuts of that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.llm.store import runs

BUCKET_BYTES = 32 << 20
"""Text that a bucket holds on average."""
RUN_BYTES = 4 * BUCKET_BYTES
"""A bucket is shuffled in runs of this size if equal records fill it beyond that."""
ROWS_OUT = 2000

PLACE = [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> T.StructType:
    """Write all records of `docs` below `path`, one folder for each shard, and return their schema.

    `docs` needs `doc_id` and `text` and keeps all its columns; columns named
    `shard` and `slot` are replaced by the record's shard and its place in it,
    from 0 without gaps.  Shards differ by one record at most.  The same
    records and seed give the same shards, however the input is stored.

    Records with null or empty texts or without a doc_id are records like all
    others, and so is each copy of a repeated one.  Records equal in doc_id and text lie in one
    bucket.  An empty table gives no files.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucket = F.pmod(order, F.lit(buckets)).cast("int")
    held = np.zeros(buckets, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().collect():  # one number for each bucket
        held[row["bucket"]] = row["count"]
    total, before = int(held.sum()), np.cumsum(held) - held

    record = T.StructType([T.StructField("record", docs.schema, False), *PLACE])

    def shuffled(number: int, at: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        place = before[number] + at + np.arange(len(rows))
        shard = place * shards // total
        slot = place + (-shard * total) // shards
        # numpy's permutation is a Fisher-Yates shuffle.
        rows = rows.take(np.random.default_rng([seed, number, at]).permutation(len(rows)))
        rows = pa.table([rows.column("record"), pa.array(shard, pa.int32()), pa.array(slot)], names=record.names)
        yield from rows.to_batches(ROWS_OUT)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at, size, parts = -1, 0, 0, []
        for number, rows in runs(batches, "bucket"):
            if parts and (number != now or size > RUN_BYTES):
                yield from shuffled(now, at, parts)
                at, size, parts = at + sum(map(len, parts)), 0, []
            if number != now:
                now, at = number, 0
            parts.append(rows)
            size += rows.nbytes
        if parts:
            yield from shuffled(now, at, parts)

    scattered = docs.select(F.struct("*").alias("record"), bucket.alias("bucket"), order.alias("order"))
    (
        scattered.repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket", "order")
        .select("record", "bucket")
        .mapInArrow(shuffle, record)
        .select("record.*", "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )
    return T.StructType([*docs.schema.fields, *PLACE])


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of a folder of shards; a filter on `shard` reads only that shard's files."""
    return spark.read.schema(schema).parquet(path)
