"""Exact search for the highest inner products, by reading sorted lists without random access.

Every dimension of a block of vectors is a list sorted by value.  All lists
are read from both ends at once.  What is still unread of a list lies between
the last two values read, which bounds every score from below and above.  A
vector whose upper bound is under the k-th best lower bound cannot qualify and
is dropped; reading stops once few vectors are left, and their scores are then
resolved in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
TOGETHER = 256
"""Queries that read the lists side by side."""
DEPTHS = (0.3, 0.4, 0.45)
"""How far from each end the lists are read before the bounds are compared."""
LARGEST = 1 << 27

_FOUND = "query_id long, vec_id long, score long"


def best_of_block(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the `k` best vectors of a block for each query, its own id left out."""
    lists = np.sort(vectors, axis=0)
    n = len(vectors)
    x, out = vectors.astype(np.float64), []
    read = []
    for depth in DEPTHS:
        at = min(int(n * depth), (n - 1) // 2)
        low, high = lists[at].astype(np.float64), lists[n - 1 - at].astype(np.float64)
        seen = (x < low) | (x > high)
        read.append((np.where(seen, x, (low + high) / 2), np.where(seen, 0, (high - low) / 2)))
    for a in range(0, len(queries), TOGETHER):
        q, names = queries[a : a + TOGETHER], query_ids[a : a + TOGETHER]
        own = names[:, None] == ids[None, :]
        alive = ~own
        want = min(k, n)
        for known, unread in read:
            middle, slack = q @ known.T.astype(np.float64), np.abs(q) @ unread.T
            lower = np.where(own, -np.inf, middle - slack)
            bar = np.partition(lower, n - want, axis=1)[:, n - want]
            alive &= middle + slack >= (bar - 1e-9 * np.abs(bar))[:, None]
            if alive.sum() <= 2 * want * len(q):
                break
        of, at = np.nonzero(alive)
        for b in range(0, len(of), 1 << 17):
            i, j = of[b : b + (1 << 17)], at[b : b + (1 << 17)]
            out.append((names[i], ids[j], np.einsum("ij,ij->i", q[i], vectors[j])))
    query, vector, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.concatenate([[True], query[1:] != query[:-1]]) if len(query) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(new, np.arange(len(query)), 0))
    keep = np.arange(len(query)) - start < k
    return query[keep], vector[keep], score[keep]


def exact_top_k(embeddings: DataFrame, queries: str, k: int = 20, scale: int = 64) -> DataFrame:
    """The `k` highest scores of every query row against all other rows.

    `embeddings` needs `vec_id` and `embedding`; `queries` is a SQL condition
    on vec_id.  Components count as floor(scale * x), a score is the integer
    inner product, and ties go to the smaller vec_id.  Returns `query_id`,
    `rank` (from 1), `vec_id` and `score`.

    Left out are rows without vec_id, vectors that are null or hold null or
    non-finite components, and components of 2**27 or more once scaled, whose
    scores would not fit a long.  Vectors of different lengths are not
    compared.  Of rows that share a vec_id the lowest vector counts.
    """
    x = F.col("x")
    usable = F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST)
    )
    vectors = (
        embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select("vec_id", F.transform("embedding", lambda v: F.floor(v * scale).cast("int")).alias("x"))
        .groupBy("vec_id")
        .agg(F.min("x").alias("x"))
    )
    sizes = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(queries))).first()
    blocks, groups = sizes[0] // BLOCK_VECTORS + 1, sizes[1] // BLOCK_QUERIES + 1
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    length = F.size(x).alias("length")
    listed = vectors.select(
        length, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        F.lit(False).alias("asks"), "vec_id", "x",
    )
    asked = vectors.where(queries).select(
        length, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), group.alias("group"),
        F.lit(True).alias("asks"), "vec_id", "x",
    )

    def search(key: tuple, table: pa.Table) -> pa.Table:
        length = key[0].as_py()
        ids = table.column("vec_id").to_numpy()
        x = table.column("x").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(ids), length)
        asks = table.column("asks").to_numpy()
        found = [np.zeros(0, np.int64)] * 3
        if asks.any() and not asks.all():
            found = best_of_block(x[~asks], ids[~asks], x[asks], ids[asks], k)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    best = listed.unionByName(asked).groupBy("length", "block", "group").applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
