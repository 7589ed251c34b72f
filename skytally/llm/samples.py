"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: str, per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """At most `per_class` labelled documents of each class, and how many there are in all.

    `learn` is a SQL condition on `doc_id`; rows that fail it are never used.
    The sample takes the lowest hashes of doc_id, so it is the same for the
    same rows, whatever their order.  A repeated doc_id counts once, with its
    smallest text.  Returns `doc_id`, `text` and `label`.
    """
    known = (
        labels.where(learn)
        .where(F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .join(docs.select(F.col("doc_id").cast("long")).distinct(), "doc_id")
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order, "doc_id").limit(per_class)
    chosen = chosen.unionByName(known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")), sizes


def cut_off(values: np.ndarray, labels: np.ndarray, shares: tuple[float, float]) -> float:
    """The value from which on calling a row 1 makes the fewest errors.

    Rows are weighted so that each class counts by its true share, not by its
    share of the sample.  0 where a class is missing.
    """
    seen = np.bincount(labels, minlength=2)
    if not seen.all():
        return 0.0
    order = np.argsort(values, kind="stable")
    weight = (np.array(shares) / seen)[labels[order]]
    wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, weight, -weight))])
    least = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    at = int(least[len(least) // 2])
    edges = np.concatenate([[values.min() - 1], values[order], [values.max() + 1]])
    return float((edges[at] + edges[at + 1]) / 2)
