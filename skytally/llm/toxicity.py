"""Toxicity scores from bags of subwords.

Every run of three to six bytes of a word has a vector.  A text is the mean of
its subwords' vectors, and a linear softmax turns that mean into a score.
Vectors and softmax are trained together, so a misspelling that was never seen
still scores by the runs it shares with known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.samples import cut_off, labelled_sample
from skytally.llm.words import slices

SHORTEST, LONGEST = 3, 6
BUCKETS = 1 << 18
SIZE = 8
PER_CLASS = 3000
EPOCHS = 8
RATE = 0.1

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[9:14] = 32


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, bucket) of every subword of each length; a subword may touch the blanks around its word."""
    data = _PLAIN[data]
    n = len(data)
    stop = np.full(n + 1, n, np.int64)
    blanks = np.flatnonzero(data == 32)
    stop[blanks] = blanks + 1
    stop[offsets] = offsets
    stop = np.minimum.accumulate(stop[::-1])[::-1][1:]
    code = np.zeros(n, np.uint64)
    room = stop - np.arange(n)
    for size in range(1, LONGEST + 1):
        code = code[: n - size + 1] * np.uint64(0x100000001B3) + data[size - 1 :] + np.uint64(1)
        if size >= SHORTEST:
            at = np.flatnonzero(room[: len(code)] >= size)
            code_at = code[at] * np.uint64(0x9E3779B97F4A7C15)
            yield at, (code_at >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
        if len(code) < 2:
            return


@dataclass
class SubwordModel:
    """Trained vectors, already multiplied with the softmax: one number for each bucket."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The chance of label 1 for each text, in order."""
        for _, data, offsets in slices(column):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for at, bucket in subwords(data, offsets) if len(data) else ():
                sums = np.concatenate([[0], np.cumsum(self.weights[bucket], dtype=np.float64)])
                cut = np.searchsorted(at, offsets)
                total += np.diff(sums[cut])
                count += np.diff(cut)
            yield 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: list[str], labels: list[int], shares: tuple[float, float], epochs: int = EPOCHS) -> SubwordModel:
    """Fit vectors and softmax by stochastic gradient descent.

    A fifth of the texts is kept back to place the score of 0.5 where the
    fewest errors fall; `shares` has the true share of each class for that.
    """
    rng = np.random.default_rng(0)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = [b for _, b in subwords(data, np.array([0, len(data)]))] if len(data) else []
        bucket, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        bags.append((bucket, (n / max(1, n.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    softmax = np.zeros((2, SIZE), np.float32)
    bias = np.zeros(2, np.float32)
    y = np.array(labels, np.int64)
    kept, fit = np.split(rng.permutation(len(bags)), [len(bags) // 5])
    steps, step = epochs * len(fit), 0
    for _ in range(epochs):
        for i in rng.permutation(fit):
            rate = RATE * (1 - step / steps)
            step += 1
            bucket, share = bags[i]
            mean = share @ vectors[bucket]
            z = softmax @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[y[i]] -= 1
            back = error @ softmax
            softmax -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            vectors[bucket] -= (rate * len(bucket) * share)[:, None] * back
    weights = vectors @ (softmax[1] - softmax[0])
    values = np.array([share @ weights[bucket] for bucket, share in bags], np.float64)
    return SubwordModel(weights, -cut_off(values[kept], y[kept], shares))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learn: str = "true", per_class: int = PER_CLASS, label: str = "toxic"
) -> DataFrame:
    """Score every whole text: `doc_id`, `score` (0 to 1) and `predicted` (1 from 0.5 on).

    `docs` needs `doc_id` and `text`, `labels` needs `doc_id` and `toxic`.
    The model learns from at most `per_class` documents of each class among
    those that meet the SQL condition `learn` on doc_id; nothing but the text
    enters a score.  Null and empty texts get the score of a text without
    subwords.  Without any labels every text scores 0.5.
    """
    sample, sizes = labelled_sample(docs, labels, label, learn, per_class)
    rows = sample.orderBy("doc_id", "text").collect()
    total = max(1, sum(sizes.values()))
    shares = (sizes.get(0, 0) / total, sizes.get(1, 0) / total)
    model = train([r["text"] or "" for r in rows], [r["label"] for r in rows], shares)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([*sent.value.scores(batch.column("text")), np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
