"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded on its own; a gated attention network, learned from the
documents' labels, weighs the passages; the weighted sum of their encodings
gives the score.  A document can so be judged by the few passages that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.samples import cut_off, labelled_sample
from skytally.llm.words import Words, words

PASSAGE = 50
"""Words in a passage; the last one of a text may be shorter."""
BYTES = 128
FEATURES = BYTES + 5
HIDDEN, GATE = 32, 16
PER_CLASS = 3000
EPOCHS, BATCH, RATE = 12, 32, 0.004


def passages(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, bounds of each text's passages); a blank text has one passage of zeros."""
    n = np.diff(found.bounds)
    many = np.maximum(1, -(-n // PASSAGE))
    bounds = np.concatenate([[0], np.cumsum(many)])
    total = int(bounds[-1])
    out = np.zeros((total, FEATURES), np.float32)
    if not len(found.hashes):
        return out, bounds
    place = np.arange(len(found.hashes)) - np.repeat(found.bounds[:-1], n)
    of = np.repeat(bounds[:-1], n) + place // PASSAGE
    size = np.bincount(of, minlength=total)
    length = found.ends - found.starts
    letters = np.bincount(of, length, total)
    word_of = np.repeat(of, length)
    at = np.arange(len(word_of)) + np.repeat(found.starts - np.cumsum(length) + length, length)
    kind = np.minimum(found.data[at], BYTES - 1).astype(np.int64)
    table = np.bincount(word_of * BYTES + kind, minlength=total * BYTES).reshape(total, BYTES)
    out[:, :BYTES] = np.sqrt(table / np.maximum(letters, 1)[:, None])
    order = np.lexsort((found.hashes, of))
    word, where = found.hashes[order], of[order]
    new = np.concatenate([[True], (word[1:] != word[:-1]) | (where[1:] != where[:-1])])
    some = np.maximum(size, 1)
    out[:, BYTES] = np.bincount(where[new], minlength=total) / some
    same = np.concatenate([[False], (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])])
    out[:, BYTES + 1] = np.bincount(of, same, total) / some
    out[:, BYTES + 2] = letters / some / 10
    out[:, BYTES + 3] = np.log1p(size) / 4
    out[:, BYTES + 4] = np.bincount(of, length == 1, total) / some
    return out, bounds


class AttentionModel:
    """Passage encoder, gated attention and linear output, with their gradients."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread, self.shift = mean, spread, 0.0
        self.weights = {
            "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)),
            "encode_bias": np.zeros(HIDDEN),
            "tanh": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)),
            "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)),
            "attend": rng.normal(0, GATE**-0.5, GATE),
            "out": np.zeros(HIDDEN),
            "out_bias": np.zeros(1),
        }

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, tuple]:
        """(value of each document, what the gradients need)."""
        w = self.weights
        x = (x - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        e = (t * g) @ w["attend"]
        n = np.diff(bounds)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, bounds[:-1]), n))
        a = e / np.repeat(np.add.reduceat(e, bounds[:-1]), n)
        z = np.add.reduceat(a[:, None] * h, bounds[:-1])
        return z @ w["out"] + w["out_bias"][0] + self.shift, (x, h, t, g, a, z, n)

    def gradients(self, error: np.ndarray, kept: tuple, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the summed loss, `error` being its derivative by each document's value."""
        w = self.weights
        x, h, t, g, a, z, n = kept
        dz = np.repeat(error, n)[:, None] * w["out"]
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, bounds[:-1]), n))
        dt = de[:, None] * w["attend"] * g * (1 - t * t)
        dg = de[:, None] * w["attend"] * t * g * (1 - g)
        dh = a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T
        dx = dh * (1 - h * h)
        return {
            "encode": x.T @ dx,
            "encode_bias": dx.sum(0),
            "tanh": h.T @ dt,
            "gate": h.T @ dg,
            "attend": de @ (t * g),
            "out": error @ z,
            "out_bias": np.array([error.sum()]),
        }


def train(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, shares: tuple[float, float]) -> AttentionModel:
    """Fit the model with Adam; a fifth of the documents places the score of 0.5."""
    model = AttentionModel(x.mean(0), x.std(0) + 0.01)
    rng = np.random.default_rng(0)
    kept, fit = np.split(rng.permutation(len(labels)), [len(labels) // 5])
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0

    def pick(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in docs])
        return x[rows], np.concatenate([[0], np.cumsum(bounds[docs + 1] - bounds[docs])])

    for _ in range(EPOCHS):
        order = rng.permutation(fit)
        for at in range(0, len(order), BATCH):
            docs = order[at : at + BATCH]
            rows, cut = pick(docs)
            value, state = model.forward(rows, cut)
            error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[docs]) / len(docs)
            step += 1
            for k, d in model.gradients(error, state, cut).items():
                d = d + 1e-4 * model.weights[k]
                first[k] += 0.1 * (d - first[k])
                second[k] += 0.001 * (d * d - second[k])
                size = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                model.weights[k] -= RATE * first[k] / (1 - 0.9**step) / size
    if len(kept):
        model.shift = -cut_off(model.forward(*pick(kept))[0], labels[kept], shares)
    return model


def quality_scores(
    docs: DataFrame, labels: DataFrame, learn: str = "true", per_class: int = PER_CLASS, label: str = "quality"
) -> DataFrame:
    """Score every whole text: `doc_id`, `score` (0 to 1) and `predicted` (1, good, from 0.5 on).

    `docs` needs `doc_id` and `text`, `labels` needs `doc_id` and `quality`.
    The model learns from at most `per_class` documents of each class among
    those that meet the SQL condition `learn` on doc_id; nothing but the text
    enters a score.  Null and blank texts are one empty passage.  Without any
    labels every text scores 0.5.
    """
    sample, sizes = labelled_sample(docs, labels, label, learn, per_class)
    rows = sample.orderBy("doc_id", "text").collect()
    total = max(1, sum(sizes.values()))
    shares = (sizes.get(0, 0) / total, sizes.get(1, 0) / total)
    parts = [passages(found) for found in words(pa.array([r["text"] for r in rows], pa.string()))]
    model = None
    if parts:
        x = np.concatenate([p for p, _ in parts])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
        model = train(x, bounds, np.array([r["label"] for r in rows]), shares)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            values = [np.zeros(0)]
            for found in words(batch.column("text")):
                values.append(model.forward(*passages(found))[0] if model else np.zeros(len(found)))
            found = 1 / (1 + np.exp(-np.clip(np.concatenate(values), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
