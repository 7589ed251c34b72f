"""Both classifiers on held-out documents. The insults and junk are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skytally.llm.quality import FEATURES, AttentionModel, quality_scores
from skytally.llm.samples import labelled_sample
from skytally.llm.toxicity import toxicity_scores

ODD = [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "x" * 60_000), (10_004, "w " * 60_000)]


def texts(bad):
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9))) for _ in range(900)]
    for i in range(900):
        yield i, bad(rnd, rnd.choices(vocabulary, k=rnd.choice([30, 120, 400]))) if i % 4 == 0 else " ".join(
            rnd.choices(vocabulary, k=rnd.choice([30, 120, 400]))
        )


def insulted(rnd, words):
    stem = rnd.choice(["blorptwit", "snarkwump"])
    for at in range(0, len(words), 25):
        cut = rnd.randrange(len(stem))
        words[at] = stem[:cut] + rnd.choice("klmnop") + stem[cut + 1 :]  # always misspelt, rarely twice alike
    return " ".join(words)


def shouted(rnd, words):
    """Junk in a part of the text only."""
    return " ".join([*words[:20], *(f"{w.upper()}!!" for w in words[20:60]), *words[60:]])


@pytest.mark.parametrize("scores, label, bad", [(toxicity_scores, "toxic", insulted), (quality_scores, "quality", shouted)])
def test_held_out_accuracy(spark, scores, label, bad):
    rows = list(texts(bad))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in [*rows, *ODD]], "doc_id long, text string, score double")
    truth = {i: int(i % 4 == 0) if label == "toxic" else int(i % 4 != 0) for i, _ in rows}
    labels = spark.createDataFrame([*truth.items(), (5, None), (77_777, 1)], f"doc_id long, {label} int")
    got = {r["doc_id"]: r for r in scores(docs, labels, "doc_id % 3 <> 1").collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    held = [i for i in truth if i % 3 == 1]
    assert np.mean([got[i]["predicted"] == truth[i] for i in held]) > 0.95
    assert scores(docs.limit(0), labels).collect() == []
    assert {r["score"] for r in scores(docs.limit(5), labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("scores, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_repeated_rows_stay_within_the_sample(spark, scores, label):
    docs = spark.createDataFrame([(i // 400, f"word{i} other words") for i in range(1600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], f"doc_id long, {label} int")
    sample, sizes = labelled_sample(docs, labels, label, "true", 1)
    assert sample.count() == 2 and sizes == {0: 2, 1: 2}
    assert sorted(tuple(r) for r in scores(docs, labels, per_class=1).groupBy("doc_id").count().collect()) == [(i, 400) for i in range(4)]


def test_attention_gradients():
    rng = np.random.default_rng(4)
    x, bounds, y = rng.normal(size=(9, FEATURES)), np.array([0, 4, 5, 9]), np.array([1, 0, 1])
    model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
    model.weights["out"] = rng.normal(size=len(model.weights["out"]))

    def loss():
        z = model.forward(x, bounds)[0]
        return np.log1p(np.exp(z)).sum() - (y * z).sum()

    value, state = model.forward(x, bounds)
    found = model.gradients(1 / (1 + np.exp(-value)) - y, state, bounds)
    for name, w in model.weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        down = loss()
        w[at] += 1e-5
        assert found[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-6)
