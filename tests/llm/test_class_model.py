"""The class model: exact word counts, a proper gain over them, and clusters that make sense."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np

from skytally.llm.class_model import class_model_scores, exchange

WORD = re.compile("[^\x20\x09-\x0d]+")


def likelihood(pairs, of, classes):
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    return sum(s * (x * np.log(np.maximum(x, 1))).sum() for s, x in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))


def test_exchange_ends_where_no_single_move_gains():
    rng = np.random.default_rng(1)
    pairs = rng.poisson(rng.gamma(0.3, 20, (30, 30)))
    of = exchange(pairs, 4, sweeps=100)
    best = likelihood(pairs, of, 4)
    assert best > likelihood(pairs, np.arange(30) % 4, 4)
    for unit in range(30):
        for other in range(4):
            moved = of.copy()
            moved[unit] = other
            assert likelihood(pairs, moved, 4) <= best + 1e-5


def made_up_rows():
    """Two invented languages whose words never mix within a text."""
    rnd = random.Random(2)
    tongues = [["".join(rnd.choice(a) for _ in range(4)) for _ in range(300)] for a in ("abcde", "vwxyz")]
    rows = [(i, " ".join(rnd.choices(tongues[i % 2], k=rnd.choice([3, 50, 200])))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, "Unseen wOrds é"), (303, "q" * 50_000)]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr("skytally.llm.class_model.HEAD_WORDS", 100)
    rows = made_up_rows()
    held = {i for i, _ in rows if i % 5 == 2 or i > 299}
    tokens = {i: WORD.findall((t or "").lower()) + [""] for i, t in rows}
    count = collections.Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(count.values())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    got = {r["doc_id"]: r for r in class_model_scores(docs, "doc_id % 5 = 2 or doc_id > 299").collect()}
    assert got.keys() == tokens.keys()
    for i, words in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i in held, len(words), total)
        assert r["n_known"] == sum(w in count for w in words)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert abs(r["base_score"] - base) < 1e-6
        assert r["score"] < 0
    ours, base = (sum(got[i][c] for i in held if i < 300) for c in ("score", "base_score"))
    assert ours > base + 0.15 * sum(len(tokens[i]) for i in held if i < 300)


def test_every_word_has_a_class_of_its_own(spark):
    """Two invented languages share all endings, and most words are too rare to be among the top words."""
    rnd = random.Random(3)
    tongues = [[f"{a}{k}{''.join(rnd.choices('xyz', k=3))}" for k in range(3000)] for a in "ab"]
    rows = [(i, " ".join(rnd.choices(tongues[i % 2], k=200))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = class_model_scores(docs, "doc_id % 6 > 3").where("held_out").collect()
    tokens = sum(r["n_tokens"] for r in got)
    assert sum(r["score"] - r["base_score"] for r in got) > 0.2 * tokens


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert class_model_scores(docs.limit(0)).collect() == []
    assert [r["n_known"] for r in class_model_scores(docs, "true").collect()] == [0, 0, 0]
