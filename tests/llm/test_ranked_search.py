"""Ranked search compared with scoring every document, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skytally.llm.ranked_search import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _every_score(docs, items, k):
    """(item_id, rank, doc_id, score) by scoring each document against each item."""
    found = [(i, Counter(_terms(t)), len(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(n > 0 for *_, n in found), sum(n for *_, n in found)
    holding = Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, has, n in found:
            score = 0
            for t in _terms(text):
                if has[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (1000000000 * has[t] // (1000 * has[t] + 12 * (75 + 25 * n * n_docs // n_terms)))
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, r, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr("skytally.llm.ranked_search.BLOCK_DOCS", block)
    rnd = random.Random(block)
    vocabulary = [rnd.choice(["ab", "Ñu", "x9", "Q"]) + str(i) for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(rnd.choices(vocabulary, common, k=rnd.choice([1, 5, 40])))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?! ."), (None, docs[0][1]), (7, docs[7][1]), (503, "Ab0-" * 30_000)]
    docs += [(600 + i, docs[3][1]) for i in range(30)]  # copies share their score
    items = [(i, ", ".join(rnd.choices(vocabulary, common, k=rnd.choice([1, 3, 20])))) for i in range(30)]
    items += [(40, "unknown"), (41, ""), (42, None), (43, "ab0 AB0 ab0")]
    want = _every_score(docs, items, 5)
    table = spark.createDataFrame([(a, b, 0, 1.0) for a, b in docs], "doc_id long, text string, item_id int, score double")
    asked = spark.createDataFrame([(a, b, 0) for a, b in items], "item_id long, text string, rank int").repartition(2)
    got = ranked_search(table.repartition(3), asked.unionByName(asked.limit(3)), 5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == want
    monkeypatch.setattr("skytally.llm.ranked_search.QUERY_BYTES", 2000)
    assert sorted(map(tuple, ranked_search(table, asked, 5).collect()), key=str) == want


def test_empty_tables_find_nothing(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(one.limit(0), item).collect() == []
    assert ranked_search(one, item.limit(0)).collect() == []
    assert [tuple(r) for r in ranked_search(one, item).collect()] == [(1, 1, 1, 287 * (1000000000 // (1000 + 1200)))]
