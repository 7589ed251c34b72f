"""Spaced seeds: planted passages are found, ordinary texts are not."""

from __future__ import annotations

import itertools
import random

import numpy as np

from skytally.llm.spaced_seeds import MASKS, benchmark_overlaps, longest_overlap


def test_masks_hit_any_two_replaced_words_in_twelve():
    for bad in itertools.combinations(range(12), 2):
        assert any(
            not {at + k for k in mask} & set(bad) for mask in MASKS for at in range(12 - max(mask))
        ), bad


def test_longest_overlap_matches_all_ranges():
    rnd = random.Random(3)
    for _ in range(200):
        same = np.array([rnd.random() < 0.7 for _ in range(rnd.randrange(1, 25))])
        a, b = longest_overlap(same, 80)
        best = max(
            (j - i for i in range(len(same)) for j in range(i + 1, len(same) + 1)
             if same[i] and same[j - 1] and 100 * same[i:j].sum() >= 80 * (j - i)),
            default=0,
        )
        assert b - a == best


def test_planted_passages(spark, monkeypatch):
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    items = [(k, " ".join(rnd.choices(vocabulary, k=30))) for k in range(20)] + [(90, "too short"), (91, None)]
    rows, want = [(1000, None), (1001, ""), (1002, "x" * 100_000), (1003, "too short")], {(1003, 90)}
    for i in range(200):
        text = rnd.choices(vocabulary, k=rnd.choice([3, 80, 400]))
        if i % 4 == 0:
            k = rnd.randrange(20)
            passage = items[k][1].upper().split()[rnd.randrange(8) :][:20]
            for at in (3, 9, 15)[: i % 3 + 1]:
                passage[at] = "changed"
            at = rnd.randrange(len(text))
            text[at:at] = passage
            want.add((i, k))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlaps(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    for r in found:
        least = 2 if r["item_id"] == 90 else 12
        assert r["end_word"] - r["start_word"] == r["item_end"] - r["item_start"] >= least
    monkeypatch.setattr("skytally.llm.spaced_seeds.BLOCK_BYTES", 1000)
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, bench).collect()} == want
    assert benchmark_overlaps(docs, bench.limit(0)).collect() == []
    assert benchmark_overlaps(docs.limit(0), bench).collect() == []


def test_short_items_are_found_whole(spark):
    # Made-up questions and texts.
    items = [(1, "Who wrote it?"), (2, "who wrote it?"), (3, "it? yes"), (4, "a b c d e f g h i j k"), (5, " ")]
    texts = [(1, "so who wrote it? Who wrote it?"), (2, "who wrote"), (3, "it? yes"), (4, "a b c d e x g h i j k"), (5, "yes it?")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in benchmark_overlaps(docs, bench).collect()) == [
        (1, 1, 1, 4, 0, 3, 3),
        (1, 2, 1, 4, 0, 3, 3),
        (3, 3, 0, 2, 0, 2, 2),
    ]
