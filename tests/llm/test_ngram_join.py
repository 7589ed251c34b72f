"""The shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from skytally.llm.ngram_join import _forest, jaccard_components

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, size=5):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), links[i]) for i, s in sets.items()}


def made_up_rows():
    """Families of edited copies around a shared line, with odd texts between them."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdefg") for _ in range(4)) for _ in range(400)]
    line = " ".join(vocabulary[:12])
    texts = [None, "", "  \t\n", "one two", "One TWO", "one two three", "É é", "é é", "x y z", "x" * 5000]
    for k in range(25):
        base = rnd.choices(vocabulary, k=rnd.choice([5, 6, 30, 90, 200]))
        for _ in range(rnd.choice([1, 2, 9, 25])):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, len(base) // 25])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy) + (f"\n{line}" if k % 2 else ""))
    rnd.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, n_shingles string")
    got = {r[0]: tuple(r[1:]) for r in jaccard_components(docs).collect()}
    assert got == brute(rows)


def test_blocks_lose_no_link(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr("skytally.llm.ngram_join.BLOCK_SETS", 4)
    got = {r[0]: tuple(r[1:]) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(docs).collect() == []
    again = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c")], docs.schema)
    assert sorted(map(str, (r["component_id"] for r in jaccard_components(again).collect()))) == ["1"] * 4


def test_one_block_pair_counts_only_links_across():
    import numpy as np

    one = np.arange(10, dtype=np.uint64)
    names, roots, links = _forest([one, one[:9], one[1:]], [7, 8, 9], [1, 2, 1], [0, 0, 1], 80)
    assert dict(zip(names.tolist(), links.tolist(), strict=True)) == {7: 1, 8: 1, 9: 3}
    assert len(set(roots.tolist())) == 1
