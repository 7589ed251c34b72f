"""Exact search against scoring every pair."""

from __future__ import annotations

import math
import random

from skytally.llm.exact_top_k import exact_top_k


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("skytally.llm.exact_top_k.BLOCK_VECTORS", 150)
    monkeypatch.setattr("skytally.llm.exact_top_k.BLOCK_QUERIES", 20)
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(0, 0.2) for _ in range(16)]) for i in range(600)]
    rows += [(600 + i, rows[i % 7][1]) for i in range(100)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [math.nan] * 16), (1003, [math.inf] + [0.0] * 15), (None, rows[0][1])]
    odd += [(1020, [1.0, 2.0]), (1021, [3.0, -1.0]), (1040, []), (1060, [1e300] * 16), rows[5], rows[20]]
    schema = "vec_id long, embedding array<double>, score string"
    table = spark.createDataFrame([(*r, "a") for r in rows + odd], schema)
    got = [tuple(r) for r in exact_top_k(table, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect()]
    whole = {i: [math.floor(64 * x) for x in v] for i, v in [*rows, (1020, [1.0, 2.0]), (1021, [3.0, -1.0])]}
    want = []
    for q in sorted(i for i in whole if i % 20 == 0):
        score = [
            (-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
            for i, v in whole.items()
            if i != q and len(v) == len(whole[q])
        ]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(score)[:20], 1)]
    assert got == want
    assert exact_top_k(table.limit(0), "vec_id % 20 = 0").collect() == []
