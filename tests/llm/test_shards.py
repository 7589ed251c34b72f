"""Shuffled shards: every record once, equal lengths, and an order that has nothing of the old one."""

from __future__ import annotations

from collections import Counter

import numpy as np

from skytally.llm.shards import read_shards, write_shards


def _written(spark, docs, path, **options):
    return read_shards(spark, path, write_shards(docs, path, **options))


def _check_places(rows, shards, n):
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(shards)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sum(map(len, slots.values())) == n
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_every_record_lands_once_in_random_order(spark, scratch, monkeypatch):
    monkeypatch.setattr("skytally.llm.shards.BUCKET_BYTES", 5000)
    docs = [(i, f"text {i}", "x", -1) for i in range(2003)]
    table = spark.createDataFrame(docs, "doc_id long, text string, record string, SLOT int")
    rows = _written(spark, table.repartition(5), f"{scratch}/a", shards=7, seed=3).collect()
    assert Counter((r["doc_id"], r["text"], r["record"]) for r in rows) == Counter(d[:3] for d in docs)
    _check_places(rows, 7, len(docs))
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1
    again = _written(spark, table.repartition(2), f"{scratch}/b", shards=7, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other = _written(spark, table, f"{scratch}/c", shards=7, seed=4).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, rows))


def test_odd_records(spark, scratch, monkeypatch):
    monkeypatch.setattr("skytally.llm.shards.BUCKET_BYTES", 1000)
    monkeypatch.setattr("skytally.llm.shards.RUN_BYTES", 2000)
    odd = [(None, None), (None, "a"), (1, ""), (1, ""), (2, "z" * 100_000)] + [(3, "copy")] * 3000
    table = spark.createDataFrame(odd, "doc_id long, text string")
    rows = _written(spark, table, f"{scratch}/odd", shards=4).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(odd)
    _check_places(rows, 4, len(odd))
    few = _written(spark, table.limit(2), f"{scratch}/few", shards=4).collect()
    _check_places(few, 4, 2)
    assert _written(spark, table.limit(0), f"{scratch}/none").collect() == []
