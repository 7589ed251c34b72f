"""Token files: optimal code lengths and exact round trips."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
from tokenizers import Tokenizer

from skytally.llm.token_files import Code, code_lengths, read_token_files, write_token_files


def test_lengths_cost_no_more_than_plain_huffman_where_the_limit_allows():
    rng = np.random.default_rng(1)
    for n in (2, 3, 7, 300):
        counts = rng.integers(1, 1000, n)
        heap, cost = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (code_lengths(counts, 30) * counts).sum() == cost
    steep = code_lengths(2 ** np.arange(20), 6)
    assert steep.max() == 6 and (0.5 ** steep.astype(float)).sum() == 1


def test_codes_round_trip():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(5, int), rng.zipf(1.3, 70_000) % 50_000, np.arange(40_000), np.zeros(0, int)):
        code = Code(code_lengths(np.bincount(ids, minlength=50_000)))
        bits, offsets = code.encode(ids)
        assert np.array_equal(code.decode(bits, offsets, len(ids)), ids)


def test_files_hold_the_ids_of_the_library(spark, scratch, monkeypatch):
    monkeypatch.setattr("skytally.llm.token_files.BLOCK_IDS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rnd = random.Random(6)
    texts = {i * 7: " ".join(rnd.choices(["some", "Words,", "größer\n", "x  y", "<|endoftext|>"], k=i)) for i in range(300)}
    texts |= {3: None, 5: "", 9: "z" * 20_000, 10: "end  ", 11: "  lead \n  x", 12: "end ", 13: " \n", 15: " ", 16: "\u3000 x"}
    rows = list(texts.items())
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, ids string")
    write_token_files(docs, path, f"{scratch}/tokens")
    got = {r["doc_id"]: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i in sorted(texts):
        want = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want
        assert got[i]["start"] == start
        start += len(want)
    write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
    odd = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    write_token_files(odd, path, f"{scratch}/odd")
    assert [r["doc_id"] for r in read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()] == [None, 1, 1]
