"""The encoder against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from skytally.llm.subwords import PATTERN, decode, encode


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    assert PATTERN != pattern
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks_path, library, sf001):
    rnd = random.Random(4)
    letters = "ab'st  \n\t\r\x1c\x85\xa0 é日本0½12²xX!?.​\x00ve"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(30))) for _ in range(1500)]
    texts += [None, "", " ", "  ", "a  b", "x \n  y ", "<|endoftext|>", "q" * 30_000, "don't we'LL"]
    texts += [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = {r["doc_id"]: r for r in decode(encode(docs, ranks_path), ranks_path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_no_rows(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, ranks_path), ranks_path).collect() == []


def test_null_ids_decode_to_nothing_and_unknown_ids_fail(spark, ranks_path):
    coded = spark.createDataFrame([(1, None), (2, [64, 65]), (3, [])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decode(coded, ranks_path).collect()} == {1: b"", 2: b"ab", 3: b""}
    with pytest.raises(Exception, match="vocabulary|out of bounds"):
        decode(spark.createDataFrame([(1, [-5])], coded.schema), ranks_path).collect()
