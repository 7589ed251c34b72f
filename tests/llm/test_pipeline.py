"""The corpus pipeline on a few documents with repeated and missing ids. All texts and secrets are made up for the test."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

import corpus_pipeline
from skytally.llm.subwords import PATTERN

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and shouted junk to learn from, and odd rows whose fate is known."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(3, 9))) for _ in range(900)]

    def prose(n=80):
        return " ".join(rnd.choices(vocabulary, k=n))

    def junk():
        return " ".join(f"{w.upper()}!!" for w in rnd.choices(vocabulary, k=80))

    texts = {i: junk() if i % 3 == 0 else prose() for i in range(300)}
    question, twin = prose(40), prose()
    rows = [
        *texts.items(),
        (1000, prose()), (1000, junk()),  # one id, two texts
        (1001, twin), (1001, twin), (None, twin), (1002, twin + " end"),
        (None, prose()),
        (1003, f"{prose(30)} {question} {prose(30)}"),
        (1004, f"{prose()} password=hunter2222 {prose(5)}"),
        (1005, prose(40_000)),
    ]
    table = [(i, t, "xx", "s", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(table, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, question, twin


def test_every_stage_decides_row_by_row(spark, corpus, scratch):
    folder, rows, question, twin = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        seen.append(docs.collect())
    good = {(i, t) for i, t in rows if "!!" not in t}
    kept = [(r["doc_id"], r["text"]) for r in seen[0]]
    assert len(kept) == sum("!!" not in t for _, t in rows) and set(kept) == good
    assert sum(twin in r["text"] for r in seen[1]) == 1 and len(seen[1]) == len(kept) - 3
    assert {r["text"] for r in seen[1]} - {r["text"] for r in seen[2]} == {t for _, t in rows if question in t}
    hidden = next(r for r in seen[3] if r["doc_id"] == 1004)
    assert "hunter" not in hidden["text"] and "[secret]" in hidden["text"] and hidden["n_chars"] == len(hidden["text"])
    assert all(docs.columns == DOCS.replace(",", "").split()[::2] for docs in [spark.read.parquet(f"{scratch}/{k}") for k in range(4)])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = sorted((r["doc_id"] or 0, plain.encode_ordinary(r["text"])) for r in seen[3])
    assert sorted((r["doc_id"] or 0, list(r["ids"])) for r in seen[4]) == want


def test_stages_take_blank_texts_and_empty_tables(spark, corpus, scratch):
    folder = corpus[0]
    odd = spark.createDataFrame([(1, None, None, None, None), (1, "", None, None, 0), (None, " ", None, None, 1)], DOCS)
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, odd.limit(0), folder).collect() == []
        found = stage(spark, odd, folder).collect()
        assert len(found) == 3 or k == 0
