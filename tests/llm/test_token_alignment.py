"""Aligned tokens compared with encoding every text whole and listing all overlaps."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skytally.llm.token_alignment import align_tokenizers

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _ranges(ids, pieces):
    end, out = 0, []
    for i, piece in zip(ids, pieces):
        out.append((end, end + len(piece), i))
        end += len(piece)
    return out


def _one_by_one(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [i for i in range(256) if i not in visible]
    byte = {chr(i): i for i in visible} | {chr(256 + k): i for k, i in enumerate(rest)}
    found = []
    for text in texts:
        whole = f" {text or ''}"
        ids_a, ids_b = a.encode(whole, add_special_tokens=False).ids, b.encode(text or "")
        left = _ranges(ids_a, [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a])
        pieces = [b.id_to_piece(i) for i in ids_b]
        right = _ranges(ids_b, [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                                for i, p in zip(ids_b, pieces)])
        spelled = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                           for i, p in zip(ids_b, pieces))
        if not text or spelled != whole.encode():
            found.append(None)
            continue
        links = [(i, j) for s, e, i in left for s2, e2, j in right if s < e2 and s2 < e]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (left, right)))
            start = end
        found.append((len(left), len(right), groups, links))
    counts = Counter(x for f in found if f for x in f[3])
    highest = {j: max(n for (_, k), n in counts.items() if k == j) for j in {j for _, j in counts}}
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest())
        if f else (0, 0, 0, 0, 0, 0, "")
        for f in found for n_a, n_b, groups, links in [f or (0, 0, [], [])]
    ]


@pytest.mark.parametrize("units", [3, 400_000])
def test_equals_encoding_whole_texts(spark, monkeypatch, units):
    monkeypatch.setattr("skytally.llm.token_alignment.BLOCK_UNITS", units)
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\nb  c", "x \n y\t z", "don't  stop 's", "größere Straße ﬁ é",
        "é ́x", "日本語 のテキスト", "a\x00b \x1c c", "▁x y", "one▁ two", "<s> <|endoftext|> </s> <0x41>", "　  x y",
        "😀 🇩🇪 ok", "x" * 3000, "zq " * 2000, *["The quick brown fox jumps over the unbelievably lazy dog."] * 5,
        *(f"invented{i} wording{i % 7}, tokenisation" for i in range(60)),
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    got = align_tokenizers(docs, BYTE_LEVEL, PIECES)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert got.columns == columns
    found = {r["doc_id"]: tuple(r)[1:] for r in got.collect()}
    for i, want in enumerate(_one_by_one(texts)):
        assert found.pop(i) == want, texts[i]
    assert not found


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 3000").orderBy("doc_id")
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs, BYTE_LEVEL, PIECES).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert found == dict(zip([r["doc_id"] for r in rows], _one_by_one([r["text"] for r in rows])))


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    found = align_tokenizers(docs, BYTE_LEVEL, PIECES).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in found) == [(0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert align_tokenizers(docs.limit(0), BYTE_LEVEL, PIECES).collect() == []
