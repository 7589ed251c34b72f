"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

A token folder holds two Parquet tables.  `code` has the length of each id's
code, from which both sides build the same canonical codes.  `blocks` has runs
of whole documents in ascending doc_id order, each with its own bit stream and
a bit offset for every 256th id.  A reader starts at all those offsets of a
block at once and looks codes up in one table, so blocks decode in parallel
and no bit is read one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytally.llm.store import saved, summed
from skytally.llm.subwords import WordMemo, encode_column

LONGEST_CODE = 16
STEP = 256
BLOCK_IDS = 1 << 19
JOINED = 1000
"""New words that the tokenizer gets as one text."""

_BLOCKS = (
    "file int, block int, first_id long, n_ids long, doc_ids binary, no_doc_id binary, lengths binary, "
    "offsets binary, bits binary"
)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each id, 0 where the count is 0: the shortest code with no length over `longest`.

    Package-merge: `longest` times over, pairs of the cheapest items are
    packed and merged with the ids again; how often an id lies in the cheapest
    part is its length.  `longest` grows if there are too many ids for it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    items, levels = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        items = both[at]
        levels.append(at < len(weights))
    take = 2 * len(weights) - 2
    for level in reversed(levels):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """Canonical codes of given lengths, with the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        self.width = int(lengths.max()) if len(used) else 1
        order = used[np.lexsort((used, lengths[used]))]
        span = 1 << (self.width - self.lengths[order])
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (self.width - self.lengths[order])
        self.symbol = np.zeros(1 << self.width, np.int32)
        self.symbol[: span.sum()] = np.repeat(order, span)
        self.step = self.lengths[self.symbol]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """(bit stream, bit offset of every 256th id)."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        word = starts >> 5
        shifted = self.codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
        n = int(ends[-1] + 31 >> 5) + 1 if len(ids) else 0
        # Codes never share a bit, so adding them up is the same as joining them.
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), n)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return (high[:n] + low[:n]).astype(">u4").tobytes(), starts[::STEP].astype(np.uint32)

    def decode(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The `n` ids of a bit stream."""
        data = np.frombuffer(bits + bytes(STEP * self.width // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = offsets.astype(np.int64)
        out = np.empty((STEP, len(at)), np.int32)
        for k in range(min(STEP, n)):
            code = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[k] = self.symbol[code]
            at += self.step[code]
            np.minimum(at, len(window) * 8 - 8, out=at)
        return out.T.reshape(-1)[:n]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for; it writes every byte as one character."""
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(token)
    return size


def _encode_joined(tokenizer: Tokenizer, size: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, where each text's ids end).

    Texts that start with a blank and a visible character are encoded
    together with those before them, which does not change their ids.
    """
    apart = [i for i, t in enumerate(texts) if i % JOINED == 0 or t[0] != " " or not t[1:2].strip()]
    joined = ["".join(texts[a:b]) for a, b in zip(apart, [*apart[1:], len(texts)], strict=True)]
    found = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
    ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
    letters = np.cumsum([len(t.encode()) for t in texts])
    ends = np.searchsorted(np.cumsum(size[ids]), letters) + 1
    return ids, ends


@lru_cache(2)
def _tokenizer(state: str) -> tuple[Tokenizer, WordMemo | None]:
    """One tokenizer for each Python worker; the memo only where words can be encoded alone."""
    import json

    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(state)
    tokenizer.encode_special_tokens = True
    parts = json.loads(state)
    cut = parts.get("pre_tokenizer") or {}
    alone = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if alone and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding"):
        return tokenizer, WordMemo(partial(_encode_joined, tokenizer, _token_bytes(tokenizer)))
    return tokenizer, None


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """`doc_id` and `ids`: the ids of the whole text and then `end_id`, as numbers of the numpy type `kind`."""
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memo = _tokenizer(sent.value)

        def whole(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.int32), np.cumsum([0, *map(len, found)])

        for batch in batches:
            for first, ids, bounds in encode_column(batch.column("text"), memo or whole):
                ids = np.insert(ids, bounds[1:], end_id).astype(kind)
                bounds = (bounds + np.arange(len(bounds))) * ids.itemsize
                out = pa.Array.from_buffers(
                    pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(out)), out], names=["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids binary")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every document with a tokenizer file and write the ids below `path`.

    Each document ends with `end_id`.  Documents are written in ascending
    order of doc_id, those without one first; rows that share a doc_id are
    ordered by their ids.  A null or empty text is written as its end id.
    """
    size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    encoded = saved(tokenize(docs, tokenizer_path, end_id, kind), "token-ids")

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for ids in batch.column(0):
            total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))

    lengths = code_lengths(summed(encoded.select("ids"), count, size))
    spark = docs.sparkSession
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    sent = spark.sparkContext.broadcast(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(sent.value)
        file, number, first = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def close():
            nonlocal number, first
            ids = np.concatenate(held)
            bits, offsets = code.encode(ids)
            lengths = np.array([len(x) for x in held], np.uint32)
            row = (
                file, number, first, len(ids), np.array([n or 0 for n in names], np.int64).tobytes(),
                np.packbits([n is None for n in names]).tobytes(), lengths.tobytes(), offsets.tobytes(), bits,
            )
            number, first = number + 1, first + len(ids)
            names.clear()
            held.clear()
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, kinds, strict=True)],
                names=[c.split()[0] for c in _BLOCKS.split(", ")],
            )

        total = 0
        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                names.append(name)
                held.append(np.frombuffer(ids.as_buffer(), kind))
                total += len(held[-1])
                if total >= BLOCK_IDS:
                    yield close()
                    total = 0
        if held:
            yield close()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: `doc_id`, `start` and `ids`.

    `start` counts the ids of all documents before; `ids` holds little-endian
    unsigned 32-bit ids.
    """
    sent = spark.sparkContext.broadcast(
        np.frombuffer(spark.read.schema("lengths binary").parquet(f"{path}/code").first()[0], np.uint8)
    )
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    files = sorted(blocks.groupBy("file").agg(F.sum("n_ids")).collect())  # one small row for each file
    before = dict(zip([f for f, _ in files], np.cumsum([0, *(n for _, n in files)]).tolist(), strict=False))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(sent.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.decode(row["bits"], np.frombuffer(row["offsets"], np.uint32), row["n_ids"]).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(np.frombuffer(row["lengths"], np.uint32), dtype=np.int64)])
                n = len(bounds) - 1
                missing = np.unpackbits(np.frombuffer(row["no_doc_id"], np.uint8), count=n).astype(bool)
                out = pa.Array.from_buffers(
                    pa.binary(), n, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                starts = bounds[:-1] + before[row["file"]] + row["first_id"]
                names = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=missing)
                yield pa.RecordBatch.from_arrays([names, pa.array(starts), out], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(rows, "doc_id long, start long, ids binary")
