"""How the tokens of two tokenizers lie over each other in every document, with corpus-wide counts.

Two tokens are linked where their byte ranges overlap.  How often an id pair is
linked in the whole corpus is counted by external spilling: each task writes
the pairs of its documents as sorted, compressed runs, split by the digits of
the second tokenizer's id.  One task for each part merges all its runs through
a heap.  Pairs come out ordered by that id, so its highest count is known when
its last pair has passed, and counts flow back to the runs they came from.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skytally.llm.store import runs, saved
from skytally.llm.words import slices

BLOCK_UNITS = 400_000
BLOCK_WORDS = 4_000_000
"""A task starts a new block of documents when it holds this many distinct or all words."""
JOINED = 1000
"""New words that the tokenizers get as one text."""

ID_BITS = 20
WORDS, DOCUMENT = 1 << 30, (1 << 30) + 1
"""Values of `part` for rows that hold a block's words and its documents; runs have smaller ones."""

_CUT = re.compile(r"(?<=\S) (?=\S)")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ROWS = (
    "block long, part int, first binary, second binary, doc_id long, "
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_FOUND = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values, prepend=0).astype(np.int64).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


class Aligner:
    """Both tokenizers, and the bytes that each id of theirs stands for."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.size_a = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in self.a.get_vocab().items():
            self.size_a[i] = len(token)  # every byte is written as one character
        self.bytes_b = [self._piece(i) for i in range(self.b.vocab_size())]
        self.size_b = np.array([len(x) for x in self.bytes_b])

    def _piece(self, i: int) -> bytes:
        text = self.b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if self.b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray] | None]:
        """(words, ids of the first tokenizer, ids of the second) for runs of words, each with a space before it.

        Words that start and end on visible characters are encoded together,
        which does not change their ids.  None stands for a word whose tokens
        do not give back its bytes.
        """
        alone = [not w or w[0].isspace() or w[-1].isspace() for w in words]
        groups, at = [], 0
        while at < len(words):
            to = at + 1
            while not alone[at] and to < min(len(words), at + JOINED) and not alone[to]:
                to += 1
            groups.append(words[at:to])
            at = to
        texts = [" ".join(g) for g in groups]
        first = self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        for group, text, a, b in zip(groups, texts, first, self.b.encode(texts, num_threads=1), strict=True):
            if b"".join(map(self.bytes_b.__getitem__, b)) == f" {text}".encode():
                yield group, np.array(a.ids), np.array(b)
            elif len(group) == 1:
                yield None
            else:
                for word in group:
                    yield from self.encode([word])


@lru_cache(1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One for each Python worker, kept between its tasks."""
    return Aligner(byte_level, pieces)


class Block:
    """Words of consecutive documents with their aligned tokens, each word aligned once.

    Both tokenizers start a new token at a single space between visible
    characters, so a text's alignment is that of its words in a row.
    """

    def __init__(self, aligner: Aligner, number: int):
        self.aligner, self.number = aligner, number
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.table = np.zeros((0, 4), np.int64)
        self.used = np.zeros(0, np.int64)
        self.n_words = 0

    def _learn(self, words: list[str]) -> None:
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        for found in self.aligner.encode(words):
            if found is None:
                self.groups.append(None)
                self.counts.append(np.zeros((1, 4), np.int64))
            else:
                self._align(*found)
        self.table = np.concatenate([self.table, *self.counts])
        self.counts = []
        self.used = np.concatenate([self.used, np.zeros(len(self.table) - len(self.used), np.int64)])

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        end_a, end_b = np.cumsum(self.aligner.size_a[a]), np.cumsum(self.aligner.size_b[b])
        word_end = np.cumsum([len(w.encode()) + 1 for w in words])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        # Every stretch between two ends lies in one token of each side, and every overlap is one such stretch.
        ends = np.union1d(end_a, end_b)
        self.pairs.append(b[np.searchsorted(end_b, ends)] << ID_BITS | a[np.searchsorted(end_a, ends)])
        per_word = [np.diff(np.searchsorted(x, word_end, "right"), prepend=0) for x in (end_a, end_b, common, ends)]
        self.counts.append(np.stack(per_word, axis=1))

        # Ids in reading order: group by group, the first tokenizer's before the second's.
        place = np.concatenate([np.searchsorted(common, end_a) * 2, np.searchsorted(common, end_b) * 2 + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        after = np.append(place[1:], place[-1] + 1)
        last = np.isin(common[place // 2], word_end) & (after // 2 != place // 2)
        mark = np.where(after == place, ",", np.where(place % 2 == 0, "|", np.where(last, "\n", ";")))
        mark[-1] = ""
        self.groups += "".join([f"{i}{m}" for i, m in zip(ids.tolist(), mark.tolist(), strict=True)]).split("\n")

    def documents(self, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        """One row for each document, with the places of its words in this block."""
        units: list[str] = []
        bounds = [0]
        for text in texts:
            if text:
                found = text.split()
                units += found if " ".join(found) == text else _CUT.split(text)
            bounds.append(len(units))
        at = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(units[i] for i in missing)))
            at[missing] = [self.known[units[i]] for i in missing]
        self.n_words += len(units)

        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.table[at], axis=0)])
        counts = np.diff(sums[bounds], axis=0)
        places, digests = [], []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            mine = at[a:b]
            groups = list(map(self.groups.__getitem__, mine.tolist()))
            if None in groups:
                counts[i], mine, groups = 0, mine[:0], []
            places.append(mine.astype(np.int32))
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        self.used += np.bincount(np.concatenate(places), minlength=len(self.used))
        n = len(texts)
        columns = [
            pa.array([self.number] * n), pa.array([DOCUMENT] * n, pa.int32()), pa.array([p.tobytes() for p in places]),
            pa.nulls(n, pa.binary()), ids, *(pa.array(counts[:, k]) for k in range(4)), pa.array(digests, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _ROWS.split(", ")])

    def spilled(self, parts: int) -> pa.RecordBatch:
        """The block's pairs as one sorted run for each part, and which of them each word has."""
        pairs = np.concatenate([*self.pairs, np.zeros(0, np.int64)])
        part = (pairs >> ID_BITS) % parts
        keys, where = np.unique(part << 2 * ID_BITS | pairs, return_inverse=True)
        links = self.table[:, 3]
        many = np.bincount(where, np.repeat(self.used, links), len(keys)).astype(np.int64)
        cuts = np.searchsorted(keys, np.arange(parts + 1) << 2 * ID_BITS)
        keys &= (1 << 2 * ID_BITS) - 1
        rows = [
            (p, _pack(keys[a:b]), _pack(many[a:b]))
            for p, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist(), strict=False)) if a < b
        ]
        rows.append((WORDS, links.astype(np.int32).tobytes(), where.astype(np.int32).tobytes()))
        part, first, second = zip(*rows, strict=True)
        n = len(rows)
        columns = [
            pa.array([self.number] * n), pa.array(part, pa.int32()), pa.array(first), pa.array(second),
            *[pa.nulls(n, pa.int64())] * 5, pa.nulls(n, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _ROWS.split(", ")])


def merged_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sorted run of (pairs, counts): the pairs' counts over all runs, and whether their second id has no higher one."""

    def records(pairs: np.ndarray, counts: np.ndarray, back: list) -> Iterator[tuple]:
        side = pairs >> ID_BITS
        cuts = np.flatnonzero(np.diff(side, prepend=-1, append=-1)).tolist()
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield int(side[a]), pairs[a:b], counts[a:b], back

    backs: list[list] = [[] for _ in found]
    heap = heapq.merge(*(records(p, n, back) for (p, n), back in zip(found, backs, strict=True)), key=itemgetter(0))
    for _, same in groupby(heap, itemgetter(0)):
        _, pairs, counts, to = zip(*same, strict=True)
        _, where = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(where, np.concatenate(counts)).astype(np.int64)
        best = (total == total.max())[where]
        total = total[where]
        at = 0
        for one, back in zip(pairs, to, strict=True):
            back.append((total[at : at + len(one)], best[at : at + len(one)]))
            at += len(one)
    return [tuple(np.concatenate(x) for x in zip(*back, strict=True)) for back in backs]


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Alignment of a byte-level tokenizer (a) and a sentencepiece model (b) over every whole text.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Both paths
    name files that the driver can read.  Returns for each row `doc_id`, the
    numbers of tokens `n_a` and `n_b`, of groups between places where both
    tokenizers end a token (`n_groups`), of overlapping token pairs
    (`n_links`), of those whose id pair is the most frequent for its b id,
    ties included (`n_best`), and the corpus-wide counts of all links added up
    (`count_sum`).  `groups_sha256` digests the groups, written as
    `a1,a2|b1;a3|b2,b3`.

    A text that is null, empty or not given back by the tokens has no tokens:
    all numbers are 0 and the digest is empty.  Long texts are read whole, and
    each copy of a repeated row counts.  There are as many parts as the
    session has shuffle partitions; more parts need less memory each.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        sent = spark.sparkContext.broadcast((a.read(), b.read()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        number = TaskContext.get().partitionId() << 32
        block = Block(aligner, number)
        for batch in batches:
            ids, texts = batch.columns
            for first, _, offsets in slices(texts):
                n = len(offsets) - 1
                yield block.documents(ids.slice(first, n), texts.slice(first, n).to_pylist())
                if len(block.known) > BLOCK_UNITS or block.n_words > BLOCK_WORDS:
                    yield block.spilled(parts)
                    number += 1
                    block = Block(aligner, number)
        yield block.spilled(parts)

    rows = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(spill, _ROWS), "aligned-tokens")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, same in groupby(runs(batches, "part"), itemgetter(0)):
            found = [r for _, rows in same for r in rows.to_pylist()]
            counts = merged_counts([(_unpack(r["first"]), _unpack(r["second"])) for r in found])
            for r, (total, best) in zip(found, counts, strict=True):
                columns = [[r["block"]], [part], [_pack(total)], [np.packbits(best).tobytes()]]
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["block", "part", "first", "second"]
                )

    spilled = rows.where(F.col("part") < WORDS).select("block", "part", "first", "second")
    counts = (
        spilled.repartitionById(parts, "part").sortWithinPartitions("part", "block")
        .mapInArrow(merge, "block long, part int, first binary, second binary")
    )

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, back, sums = -1, [], np.zeros((0, 2), np.int64)
        for block, same in runs(batches, "block"):
            if block != now:
                now, back = block, []
            for part, some in runs([same], "part"):
                first = some.column("first").to_pylist()
                if part == DOCUMENT:
                    at = np.frombuffer(b"".join(first), np.int32)
                    ends = np.cumsum([0, *(len(x) // 4 for x in first)])
                    both = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(sums[at], axis=0)])[ends], axis=0)
                    columns = [some.column(c) for c in ["doc_id", *_COUNTS]]
                    columns += [pa.array(both[:, 1]), pa.array(both[:, 0]), some.column("groups_sha256")]
                    yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _FOUND.split(", ")])
                    continue
                second = some.column("second").to_pylist()
                if part < WORDS:
                    for total, best in zip(map(_unpack, first), second, strict=True):
                        back.append(np.stack([total, np.unpackbits(np.frombuffer(best, np.uint8), count=len(total))], axis=1))
                else:
                    counts = np.concatenate([*back, np.zeros((0, 2), np.int64)])[np.frombuffer(second[0], np.int32)]
                    ends = np.cumsum(np.frombuffer(first[0], np.int32), dtype=np.int64)
                    sums = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])[np.append(0, ends)], axis=0)

    return (
        rows.where(F.col("part") >= WORDS).unionByName(counts, allowMissingColumns=True)
        .repartition("block").sortWithinPartitions("block", "part")
        .mapInArrow(resolve, _FOUND)
    )
