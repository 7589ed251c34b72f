"""Byte-level BPE over whole texts, and a memo that encodes each distinct word once.

A piece of text is encoded without replaying merges.  An Aho-Corasick
automaton over the vocabulary (each byte written as the Latin-1 character of
its value) gives the longest token at every place, and the encoder walks from
left to right along the longest matches.  Two tokens may stand next to each
other only if merging their bytes gives back exactly these two; that answer is
remembered for each pair.  Where no token fits, the encoder steps back to the
next shorter one and never enters that place again, so the work is linear in
the length of the piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import slices

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
"""How a text is split into pieces before merging, with the white space spelled out."""

MEMO_WORDS = 600_000
MEMO_LETTERS = 16_000_000

_CUT = regex.compile(f" (?=[^{SPACE}])")
_UNEVEN = regex.compile(f" (?:[{SPACE}]|$)")


class BytePairs:
    """A byte-level BPE vocabulary: token bytes with their merge ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(PATTERN)
        # Read backwards, a token ends where it starts in the text, and the longest one comes first.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.size = {i: len(t) for i, t in self.tokens.items()}
        self.pieces: dict[str, list[int]] = {}
        self._shorter: dict[int, int | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Merge single bytes by lowest rank until no neighbours form a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            found = [(self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, at = min(found, default=(1 << 62, 0))
            if rank == 1 << 62:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can be neighbours in an encoded text."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self._fits[left, right] = self.merged(a + b) == [a, b]
        return known

    def shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        if token not in self._shorter:
            text = self.tokens[token]
            self._shorter[token] = next(
                (self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None
            )
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, the same as merging by rank gives."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        # The longest token comes first for each place, so it is the last to enter the table.
        found = list(self.automaton.iter(piece[::-1].decode("latin-1")))
        longest = dict(reversed(found))
        size, last, fits = self.size, len(piece) - 1, self._fits
        closed = set()
        out: list[int] = []
        at, token = 0, longest.get(last)
        while at <= last:
            while token is not None:
                if at + size[token] not in closed:
                    if not out:
                        break
                    known = fits.get((out[-1], token))
                    if known or known is None and self.fits(out[-1], token):
                        break
                token = self.shorter(token)
            if token is None:
                closed.add(at)
                if not out:
                    raise ValueError("the vocabulary lacks a byte of this text")
                token = out.pop()
                at -= size[token]
                token = self.shorter(token)
            else:
                out.append(token)
                at += size[token]
                token = longest.get(last - at)
        return out

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text's ids end); texts are split into pieces first."""
        if len(self.pieces) > MEMO_WORDS:
            self.pieces.clear()
        ids, ends = array("i"), []
        for text in texts:
            for piece in self.split.findall(text):
                ids.extend(self._piece(piece))
            ends.append(len(ids))
        return np.array(ids, np.int32), np.array(ends, np.int64)

    def _piece(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        if known is None:
            known = self.encode_piece(piece.encode())
            if len(piece) < 100:
                self.pieces[piece] = known
        return known


class WordMemo:
    """Encodes texts word by word and keeps the ids of words it has met.

    A blank that stands before a visible character always starts a new piece,
    so a text may be cut there without changing its ids.  The memo is bounded
    and starts afresh when it is full.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.letters = 0
        self.first = array("q", [0])
        self.ids = array("i")

    def _learn(self, units: list[str | tuple[str]]) -> None:
        texts = [u[0] if isinstance(u, tuple) else f" {u}" for u in units]
        ids, ends = self.encode(texts)
        self.known.update(zip(units, range(len(self.first) - 1, len(self.first) - 1 + len(units)), strict=True))
        self.letters += sum(map(len, texts))
        self.first.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, bounds of each text in them)."""
        if len(self.known) > MEMO_WORDS or self.letters > MEMO_LETTERS:
            self._clear()
        units: list[str | tuple[str]] = []
        counts = [0]
        for text in texts:
            if text:
                cut = _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")
                if cut[0]:
                    cut[0] = (cut[0],)  # no blank before it
                    units += cut
                else:
                    units += cut[1:]
            counts.append(len(units))
        at = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(units[i] for i in missing)))
            at[missing] = [self.known[units[i]] for i in missing]
        first = np.frombuffer(self.first, np.int64)
        ids = np.frombuffer(self.ids, np.int32) if self.ids else np.zeros(0, np.int32)
        size = first[at + 1] - first[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        where = np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], size)
        return ids[where], ends[counts]


@lru_cache(2)
def _vocabulary(lines: bytes) -> tuple[BytePairs, WordMemo]:
    """One encoder for each Python worker, kept between its tasks."""
    pairs = BytePairs({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())})
    return pairs, WordMemo(pairs.encode_texts)


def encode_column(column: pa.Array, memo: WordMemo) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, bounds) for runs of rows of a text column; null is empty."""
    for first, _, offsets in slices(column):
        yield first, *memo([t or "" for t in column.slice(first, len(offsets) - 1).to_pylist()])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Byte-level BPE ids of every whole text: `doc_id` and `ids`, an array of int.

    `ranks_path` names a rank file that the driver can read; its content is
    sent to the tasks.  The ids are those that merging by rank gives.  No
    special tokens are added or recognised.  Null and empty texts have no ids.
    """
    with open(ranks_path, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _vocabulary(lines.value)[1]
        for batch in batches:
            for first, ids, bounds in encode_column(batch.column("text"), memo):
                out = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(out)), out], names=["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that `ids` stand for: `doc_id`, `ids` and `decoded`.

    Null ids decode to no bytes.  An id outside the vocabulary fails the job.
    """
    with open(ranks_path, "rb") as f:
        lines = encoded.sparkSession.sparkContext.broadcast(f.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(lines.value)[0].tokens
        size = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        letters = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        place = np.cumsum(size) - size
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False)
                if len(ids) and (ids.min() < 0 or not size[ids].all()):
                    raise ValueError("an id is not in the vocabulary")
                n = size[ids] if len(ids) else np.zeros(0, np.int64)
                ends = np.concatenate([[0], np.cumsum(n)])
                where = np.arange(ends[-1]) + np.repeat(place[ids] - ends[:-1] if len(ids) else n, n)
                many = part.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = ends[np.concatenate([[0], np.cumsum(many)])].astype(np.int32)
                decoded = [None, pa.py_buffer(bounds), pa.py_buffer(letters[where])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.Array.from_buffers(pa.binary(), len(part), decoded)],
                    names=["doc_id", "ids", "decoded"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, decoded binary")
