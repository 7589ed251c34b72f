"""Words and word shingles of whole texts, hashed in bulk over Arrow batches.

A word is a run of bytes other than space and the control characters 9 to
13, compared with A-Z lower-cased.  Words are handled as 64-bit hashes; two
different words share one with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this size; a longer text is a slice of its own."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)


def letter_values(letters: bytes) -> np.ndarray:
    """The hash value of each byte, A-Z as a-z; 0 for bytes that separate words."""
    return np.where(np.isin(np.arange(256), np.frombuffer(letters, np.uint8)), _BYTE, np.uint64(0))


WORD_LETTERS = letter_values(np.flatnonzero(~_SPACE).astype(np.uint8).tobytes())
_BASE = int(_rng.integers(1, 2**62)) * 2 + 1
_MIX = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Make the tables of the base's powers and their inverses at least `n` long."""
    global _powers, _inverse
    if len(_powers) < n:
        n = max(n, SLICE_BYTES + 1)
        table = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.ones(1, np.uint64)
            while len(p) < n:
                p = np.concatenate([p, p * np.uint64(pow(base, len(p), 2**64))])
            table.append(p[:n].copy())
        _powers, _inverse = table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: `hashes`, and `bounds[i]:bounds[i + 1]` for text i."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def endings(self, groups: int) -> np.ndarray:
        """A group number for each word, given by its last three bytes."""
        code = np.zeros(len(self.starts), np.uint64)
        for back in (1, 2, 3):
            at = self.ends - back
            code = code * np.uint64(256) + np.where(at >= self.starts, _LOWER[self.data[np.maximum(at, 0)]], 0)
        return (mix(code) % np.uint64(groups)).astype(np.int64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows that hold about `limit` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(column: pa.Array, letters: np.ndarray = WORD_LETTERS) -> Iterator[Words]:
    """Hash every word of a string column, a slice of texts at a time.

    `letters` tells which bytes words are made of (see `letter_values`).
    """
    for first, data, offsets in slices(column):
        n = len(data)
        if not n:
            none = np.zeros(0, np.int64)
            yield Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), data, none, none)
            continue
        _grow(n)
        values = letters[data]
        inside = values != 0
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _inverse[starts])
        yield Words(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def combine(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """One hash for each start of the words at the given offsets from it."""
    n = max(0, len(hashes) - max(offsets))
    total = np.zeros(n, np.uint64)
    for k, at in enumerate(offsets):
        total += hashes[at : at + n] * _MIX[k]
    return mix(total)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `size` words, as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    every = combine(found.hashes, list(range(size)))
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            one = np.sort(every[a : b - size + 1])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])]
        elif b > a:
            yield combine(found.hashes[a:b], list(range(b - a))) ^ np.uint64(b - a)
        else:
            yield every[:0]
