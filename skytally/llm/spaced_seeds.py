"""Find benchmark passages in documents with spaced-seed hashing.

A seed hashes the words at the fixed positions of a mask and ignores the
positions between, so a replaced word does not hide the passage around it.
Documents and benchmark items are hashed with the same masks, equal hashes
give places where the two may overlap, and the words along each such
alignment are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import Words, combine, words

MASKS = ((0, 1, 2, 4, 6, 7), (0, 2, 3, 6, 7, 8), (0, 1, 2, 3, 4, 5))
"""Word positions of each seed. Together they hit every 12 aligned words with up to two replaced."""

BLOCK_BYTES = 8 << 20
"""Benchmark text that one pass over the documents carries to every task."""

_FOUND = (
    "doc_id long, item_id long, start_word int, end_word int, item_start int, item_end int, equal_words int"
)


def longest_overlap(same: np.ndarray, percent: int) -> tuple[int, int]:
    """The longest range that starts and ends on an equal word and has `percent` percent of them."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    low = np.minimum.accumulate(sums)
    starts = np.searchsorted(-low, -sums, "left")
    length = np.arange(len(sums)) - starts
    end = int(np.argmax(length))
    start = int(starts[end])
    inside = np.flatnonzero(same[start:end])
    return (start + int(inside[0]), start + int(inside[-1]) + 1) if len(inside) else (0, 0)


class SeedIndex:
    """The seeds of a block of benchmark items, sorted by hash for each mask.

    Items of fewer than `min_words` words have one hash of all their words, sorted for each length.
    """

    def __init__(self, item_ids: list[int], texts: list[str], min_words: int):
        self.items, self.ids = [], []
        short: dict[int, list[tuple[np.ndarray, int]]] = {}
        for found in words(pa.array(texts, pa.string())):
            for i in range(len(found)):
                one = found.hashes[found.bounds[i] : found.bounds[i + 1]]
                if len(one) >= min_words:
                    self.items.append(one)
                    self.ids.append(item_ids[found.first + i])
                elif len(one):
                    short.setdefault(len(one), []).append((one, item_ids[found.first + i]))
        self.tables = [self._table(self.items, mask) for mask in MASKS]
        self.short = {n: ([i for _, i in x], self._table([one for one, _ in x], range(n))) for n, x in short.items()}

    @staticmethod
    def _table(items: list[np.ndarray], mask: Iterable[int]) -> tuple[np.ndarray, ...]:
        seeds = [combine(x, list(mask)) for x in items] or [np.zeros(0, np.uint64)]
        item = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
        place = np.concatenate([np.arange(len(x)) for x in seeds])
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        likely = np.zeros(1 << 20, bool)
        likely[(seeds & np.uint64(len(likely) - 1)).astype(np.int64)] = True
        return seeds[order], item[order], place[order], likely

    @staticmethod
    def _look_up(hashes: np.ndarray, mask: Iterable[int], table: tuple[np.ndarray, ...]) -> np.ndarray:
        """(word place, item, shift) of every seed that is in the table."""
        seeds, item, place, likely = table
        mine = combine(hashes, list(mask))
        at = np.flatnonzero(likely[(mine & np.uint64(len(likely) - 1)).astype(np.int64)])
        low, high = np.searchsorted(seeds, mine[at], "left"), np.searchsorted(seeds, mine[at], "right")
        many = high - low
        at = np.repeat(at, many)
        where = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        return np.stack([at, item[where], at - place[where]], axis=1)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, shift) alignments of a run of words with any item, with one word place each."""
        return np.concatenate([self._look_up(hashes, m, t) for m, t in zip(MASKS, self.tables, strict=True)])

    def whole(self, found: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, item_id, first word, length) of each short item that stands whole in a text, at its first place."""
        for n, (ids, table) in self.short.items():
            at, item, _ = self._look_up(found.hashes, range(n), table).T
            text = np.searchsorted(found.bounds, at, "right") - 1
            inside = at + n <= found.bounds[text + 1]
            at, item, text = at[inside], item[inside], text[inside]
            _, first = np.unique(text * len(ids) + item, return_index=True)
            for k in first.tolist():
                yield int(text[k]), ids[item[k]], int(at[k] - found.bounds[text[k]]), n


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 12, percent: int = 80
) -> DataFrame:
    """Every document that repeats a passage of a benchmark item.

    `docs` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text`.
    A passage counts from `min_words` aligned words on, of which `percent`
    percent are equal.  Returns for each document and item the longest such
    passage: word ranges in both texts and the number of equal words.

    An item of fewer than `min_words` words is reported where all its words
    stand in a row.  Null and empty texts match nothing.  A repeated row is reported again for each copy.  The benchmark
    is sent to the tasks in blocks of bounded size, one pass over the
    documents each, so it may have any size.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    results = [
        _search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), min_words, percent)
        for k in range(blocks)
    ]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, items: DataFrame, min_words: int, percent: int) -> DataFrame:
    rows = items.distinct().collect()
    index = docs.sparkSession.sparkContext.broadcast(
        SeedIndex([r["item_id"] for r in rows], [r["text"] for r in rows], min_words)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            out = []
            for found in words(batch.column("text")):
                hits = known.hits(found.hashes)
                doc = np.searchsorted(found.bounds, hits[:, 0], "right") - 1
                best: dict[tuple[int, int], tuple] = {}
                for d, item, shift in np.unique(np.stack([doc, hits[:, 1], hits[:, 2]], axis=1), axis=0).tolist():
                    one, begin, end = known.items[item], int(found.bounds[d]), int(found.bounds[d + 1])
                    low, high = max(shift, begin), min(shift + len(one), end)
                    same = found.hashes[low:high] == one[low - shift : high - shift]
                    a, b = longest_overlap(same, percent) if len(same) else (0, 0)
                    if b - a >= min_words and b - a > best.get((d, item), (0, 0))[1] - best.get((d, item), (0, 0))[0]:
                        first, at = low - begin, low - shift
                        best[d, item] = (first + a, first + b, at + a, at + b, int(same[a:b].sum()))
                out += [(ids[found.first + d], known.ids[item], *v) for (d, item), v in best.items()]
                out += [(ids[found.first + d], item, at, at + n, 0, n, n) for d, item, at, n in known.whole(found)]
            if out:
                kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)],
                    names=[c.split()[0] for c in _FOUND.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)
