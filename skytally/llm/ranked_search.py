"""Ranked keyword search: the best documents for each query text, exact to the last point.

Documents are turned into blocks of inverted lists.  A query reads the lists
of its terms whole, rarest term first, and keeps one partial score (an
accumulator) for each document it meets.  Once all terms still unread cannot
lift a new document to the k-th best partial score, no more accumulators are
opened; those that exist are updated to their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.store import saved, summed
from skytally.llm.words import letter_values, words

QUERY_BYTES = 8 << 20
"""Query text that one pass over the documents carries to every task."""
BLOCK_POSTINGS = 1 << 22
BLOCK_DOCS = 1 << 16

TERM_LETTERS = letter_values(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
"""A term is a run of ASCII letters, digits and characters beyond ASCII."""

NO_ID = np.iinfo(np.int64).max
_BLOCKS = "doc_ids binary, lengths binary, terms binary, sizes binary, docs binary, times binary, n_docs long, n_terms long"
_FOUND = "item int, doc_id long, score long"


def _block(ids: list[np.ndarray], lengths: list[np.ndarray], postings: list[np.ndarray]) -> pa.RecordBatch:
    """One row of inverted lists from `postings`, term << 32 | document, with one entry for each occurrence."""
    entries, times = np.unique(np.concatenate(postings), return_counts=True)
    terms, sizes = np.unique(entries >> 32, return_counts=True)
    n = np.concatenate(lengths)
    arrays = [
        np.concatenate(ids), n.astype(np.int32), terms.astype(np.int32), sizes.astype(np.int32),
        (entries & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32),
    ]
    values = [*(pa.array([a.tobytes()], pa.binary()) for a in arrays), *(pa.array([int(x)]) for x in ((n > 0).sum(), n.sum()))]
    return pa.RecordBatch.from_arrays(values, names=[c.split()[0] for c in _BLOCKS.split(", ")])


def inverted_blocks(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Inverted lists of the given terms (sorted hashes) over blocks of documents."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        ids, lengths, postings, seen, held = [], [], [], 0, 0
        for batch in batches:
            names = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for found in words(batch.column("text"), TERM_LETTERS):
                n = np.diff(found.bounds)
                term = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                hit = known[term] == found.hashes
                doc = np.repeat(np.arange(seen, seen + len(n)), n)
                ids.append(names[found.first : found.first + len(n)])
                lengths.append(n)
                postings.append(term[hit] << 32 | doc[hit])
                seen, held = seen + len(n), held + len(postings[-1])
                if held >= BLOCK_POSTINGS or seen >= BLOCK_DOCS:
                    yield _block(ids, lengths, postings)
                    ids, lengths, postings, seen, held = [], [], [], 0, 0
        if seen:
            yield _block(ids, lengths, postings)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, _BLOCKS)


class Block:
    """The inverted lists of one block with what each occurrence adds to a score."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int):
        def numbers(name: str, kind: type = np.int32) -> np.ndarray:
            return np.frombuffer(row[name], kind).astype(np.int64)

        self.ids = numbers("doc_ids", np.int64)
        self.docs = numbers("docs")
        terms, sizes, times = numbers("terms"), numbers("sizes"), numbers("times")
        self.starts = np.zeros(len(weights) + 1, np.int64)
        self.starts[terms + 1] = sizes
        np.cumsum(self.starts, out=self.starts)
        length = 100 - 25 + (25 * numbers("lengths") * n_docs) // n_terms
        self.points = np.repeat(weights[terms], sizes) * (
            1_000_000_000 * times // (1000 * times + 12 * length[self.docs])
        )
        self.most = np.zeros(len(weights), np.int64)
        if len(terms):
            self.most[terms] = np.maximum.reduceat(self.points, self.starts[terms])

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, doc_ids) of documents that may be among the `k` best and reach `floor`; terms come rarest first."""
        bounds = self.most[terms] * repeats
        left = bounds[::-1].cumsum()[::-1] - bounds  # what the terms after each one can still add
        total = np.zeros(len(self.ids), np.int64)
        at, kth = 0, floor
        for at, term in enumerate(terms.tolist(), 1):
            low, high = self.starts[term], self.starts[term + 1]
            total[self.docs[low:high]] += repeats[at - 1] * self.points[low:high]
            if left[at - 1] < kth:
                break
            if low < high and np.count_nonzero(total) >= k:
                kth = max(floor, int(np.partition(total, len(total) - k)[len(total) - k]))
                if left[at - 1] < kth:
                    break
        alive = np.flatnonzero(total)
        for term, times in zip(terms[at:].tolist(), repeats[at:].tolist(), strict=True):
            low, high = self.starts[term], self.starts[term + 1]
            if low < high:
                listed = self.docs[low:high]
                place = np.minimum(np.searchsorted(listed, alive), high - low - 1)
                hit = listed[place] == alive
                total[alive[hit]] += times * self.points[low + place[hit]]
        return top(total[alive], self.ids[alive], k, floor)


def top(scores: np.ndarray, ids: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores from `floor` on with their ids, equal scores by ascending id."""
    if len(scores) > k:
        floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
    keep = scores >= floor
    scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` highest-scoring documents for each query: `item_id`, `rank` from 1, `doc_id` and `score`.

    `docs` needs `doc_id` and `text`, `queries` needs `item_id` and `text`;
    other columns are ignored.  Rare terms weigh more, repeats in a document
    count less and less, and long documents are marked down.  Scores are whole
    numbers; documents that score 0 are left out, and equal scores rank by
    doc_id, null last.

    A null or empty text has no terms and is never found; a query without
    terms finds nothing.  A text of any length is read whole.  Repeated
    documents each take a rank; queries equal in item_id and text are one
    query, and a repeated item_id with another text is a query of its own.
    Queries go to the tasks in blocks of bounded size, one pass over the
    documents each.
    """
    items = queries.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search(docs, items.where(part == i), k) for i in range(blocks)])


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = sorted(items.collect(), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
    named = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item int, item_id long")
    asked = [f.hashes[a:b] for f in words(pa.array([r["text"] for r in rows], pa.string()), TERM_LETTERS)
             for a, b in zip(f.bounds[:-1], f.bounds[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*asked, np.zeros(0, np.uint64)]))
    if not len(vocabulary):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    lists = saved(inverted_blocks(docs, vocabulary), "inverted-lists")
    n_docs, n_terms = (x or 0 for x in lists.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    def count(batch: pa.RecordBatch, found: np.ndarray) -> None:
        for terms, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found[np.frombuffer(terms, np.int32)] += np.frombuffer(sizes, np.int32)

    holding = summed(lists.select("terms", "sizes"), count, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    plans = []
    for one in asked:
        terms, repeats = np.unique(np.searchsorted(vocabulary, one), return_counts=True)
        order = np.argsort(holding[terms], kind="stable")
        plans.append((terms[order], repeats[order]))
    sent = spark.sparkContext.broadcast((plans, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, weights = sent.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(plans)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, weights, n_docs, max(n_terms, 1))
                for i, (terms, repeats) in enumerate(plans):
                    scores, ids = found[i]
                    floor = int(scores[-1]) if len(scores) == k else 1
                    more = block.best(terms, repeats, k, floor)
                    if len(more[0]):
                        found[i] = top(np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]]), k)
        item = np.repeat(np.arange(len(found), dtype=np.int32), [len(s) for s, _ in found])
        if len(item):
            ids = np.concatenate([i for _, i in found])
            columns = [pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([s for s, _ in found]))]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        lists.mapInArrow(score, _FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(F.broadcast(named), "item")
        .select("item_id", "rank", "doc_id", "score")
    )
