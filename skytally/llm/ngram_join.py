"""Exact n-gram Jaccard self-join of documents as a blocked sparse matrix product.

Rows of the incidence matrix are distinct shingle sets, columns are shingles.
The overlap of two sets is one cell of the matrix times its transpose.  The
product is never formed as a whole:

1. Every set lists its rarest shingles, as many as guarantee that two linked
   sets share at least one.  Only sets that list the same shingle can be linked.
2. Of those, pairs are discarded whose sizes, or whose parities over a few
   hashed columns, already show that they differ in too many shingles.  What is
   left ties sets into families; sets of different families cannot be linked.
3. Each family's rows are cut into blocks, and each pair of blocks is one
   small product in one task.  Overlap counts accumulate over slices of
   columns, and pairs below the bound that their sizes give are discarded.
4. A block pair returns a spanning forest of its links, never all pairs, and
   the forests join to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.store import runs, saved, summed
from skytally.llm.words import mix, shingle_sets, words
from skytally.operators.graph import connected_components

SKETCH_BITS = 22
FILTER_BITS = 23
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
COLUMNS = 1 << 12

_SETS = "doc_id long, n_shingles long, set_id long, parity binary, rare array<long>"


def _name(shingles: np.ndarray) -> int:
    """A 64-bit identity of a whole shingle set."""
    return int(shingles.sum(dtype=np.uint64).view(np.int64))


def _rarity(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """How many shingles of all documents fall into each of 2**bits buckets of their hash.

    The vector has a fixed length.  It only orders shingles: what stands in a
    great many documents shows in any case, and shared buckets cost time, not links.
    """

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for found in words(batch.column(0)):
            every = np.concatenate(list(shingle_sets(found, size)))
            at, n = np.unique((every & np.uint64(len(total) - 1)).astype(np.int64), return_counts=True)
            total[at] += n

    return summed(docs.select("text"), count, 1 << bits, np.int32)


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most rows of `texts` whose doc_id is not in `ids`, before they are shuffled.

    A bitmap of fixed length stands for the ids, so some others may stay.
    """

    def place(column: pa.Array) -> np.ndarray:
        known = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        return (mix(known) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def mark(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total[place(batch.column(0))] = 1

    sent = texts.sparkSession.sparkContext.broadcast(summed(ids, mark, 1 << FILTER_BITS, np.int8) > 0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value[place(batch.column("doc_id"))]))

    return texts.mapInArrow(rows, texts.schema)


def _parity(shingles: np.ndarray) -> bytes:
    """One bit for each of 2 to 4 times as many hashed columns as the set has shingles: is their number odd?

    Two sets differ in at least as many shingles as their parities differ in
    bits.  Bit i of half the columns is bit i xor bit i + half.
    """
    columns = max(128, 2 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(columns - 1)).astype(np.int64), minlength=columns) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _shingled(docs: DataFrame, size: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """Per document the size, identity and parity of its shingle set, and the set's rarest shingles.

    A task lists the shingles of equal sets once; copies have none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = sent.value, set()
        for batch in batches:
            ids = batch.column("doc_id")
            for found in words(batch.column("text")):
                n, names, parity, rare = [], [], [], []
                for one in shingle_sets(found, size):
                    n.append(len(one))
                    names.append(_name(one))
                    parity.append(_parity(one))
                    if names[-1] in seen:
                        one = one[:0]
                    seen.add(names[-1])
                    times = counts[one & np.uint64(len(counts) - 1)]
                    need = -(-len(one) * percent // 100)
                    listed = np.argsort(times, kind="stable")[: len(one) - need + 1]
                    rare.append(one[listed[times[listed] > 1]])  # a shingle seen once joins nothing
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in rare])])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(found.first, len(found)),
                        pa.array(n, pa.int64()),
                        pa.array(names, pa.int64()),
                        pa.array(parity, pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(offsets, pa.int32()), pa.array(np.concatenate(rare).view(np.int64))
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "parity", "rare"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, _SETS)


def _forest(sets: list[np.ndarray], ids: list[int], copies: list[int], side: list[int], percent: int):
    """(set, root, links) of the links among the rows of one pair of blocks.

    `side` tells a set's block; pairs within one block count only in the task
    that holds that block alone.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order], np.int64)
    block = np.array(side)[order]
    weight = np.array(copies, np.int64)[order]
    n = len(order)
    flat = np.concatenate([sets[i] for i in order])
    row = np.repeat(np.arange(n), size)
    _, column, shared = np.unique(flat, return_inverse=True, return_counts=True)
    keep = shared[column] > 1
    number = np.cumsum(shared > 1) - 1
    row, column = row[keep], number[column[keep]]
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    overlap = np.zeros((n, n), np.float32)
    top = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, top, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((n, min(COLUMNS, top - at)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        overlap += part @ part.T
    least = -(-percent * (size[:, None] + size[None, :]) // (100 + percent))
    linked = overlap >= least
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    root = np.full(n, -1)
    for start in range(n):
        if root[start] >= 0:
            continue
        reach = np.zeros(n, bool)
        reach[start] = True
        edge = reach.copy()
        while edge.any():
            edge = linked[edge].any(axis=0) & ~reach
            reach |= edge
        root[reach] = start
    links = linked @ weight
    names = np.array(ids, np.int64)[order]
    return names, names[root], links


def _products(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Multiply each pair of blocks; rows arrive with a pair's rows next to each other."""
    names = ["family", "src", "dst", "links"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        group: list[list] = [[], [], [], []]
        done: list[list] = [[], [], [], []]

        def close():
            if len(group[0]) > 1:
                found = _forest(*group, percent)
                for out, x in zip(done, (np.full(len(found[0]), held[0]), *found), strict=True):
                    out.append(x)
            for x in group:
                x.clear()

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("family", "low", "high")), strict=True))
            info = [batch.column(c).to_pylist() for c in ("set_id", "copies", "block")]
            for found in words(batch.column("text")):
                for i, one in enumerate(shingle_sets(found, size), found.first):
                    if keys[i] != held:
                        close()
                        held = keys[i]
                    if info[0][i] != _name(one) or info[0][i] in group[1]:
                        continue  # another text under the same doc_id, or the same row again
                    for x, value in zip(group, (one, *(c[i] for c in info)), strict=True):
                        x.append(value)
            if sum(map(len, done[0])) > 10_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in done], names=names)
                done = [[], [], [], []]
        close()
        if done[0]:
            yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in done], names=names)

    ordered = pairs.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return ordered.mapInArrow(rows, "family long, src long, dst long, links long")


def _joined(forest: DataFrame) -> DataFrame:
    """(set_id, component) from the forests of all block pairs, one family after the other.

    A task keeps one number for each set of a family, far less than the
    family's block products took.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, above = None, {}

        def top(x: int) -> int:
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        def out() -> pa.RecordBatch:
            sets = list(above)
            return pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.int64()), pa.array(list(map(top, sets)), pa.int64())], names=["set_id", "component"]
            )

        for family, some in runs(batches, "family"):
            if family != now and len(above) > 10_000:
                yield out()
                above.clear()
            now = family
            for a, b in zip(some.column("src").to_pylist(), some.column("dst").to_pylist(), strict=True):
                above[top(a)] = top(b)
        yield out()

    edges = forest.where("src <> dst").select("family", "src", "dst")
    return edges.repartition("family").sortWithinPartitions("family").mapInArrow(join, "set_id long, component long")


def _meeting(rows: DataFrame) -> DataFrame:
    """(meeting, set_id): the sets that list the same shingle, each different gathering about once."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, done = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)

        def meetings(found: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Of complete, sorted runs of (shingle, set), those of two and more sets that did not meet before."""
            nonlocal done
            shingle, sets = found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))]
            starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            many = np.diff(starts, append=len(sets))
            name = np.add.reduceat(mix(sets.view(np.uint64)), starts).view(np.int64)
            first = np.zeros(len(starts), bool)
            first[np.unique(name, return_index=True)[1]] = True
            new = first & (many > 1) & ~np.isin(name, done)
            done = np.concatenate([done, name[new]])
            here = np.repeat(new, many)
            columns = [pa.array(np.repeat(name[new], many[new])), pa.array(sets[here])]
            yield pa.RecordBatch.from_arrays(columns, names=["meeting", "set_id"])

        for batch in batches:
            found = np.concatenate([rest, np.stack([batch.column(c).to_numpy() for c in ("shingle", "set_id")])], axis=1)
            last = int(np.searchsorted(found[0], found[0, -1])) if found.size else 0
            found, rest = found[:, :last], found[:, last:]
            if found.size:
                yield from meetings(found)
        if rest.size:
            yield from meetings(rest)

    listed = rows.select(F.explode("rare").alias("shingle"), "set_id")
    ordered = listed.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    return ordered.mapInArrow(gather, "meeting long, set_id long").distinct()


def _ties(ids: np.ndarray, size: np.ndarray, parity: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that tie together all sets of a meeting which their sizes and parities do not rule out as linked.

    Linked sets have the same number of columns or one has twice as many, so
    every set is compared among its equals and, with its columns halved,
    among those below.
    """
    width = np.array([len(p) for p in parity])
    for columns in np.unique(width).tolist():
        own, above = np.flatnonzero(width == columns), np.flatnonzero(width == 2 * columns)
        bits = np.frombuffer(b"".join(parity[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(above):
            halves = np.frombuffer(b"".join(parity[i] for i in above), np.uint64).reshape(len(above), 2, -1)
            bits = np.concatenate([bits, halves[:, 0] ^ halves[:, 1]])
        sets = np.concatenate([own, above])
        n, left = size[sets], np.arange(len(sets))
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                one = queue.pop()
                differ = np.maximum(np.bitwise_count(bits[left] ^ bits[one]).sum(axis=1), abs(n[left] - n[one]))
                near = differ * (100 + percent) <= (100 - percent) * (n[left] + n[one])
                if near.any():
                    hit = left[near]
                    yield np.full(len(hit), ids[sets[one]]), ids[sets[hit]]
                    queue += hit.tolist()
                    left = left[~near]


def _families(rows: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Sets with their family; sets that cannot be linked to any other have none."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, done = None, [], [[], []]

        def close() -> None:
            if parts:
                columns = pa.Table.from_batches(parts)
                ids, size = (columns.column(c).to_numpy() for c in ("set_id", "n"))
                for edge in _ties(ids, size, columns.column("parity").to_pylist(), percent):
                    for out, x in zip(done, edge, strict=True):
                        out.append(x)

        def out() -> pa.RecordBatch:
            edges = np.unique(np.stack([np.concatenate([*x, np.zeros(0, np.int64)]) for x in done]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in edges], names=["src", "dst"])

        for meeting, some in runs(batches, "meeting"):
            if meeting != now:
                close()
                now, parts = meeting, []
                if len(done[0]) > 10_000:
                    yield out()
                    done = [[], []]
            parts.append(some)
        close()
        yield out()

    met = _meeting(rows).join(classes.select("set_id", "n", "parity"), "set_id").select("meeting", "set_id", "n", "parity")
    near = saved(met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(tie, "src long, dst long"), "near")
    families = connected_components(near).select(F.col("vertex").alias("set_id"), F.col("component").alias("family"))
    return saved(families.join(classes.drop("parity"), "set_id"), "families")


def jaccard_components(
    docs: DataFrame, size: int = 5, percent: int = 80, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Group documents whose sets of `size`-word shingles overlap by at least `percent` percent.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Returns one
    row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest
    doc_id reachable by links) and `n_links` (documents it is linked to).
    Every link between different texts counts; none is lost to sampling.

    A null or blank text has no shingles and stands alone.  A text of any
    length is read whole.  A repeated doc_id keeps one row per input row.  A null doc_id is kept, takes part like any
    other row and never names a component that also has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = saved(_shingled(texts, size, percent, _rarity(texts, size, sketch_bits)), "shingles")
    classes = saved(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n"),
            F.first("parity").alias("parity"),
        ),
        "classes",
    )
    members = _families(rows, classes, percent)
    some = _only(texts, members.select("first_id"))
    blocks = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_SETS)), F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES))
        ).alias("blocks")
    )
    placed = (
        members.join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family",
            "set_id",
            "copies",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "first_id",
        )
    )
    pairs = some.join(placed, F.col("doc_id").eqNullSafe(F.col("first_id")))
    forest = saved(_products(pairs, size, percent), "links")
    links = forest.groupBy(F.col("src").alias("set_id")).agg(F.sum("links").alias("links"))
    named = (
        classes.join(_joined(forest), "set_id", "left")
        .join(links, "set_id", "left")
        .select(
            "set_id",
            "copies",
            "first_id",
            F.coalesce("component", "set_id").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select(
        "set_id", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links")
    )
    alone = rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")
    )
    return (
        rows.where("n_shingles > 0")
        .join(named, "set_id")
        .select("doc_id", "n_shingles", "component_id", "n_links")
        .unionByName(alone)
    )
