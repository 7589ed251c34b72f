"""Class-based bigram language model with exchange clustering.

Words are sorted into classes so that the class of one word tells as much as
possible about the class of the next.  A text's probability is the product,
over its words, of the chance of the word's class after the class before it
and of the chance of the word within its class.

The most frequent words are clustered one by one, and all others at first in
groups that share an ending.  Then every other word moves to the class that
fits the words around it best, so each word of the vocabulary has a class of its
own choice.  Only a word never seen in training keeps the class of its ending.
Word counts, transitions and vocabulary come from every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.store import saved, summed
from skytally.llm.words import Words, words

TOP_WORDS = 1024
ENDINGS = 1024
CLASSES = 64
SWEEPS = 12
HEAD_WORDS = 1 << 18
LEAN = 4.0
"""A word's own neighbours are weighed against so many of an average word with its ending."""
HELD = 2_000_000
END = np.uint64(0x9E3779B97F4A7C15)
"""Stands for the end of a text, a token like any word."""

_COUNTS = "word long, n long"
_AROUND = "word long, ending int, around binary"
"""`around` has two bytes for each time the word occurs: the class before it and the class after it."""
_VOCABULARY = "word long, n long, kind int"
_CODED = (
    "doc_id long, held_out boolean, n_known long, logs double, kinds binary, "
    "tail array<long>, times array<int>, places array<int>"
)
_CLASSED = "doc_id long, held_out boolean, n_known long, logs double, kinds binary"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign each unit to a class by moving one at a time to where the likelihood gains most.

    `pairs[u, v]` counts how often unit v follows unit u.  Ends when a whole
    sweep moves nothing, or after `sweeps` sweeps.
    """
    n = len(pairs)
    pairs = pairs.astype(np.float64)
    flipped = np.ascontiguousarray(pairs.T)
    weight = pairs.sum(1) + pairs.sum(0)
    by_weight = np.argsort(-weight, kind="stable")
    of = np.empty(n, np.int64)
    of[by_weight] = np.arange(n) % classes
    member = np.eye(classes)[of]
    after, before = pairs @ member, flipped @ member
    table = member.T @ after

    def f(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for u in by_weight:
            if not weight[u]:
                continue
            a, self_pairs = of[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[a] -= self_pairs
            into[a] -= self_pairs
            table[a] -= out
            table[:, a] -= into
            table[a, a] -= self_pairs
            rows, columns = table.sum(1), table.sum(0)
            have = f(table)
            gain = (f(table + out) - have).sum(1) + (f(table + into[:, None]) - have).sum(0)
            d = table.diagonal()
            gain += f(d + out + into + self_pairs) - f(d + out) - f(d + into) + f(d)
            gain -= f(rows + out.sum() + self_pairs) - f(rows) + f(columns + into.sum() + self_pairs) - f(columns)
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-6:
                b = a
            table[b] += out
            table[:, b] += into
            table[b, b] += self_pairs
            if b != a:
                of[u] = b
                moved += 1
                after[:, a] -= flipped[u]
                after[:, b] += flipped[u]
                before[:, a] -= pairs[u]
                before[:, b] += pairs[u]
        if not moved:
            break
    return of


@dataclass
class Units:
    """Maps a word to its unit: a top word's own number, or that of its ending."""

    top: np.ndarray

    def __len__(self) -> int:
        return TOP_WORDS + ENDINGS

    def sequence(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word hashes, units, bounds) of the texts, each with its end token."""
        at = np.searchsorted(self.top, found.hashes)
        at[at == len(self.top)] = 0
        is_top = self.top[at] == found.hashes if len(self.top) else np.zeros(len(at), bool)
        unit = np.where(is_top, at, TOP_WORDS + found.endings(ENDINGS))
        end = int(np.searchsorted(self.top, END))
        return (
            np.insert(found.hashes, found.bounds[1:], END),
            np.insert(unit, found.bounds[1:], end),
            found.bounds + np.arange(len(found.bounds)),
        )


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs, the end token included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush():
            word, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([word.view(np.int64), n.astype(np.int64)], names=_names(_COUNTS))

        for batch in batches:
            for found in words(batch.column(0)):
                held += [found.hashes, np.full(len(found), END)]
                if sum(map(len, held)) > 2 * HELD:
                    yield flush()
        if held:
            yield flush()

    return texts.select("text").mapInArrow(count, _COUNTS).groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words above the lowest count that at most `most` words reach."""
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.col("n").desc()).limit(most).collect()
    total, least = 0, None
    for level in levels:
        total += level["words"]
        if total > most:
            break
        least = level["n"]
    return counts.where(F.col("n") >= F.lit(least)) if least is not None else counts.limit(0)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `values` as one binary value for each two neighbouring bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, bounds of each value) of a binary column."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _neighbours(texts: DataFrame, units: Units, of: np.ndarray) -> DataFrame:
    """The classes before and after every occurrence of each word that is not a top word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush():
            word, ending, around = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.argsort(word, kind="stable")
            word = word[order]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
            return pa.RecordBatch.from_arrays(
                [word[first].view(np.int64), ending[order[first]], _binary(around[order], np.append(first, len(word)))],
                names=_names(_AROUND),
            )

        for batch in batches:
            for found in words(batch.column(0)):
                hashes, unit, _ = units.sequence(found)
                kind = of[unit].astype(np.uint8)
                # Every text ends with the end token, so what stands before its first word is an end as well.
                own = np.flatnonzero(unit >= TOP_WORDS)
                around = np.stack([np.roll(kind, 1)[own], kind[(own + 1) % max(1, len(kind))]], axis=1)
                held.append((hashes[own], (unit[own] - TOP_WORDS).astype(np.int32), around.view(np.uint16).ravel()))
                if sum(len(x[0]) for x in held) > HELD:
                    yield flush()
        if held:
            yield flush()

    return texts.select("text").mapInArrow(rows, _AROUND)


def _choose(neighbours: DataFrame, fit: np.ndarray, lean: np.ndarray) -> DataFrame:
    """Each word with its count and the class that its neighbours fit best.

    `fit` has a row for each class before a word, then for each class after
    it, and a column for each class the word may take; `lean` has what a
    word's ending speaks for.
    """
    classes = fit.shape[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pick(word: np.ndarray, ending: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            kind = np.argmax(seen @ fit + lean[ending], axis=1)
            return pa.RecordBatch.from_arrays(
                [word, seen[:, :classes].sum(1), kind.astype(np.int32)], names=_names(_VOCABULARY)
            )

        last: tuple[np.ndarray, ...] | None = None
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, len(b), 1000)):
            word, ending = (batch.column(k).to_numpy() for k in (0, 1))
            around, bounds = _joined(batch.column(2))
            new = np.append(True, word[1:] != word[:-1])
            at = np.repeat((np.cumsum(new) - 1) * 2 * classes, np.diff(bounds) // 2)
            size = int(new.sum()) * 2 * classes
            seen = np.bincount(at + around[::2], minlength=size) + np.bincount(at + classes + around[1::2], minlength=size)
            one = (word[new], ending[new], seen.reshape(-1, 2 * classes))
            if last and last[0][0] == word[0]:
                one[2][0] += last[2][0]
            elif last:
                yield pick(*last)
            yield pick(*(x[:-1] for x in one))
            last = tuple(x[-1:].copy() for x in one)
        if last:
            yield pick(*last)

    # The occurrences of a word arrive next to each other.
    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(rows, _VOCABULARY)


@dataclass
class ClassModel:
    """What finding the classes of a text's words needs; every table has a fixed bound."""

    units: Units
    of: np.ndarray
    """Class of each unit; that of an ending serves words never seen in training."""
    head: np.ndarray
    head_counts: np.ndarray
    head_kinds: np.ndarray
    """The most frequent words, in order of their hashes, with their counts and classes."""


def _chances(table: np.ndarray) -> np.ndarray:
    """log10 chance of each class after each class, from how often they follow each other."""
    return np.log10((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * len(table)))


def train(texts: DataFrame, classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """The model and the vocabulary with counts and classes, from the column `text` of all rows."""
    counts = saved(_word_counts(texts), "word-counts")
    top = counts.where(F.col("word") != int(END.view(np.int64))).orderBy(F.col("n").desc(), "word").limit(TOP_WORDS - 1)
    units = Units(np.unique(np.append(np.array([r["word"] for r in top.collect()], np.int64).view(np.uint64), END)))
    size = len(units)

    def follow(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for found in words(batch.column(0)):
            _, unit, bounds = units.sequence(found)
            before = np.concatenate([[0], unit[:-1]])
            before[bounds[:-1]] = np.searchsorted(units.top, END)
            pair, n = np.unique(before * size + unit, return_counts=True)
            total[pair] += n

    pairs = summed(texts.select("text"), follow, size * size).reshape(size, size)
    of = exchange(pairs, classes)
    member = np.eye(classes)[of]
    before, after = (member.T @ pairs).T, pairs @ member
    step = _chances(member.T @ after)
    # A word is the less likely within a class, the more often the class occurs.
    fit = np.concatenate([step - np.log10(before.sum(1) @ member + 1), step.T])
    seen = np.concatenate([before, after], axis=1)[TOP_WORDS:]
    lean = LEAN * (seen @ fit) / np.maximum(seen[:, :classes].sum(1, keepdims=True), 1)
    # An ending without words speaks for the class it has.
    lean[~seen.any(1)] = member[TOP_WORDS:][~seen.any(1)]

    tops = counts.where(F.col("word").isin([int(x) for x in units.top.view(np.int64)])).collect()
    kinds = of[np.searchsorted(units.top, np.array([r["word"] for r in tops], np.int64).view(np.uint64))]
    known = [(r["word"], r["n"], int(k)) for r, k in zip(tops, kinds, strict=True)]
    others = _choose(_neighbours(texts, units, of), fit, lean)
    vocabulary = saved(others.unionByName(texts.sparkSession.createDataFrame(known, _VOCABULARY)), "vocabulary")
    head = _most_frequent(vocabulary, HEAD_WORDS).toPandas()
    hashes = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    n, kind = (head[c].to_numpy(np.int64)[order] for c in ("n", "kind"))
    return ClassModel(units, of.astype(np.uint8), hashes[order], n, kind.astype(np.uint8)), vocabulary


def _code_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Each text as the classes of its words; words outside the head table are listed with their places."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            for found in words(batch.column("text")):
                hashes, unit, bounds = m.units.sequence(found)
                kind, logs, known = m.of[unit], np.zeros(len(hashes)), np.zeros(len(hashes), bool)
                if len(m.head):
                    at = np.searchsorted(m.head, hashes)
                    at[at == len(m.head)] = 0
                    known = m.head[at] == hashes
                    kind = np.where(known, m.head_kinds[at], kind)
                    logs = np.where(known, np.log10(m.head_counts[at] + 1.0), 0.0)
                rare = np.flatnonzero(~known)
                text = np.searchsorted(bounds, rare, "right") - 1
                order = np.lexsort((hashes[rare], text))
                rare, text = rare[order], text[order]
                word = hashes[rare]
                first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[: len(rare)])
                texts = np.arange(len(bounds))
                tails = pa.array(np.searchsorted(text[first], texts), pa.int32())
                part = batch.slice(found.first, len(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("held_out"),
                        np.add.reduceat(known.astype(np.int64), bounds[:-1]),
                        np.add.reduceat(logs, bounds[:-1]),
                        _binary(kind, bounds),
                        pa.ListArray.from_arrays(tails, pa.array(word[first].view(np.int64))),
                        pa.ListArray.from_arrays(tails, pa.array(np.diff(np.append(first, len(rare))), pa.int32())),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(text, texts), pa.int32()), pa.array(rare - bounds[text], pa.int32())
                        ),
                    ],
                    names=_names(_CODED),
                )

    return docs.select("doc_id", "held_out", "text").mapInArrow(rows, _CODED)


def _class_texts(coded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The coded texts with the counts and classes of all their words filled in from the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, bounds = _joined(batch.column("kinds"))
            kinds = kinds.copy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            places = batch.column("places").flatten().to_numpy()
            tails = pc.list_value_length(batch.column("times")).to_numpy(zero_copy_only=False)
            many = pc.fill_null(pc.list_value_length(batch.column("found")), 0).to_numpy(zero_copy_only=False)
            at, n, kind = (x.to_numpy() for x in batch.column("found").flatten().flatten())
            row = np.repeat(np.arange(len(batch)), many)
            word = (np.cumsum(tails) - tails)[row] + at
            often = times[word]
            spot = np.arange(often.sum()) + np.repeat((np.cumsum(times) - times)[word] - np.cumsum(often) + often, often)
            kinds[np.repeat(bounds[row], often) + places[spot]] = np.repeat(kind, often)
            seen, logs = (np.bincount(row, w, len(batch)) for w in (often, often * np.log10(n + 1.0)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    batch.column("n_known").to_numpy() + seen.astype(np.int64),
                    batch.column("logs").to_numpy() + logs,
                    _binary(kinds, bounds),
                ],
                names=_names(_CLASSED),
            )

    found = (
        coded.select("row", F.posexplode("tail").alias("at", "word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(F.collect_list(F.struct("at", "n", "kind")).alias("found"))
    )
    return coded.drop("tail").join(found, "row", "left").mapInArrow(rows, _CLASSED)


def _score_texts(classed: DataFrame, step: np.ndarray, size: np.ndarray, end: int) -> DataFrame:
    """The log10 probability of each text from the classes of its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            kinds, bounds = _joined(batch.column("kinds"))
            before = np.roll(kinds, 1)
            before[bounds[:-1]] = end
            score = np.add.reduceat(step[before, kinds] - size[kinds], bounds[:-1]) + batch.column("logs").to_numpy()
            first = [batch.column(c) for c in ("doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays(
                [*first, np.diff(bounds), batch.column("n_known"), batch.column("logs"), score], names=_names(_SCORED)
            )

    return classed.mapInArrow(rows, _SCORED)


def class_model_scores(docs: DataFrame, held_out: str = "false") -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    `docs` needs `doc_id` and `text`; `held_out` is a SQL condition on them.
    Returns `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known`
    (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    under smoothed word counts), `score` (log10 probability under the class
    model) and `perplexity` of the class model per token.

    A null or blank text is its end token alone.  Repeated rows count and are
    scored each.  Without training text every word is unknown.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text"
    )
    model, vocabulary = train(docs.where("not held_out"))
    coded = saved(_code_texts(docs, model).withColumn("row", F.monotonically_increasing_id()), "coded")
    classed = saved(_class_texts(coded, vocabulary), "classed")
    end = int(model.of[np.searchsorted(model.units.top, END)])

    def follow(batch: pa.RecordBatch, total: np.ndarray) -> None:
        kinds, bounds = _joined(batch.column(0))
        before = np.roll(kinds, 1)
        before[bounds[:-1]] = end
        total += np.bincount(before.astype(np.int64) * CLASSES + kinds, minlength=len(total))

    table = summed(classed.where("not held_out").select("kinds"), follow, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
    tokens, types = np.zeros((2, CLASSES), np.int64)
    for r in vocabulary.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("types")).collect():
        tokens[r["kind"]], types[r["kind"]] = r["tokens"], r["types"]
    scored = _score_texts(classed, _chances(table), np.log10(tokens + types + 1), end)
    every = float(np.log10(tokens.sum() + types.sum() + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(every)).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
