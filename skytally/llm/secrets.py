"""Find secrets in texts by fixed forms and by how little they compress.

Three forms are reported wherever they stand.  Besides them, a long string
close to a word such as "credential" is judged by its novelty: the bytes it
adds when it is compressed together with the text around it, on top of a
dictionary of common identifiers.  Names and prose add few bytes; random keys
add about as many as they have characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
_SENSITIVE = re.compile(r"pass|secret|token|key|auth|credential|bearer|private|signature|login", re.I | re.A)

CONTEXT = 48
"""Characters before a string in which a sensitive word must stand."""
AROUND = 600
"""Characters on each side that a string is compressed with."""
NOVELTY = 0.7
"""Added bytes per character from which on a string counts as random."""

IDENTIFIERS = (
    "return function const static public private class import export default string integer boolean value "
    "username user_id session_id request response server client config settings environment variable "
    "access_key secret_key private_key public_key api_key auth_token refresh_token bearer authorization "
    "credential password signature certificate localhost example https://www. .com/ index.html "
    "0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz "
)
"""Words that code and settings are full of; what resembles them is not novel."""


def novelty(text: str, start: int, end: int) -> float:
    """Bytes per character that text[start:end] adds to its compressed surroundings."""
    around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
    dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    with_it = len(pack.compress((around + text[start:end]).encode()))
    return (with_it - len(pack.compress(around.encode()))) / max(1, end - start)


def secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, by start and then kind; ends are exclusive."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known = sorted(found)
    starts, reach = [a for a, *_ in known], [0, *accumulate((end for _, end, _ in known), max)]
    for m in _LONG.finditer(text):
        a, b = m.span()
        if (
            _SENSITIVE.search(text, max(0, a - CONTEXT), a)
            and _DIGIT.search(text, a, b)
            and _LETTER.search(text, a, b)
            and reach[bisect_left(starts, b)] <= a  # no form found above overlaps it
            and novelty(text, a, b) >= NOVELTY
        ):
            found.append((a, b, "novel"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """`doc_id` and `secrets`, an array of (start, end, kind) in code points, for every row.

    Null and empty texts have an empty array, a repeated row has its findings
    each time, and a text of any length is read whole, in time that grows with
    its length.  Findings of different kinds may overlap; those of one kind
    never do.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            out = [
                [{"start": a, "end": b, "kind": k} for a, b, k in secrets(t.as_py() or "")]
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, secrets array<struct<start int, end int, kind string>>"
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows with every finding in `text` replaced by `mark`; overlapping ones become one."""

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for a, b, _ in secrets(text or ""):
            if a >= at:
                out += [text[at:a], mark]
            at = max(at, b)
        return text if not out else "".join([*out, text[at:]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema
            )

    return docs.mapInArrow(rows, docs.schema)
