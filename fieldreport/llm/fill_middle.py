"""Fill-in-the-middle documents: a text is cut in three and its middle moved to the end.

Cuts fall between units of a text, lines or characters. A text stays UTF-8 throughout. What tells
code points from bytes is a sparse index of the exceptions: the place of each multibyte character and
the bytes it has beyond one. A binary search there converts a place either way, and spans of ASCII
cost nothing but a subtraction.

Defined results: a null text counts as empty. An empty text, one that contains a marker itself, and
the share of texts that is not to be cut are plain: they stay as they are. The draws of a document
depend on its doc_id and the seed alone, so that repeated rows agree; a null doc_id draws as an empty
one. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = [marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE)]
#: Bytes of texts in one Arrow batch that a task returns.
BATCH_BYTES = 64 << 20


class Places:
    """Converts places in a UTF-8 text between bytes and code points."""

    def __init__(self, text: np.ndarray):
        self.bytes = np.flatnonzero(text >= 0xC0)
        lead = text[self.bytes]
        #: Bytes beyond one per character, before each multibyte character and at the end.
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, place):
        return place - self.excess[np.searchsorted(self.bytes, place)]

    def to_bytes(self, place):
        return place + self.excess[np.searchsorted(self.characters, place)]


class Cut(NamedTuple):
    """A text's number of units, its form and, unless plain, the bytes and characters where prefix and middle end."""

    n: int
    form: str
    bytes: tuple[int, int] | None = None
    characters: tuple[int, int] | None = None


class Drawn(NamedTuple):
    """How texts are cut: units (lines or characters), percent of texts cut and of those with the suffix first."""

    units: str = "lines"
    percent: int = 100
    suffix_first: int = 50
    seed: int = 7

    def cut(self, key: int | None, text: bytes) -> Cut:
        """Where and how a document is cut."""
        data = np.frombuffer(text, np.uint8)
        places = Places(data)
        if self.units == "lines":
            ends = np.flatnonzero(data == 10) + 1
            ends = np.concatenate([[0], ends, [len(data)] if len(data) and data[-1] != 10 else []]).astype(np.int64)
            n = len(ends) - 1
        else:
            n = int(places.to_characters(len(data)))
        one, two, cuts, order = struct.unpack(">4I", sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()[:16])
        if not text or cuts % 100 >= self.percent or any(marker in text for marker in _MARKERS):
            return Cut(n, "plain")
        chosen = np.sort([one % (n + 1), two % (n + 1)])
        at = ends[chosen] if self.units == "lines" else places.to_bytes(chosen)
        return Cut(n, "spm" if order % 100 < self.suffix_first else "psm", tuple(at.tolist()), tuple(places.to_characters(at).tolist()))


def arranged(text: bytes, cut: Cut) -> bytes:
    """The parts of a text behind their markers."""
    if cut.bytes is None:
        return text
    first, last = cut.bytes
    prefix, suffix, middle = _MARKERS[0] + text[:first], _MARKERS[1] + text[last:], _MARKERS[2] + text[first:last]
    return (suffix + prefix if cut.form == "spm" else prefix + suffix) + middle


def transformed(docs: DataFrame, drawn: Drawn = Drawn()) -> DataFrame:
    """Every document with its middle at the end.

    Columns: doc_id, n (units), form (plain, psm or spm), prefix_chars and middle_chars (code
    points, null if plain) and output.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                text = value.as_py() or b""
                cut = drawn.cut(key, text)
                first, last = cut.characters or (None, None)
                rows.append((key, cut.n, cut.form, first, None if first is None else last - first, arranged(text, cut)))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            yield _batch(rows, schema)

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.binary()).cast(pa.string()) if name == "output" else pa.array(column, kind)
                                       for name, kind, column in zip(schema.names, schema.types, columns)], schema=schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from, by its form."""
    def part(text: Column, marker: str, place: int) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(place))

    head, middle = part(F.col(output), MIDDLE, 1), part(F.col(output), MIDDLE, 2)
    suffix_last = F.concat(part(part(head, SUFFIX, 1), PREFIX, 2), middle, part(head, SUFFIX, 2))
    suffix_first = F.concat(part(head, PREFIX, 2), middle, part(part(head, PREFIX, 1), SUFFIX, 2))
    return F.when(F.col(form) == "psm", suffix_last).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))
