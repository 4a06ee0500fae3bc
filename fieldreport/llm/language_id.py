"""The language of texts by hyperdimensional profiles.

Every letter has a random vector of signs. Three neighbouring letters are bound into one vector by
multiplying theirs, each shifted by its place. The sum over all letters of a text is its profile, and
the sum over all texts of a language is that language's prototype. A text belongs to the prototype
with the largest cosine.

Defined results: the language of a null text and of one without letters is `und`, with a score of 0.
So is that of every text where no language could be learned. Case makes no difference. Between equal
cosines the first language in binary order wins. Repeated rows each give a row. Columns other than
doc_id, text and lang are not read, and lang only to learn from documents that are not held out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreport.llm.words import mixed

UNKNOWN = "und"
DIMENSIONS = 1024
#: Texts and characters whose profiles are summed at once; longer texts are summed in parts.
TEXTS, CHARACTERS = 256, 1 << 20
#: Distinct runs of three letters whose vectors are held at once.
RUNS = 2048
#: Bits for a letter and for a text in a sort key.
_LETTER, _TEXT = 18, 8


@cache
def letter_numbers() -> np.ndarray:
    """For every code point, the letter's number from 1, or 0 for what is no letter."""
    is_letter = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool)
    return np.where(is_letter, np.cumsum(is_letter), 0)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector of 1 and -1 for each letter's number."""
    seeds = mixed(letters.astype(np.uint64) + np.uint64(1))[:, None] + np.arange(DIMENSIONS // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unpackbits(mixed(seeds).view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each run, a row of three letters' numbers."""
    letters, at = np.unique(runs, return_inverse=True)
    single, at = letter_vectors(letters), at.reshape(runs.shape)
    bound = single[at[:, 2]]
    for shift, place in ((1, 1), (2, 0)):
        bound *= np.roll(single, shift, axis=1)[at[:, place]]
    return bound


def _parts(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts between blanks, a few at a time.

    A long text comes in parts that overlap by two characters, so that each inner character has its neighbours.
    """
    rows, parts, size = [], [], 0
    for row, value in enumerate(pc.utf8_lower(texts)):
        text = f" {value.as_py() or ''} "
        for first in range(0, max(len(text) - 2, 1), CHARACTERS - 2):
            part = text[first : first + CHARACTERS]
            if rows and (len(rows) == TEXTS or size + len(part) > CHARACTERS):
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    if rows:
        yield rows, parts


def _runs(owners: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each owner has each run: owner, run (as one number, ascending) and count.

    A run is a letter with its two neighbours, where all but letters count as blanks. The first and the last character
    of a part are only neighbours.
    """
    letters = letter_numbers()[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
    sizes = np.array([len(part) for part in parts])
    owner, ends = np.repeat(owners, sizes), np.cumsum(sizes)
    inner = letters > 0
    inner[ends - 1] = inner[ends - sizes] = False
    at = np.flatnonzero(inner)
    keys = ((letters[at - 1] << _LETTER | letters[at]) << _LETTER | letters[at + 1]) << _TEXT | owner[at]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] & (1 << _TEXT) - 1, keys[first] >> _TEXT, np.diff(first, append=len(keys))


def profiles(owners: np.ndarray, count: int, parts: list[str]) -> np.ndarray:
    """The summed vectors of count owners; owners names that of each part."""
    owner, run, n = _runs(owners, parts)
    column = np.cumsum(np.diff(run, prepend=-1) != 0) - 1
    out = np.zeros((count, DIMENSIONS))
    edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + RUNS if len(column) else 0, RUNS))
    for a, b in zip(edges[:-1], edges[1:]):
        counts = np.zeros((count, column[b - 1] - column[a] + 1), np.float32)
        counts[owner[a:b], column[a:b] - column[a]] = n[a:b]
        distinct = run[a:b][np.flatnonzero(np.diff(run[a:b], prepend=-1))]
        out += counts @ run_vectors(np.column_stack([distinct >> 2 * _LETTER, distinct >> _LETTER, distinct]) & (1 << _LETTER) - 1)
    return out


def held_out() -> Column:
    """A third of the documents, by their doc_id, whose languages are not read."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of docs (text, lang) in binary order, and the prototype of each.

    Each task sums its texts to one vector per language before anything is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for rows, parts in _parts(batch.column(0)):
                here, owners = np.unique([langs[row] for row in rows], return_inverse=True)
                for lang, vector in zip(here.tolist(), profiles(owners, len(here), parts)):
                    total[lang] += vector
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.array([v.astype(np.int64) for v in total.values()], pa.list_(pa.int64()))], ["lang", "profile"])

    summed = docs.select("text", "lang").mapInArrow(add, "lang string, profile array<long>")
    summed = summed.select("lang", F.posexplode("profile").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("profile")).collect()
    rows = sorted((row for row in rows if any(row["profile"])), key=lambda row: row["lang"].encode())
    return [row["lang"] for row in rows], np.array([row["profile"] for row in rows], float).reshape(-1, DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def predicted(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score, the cosine with that language (0 to 1)."""
    rows = docs.select(docs["doc_id"], docs["text"], docs["lang"])
    langs, known = prototypes(rows.where(~held_out() & F.col("lang").isNotNull()))
    known = _unit(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, DIMENSIONS))
            for rows, parts in _parts(batch.column(2)):
                here, owners = np.unique(rows, return_inverse=True)
                found[here] += profiles(owners, len(here), parts)
            cosines = _unit(found) @ known.T if langs else np.zeros((len(found), 1))
            best = cosines.argmax(axis=1)
            some = found.any(axis=1) & bool(langs)
            named = [langs[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), some.tolist())]
            score = np.where(some, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(named, pa.string()), pa.array(score, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return rows.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
