"""Exact removal of passages that occur more than once, by relative Lempel-Ziv parsing.

A text is parsed against reference blocks that together hold every passage of the corpus. Its
letters are phrases of `width` consecutive words. Each phrase contains one run of words that
hashes lowest, its anchor, and lies in the block of that anchor; neighbouring phrases mostly
share it and travel together. In a block, the parse goes greedily from left to right: the
longest stretch of phrases that the block also holds elsewhere is one factor, and phrases found
nowhere else are literals. A factor of n phrases covers n + width - 1 words, so every factor is
long enough to be a duplicate span. Factors that end where the next block begins are joined when
the spans of a text are put together.

The edges of a passage that many texts quote give its anchors a different phrase per text. The
phrases of such crowded anchors each form a block of their own, so that no block outgrows a task.

Every phrase visits exactly one block, so the work grows with the corpus and not with
its square, and the result is the same however the blocks are cut. Phrases are equal when their
64-bit hashes and those of their anchors are.

Defined results: words are runs of anything but the six ASCII white-space characters, compared
unchanged. A null text has no words. Repeated rows are copies of each other. Texts shorter than
`width` words keep all. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.llm.words import hashed_words, mixed, window_hashes

#: Words in an anchor; shorter anchors let more neighbouring phrases travel together.
ANCHOR_WORDS = 8
#: Bytes of a phrase's hash. All of them travel: many unlike phrases can share one anchor.
PRINT_BYTES = 8
#: Different phrases from which an anchor is crowded, and the share of phrases that is counted to tell.
CROWD, COUNTED = 1 << 16, 1 / 64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchored(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, first word's number, hash and anchor of every phrase, a few texts at a time."""
    for words in hashed_words(texts):
        if len(words.hashes) < width:
            continue
        phrases = window_hashes(words.hashes, width)
        anchors = _sliding_min(window_hashes(words.hashes, ANCHOR_WORDS), width - ANCHOR_WORDS + 1)
        row = np.repeat(np.arange(len(words)), np.diff(words.bounds))[: len(phrases)]
        at = np.flatnonzero(np.arange(len(phrases)) + width <= words.bounds[row + 1])
        yield row[at] + words.row, at - words.bounds[row[at]], phrases[at], anchors[at]


def _crowded(docs: DataFrame, width: int) -> np.ndarray:
    """The anchors of about CROWD different phrases or more, in order; at most one for every CROWD phrases."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, phrases, anchors in _anchored(batch.column(0), width):
                some = np.flatnonzero(phrases < np.uint64(COUNTED * 2**64))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[some].view(np.int64)), pa.array(phrases[some].view(np.int64))], ["anchor", "phrase"])

    counted = docs.select("text").mapInArrow(count, "anchor long, phrase long").distinct().groupBy("anchor").count()
    return np.sort(counted.where(F.col("count") >= CROWD * COUNTED).toPandas()["anchor"].to_numpy(np.int64).view(np.uint64))


def _phrases(docs: DataFrame, width: int) -> DataFrame:
    """Stretches of phrases in one block: anchor, row_key, first (the first phrase's word number) and prints.

    A phrase of a crowded anchor has its own hash as anchor.
    """
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded(docs, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, place, phrases, anchors in _anchored(batch.column(1), width):
                anchors = np.where(np.isin(anchors, crowded.value), phrases, anchors)
                first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(anchors, prepend=0) != 0))
                ends = np.append(first, len(phrases)).astype(np.int32) * PRINT_BYTES
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors[first].view(np.int64)), batch.column(0).take(pa.array(row[first])), pa.array(place[first].astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(phrases.tobytes())])], ["anchor", "row_key", "first", "prints"])

    return docs.select("row_key", "text").mapInArrow(cut, "anchor long, row_key long, first int, prints binary")


class _Block:
    """Factors of the stretches that reach one task, anchor by anchor.

    The phrases of the latest anchor are remembered, one of each kind, until another anchor comes.
    """

    def __init__(self, width: int):
        self.width = width
        self.memory = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool))

    def factors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(3)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        size = np.diff(ends) // PRINT_BYTES
        prints = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint64)
        anchor = np.repeat(np.asarray(batch.column(0)).view(np.uint64), size)
        key = np.repeat(np.asarray(batch.column(1)), size)
        place = np.repeat(np.asarray(batch.column(2)) - np.cumsum(size) + size, size) + np.arange(size.sum())
        new = (anchor, prints, key, place.astype(np.int32), np.zeros(len(key), bool))
        anchor, prints, key, place, told = map(np.concatenate, zip(self.memory, new))
        phrase = mixed(anchor) + prints
        order = np.argsort(phrase, kind="stable")
        opens = np.diff(phrase[order], prepend=phrase[order[:1]] + np.uint64(1)) != 0
        group = np.cumsum(opens) - 1
        known = np.zeros(len(phrase), bool)
        known[order] = (np.bincount(group) > 1)[group] | (np.logical_or.reduceat(told[order], np.flatnonzero(opens))[group] if len(order) else False)
        kept = order[opens & (anchor[order] == anchor[-1])]
        self.memory = (anchor[kept], prints[kept], key[kept], place[kept], known[kept])
        at = np.flatnonzero(known & ~told)
        key, place = key[at], place[at]
        cut = (np.diff(key, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1)
        if len(cut):
            cut[0] = True
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(key))[: len(first)] - 1
        return pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(place[first]), pa.array((place[last] + self.width).astype(np.int32))], ["row_key", "start", "stop"])


def duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Spans of words that occur elsewhere too: row_key, start and stop (exclusive), possibly overlapping."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(width)
        for batch in batches:
            if batch.num_rows:
                yield block.factors(batch)

    return _phrases(docs, width).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(parse, "row_key long, start int, stop int")


def without_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Every text without the words of passages of `width` words that start anywhere else too.

    All occurrences go, the first one included. Columns: doc_id, n_words, n_removed and text (the
    words that stay, joined by one blank).
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary").alias("text"))
    spans = duplicate_spans(keyed, width).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    # A repeated row finds its spans twice; they are the same.
    both = keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans.start", "spans.stop")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, starts, stops in zip(*[batch.column(k) for k in (1, 2, 3)]):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if starts.is_valid:
                    edges = np.bincount(np.asarray(starts.values), minlength=len(words) + 1) - np.bincount(np.asarray(stops.values), minlength=len(words) + 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], schema=schema)

    return both.mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
