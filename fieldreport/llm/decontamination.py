"""Benchmark passages in training documents, found by spaced seeds despite replaced words.

A seed hashes five words of a short window and ignores the others, by fixed masks. The masks are
chosen so that any OVERLAP words in a row of which at most SUBSTITUTED differ share a seed, and so
does a shorter item with the same share of replaced words.
Seeds of documents and of benchmark items are joined; around each hit the words of both sides are
compared place by place, and the pair counts when OVERLAP words in a row agree but for SUBSTITUTED.

The documents emit only seeds whose bit is set in a bitmap of the benchmark's seeds. The
bitmap has a fixed size; a very large benchmark fills it and merely lets more rows reach the join.

Defined results: upper and lower case and the punctuation that closes a word make no difference.
Items shorter than OVERLAP words must occur whole, with the same share of replaced words; items
of fewer than SHORTEST words, and null texts, match nothing. Equal items are reported under the
smallest item_id. Repeated documents each count. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.llm.removal import without
from fieldreport.llm.words import LOOSE, hashed_words, mixed
from fieldreport.session import materialize

OVERLAP, SUBSTITUTED, SHORTEST = 13, 3, 10
#: Places of a window that a seed hashes.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 3, 4, 5), (0, 1, 2, 3, 7))
SPAN = 10
#: Words kept around a seed: any overlap that holds the seed lies within.
REACH = OVERLAP - 1
BITMAP_BITS = 26

_MASK_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, (len(MASKS), SPAN), np.uint64) * np.uint64(2) + np.uint64(1)


def _seeds(texts: pa.Array, bitmap: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, seed and surrounding words of every seed, or of those in the bitmap."""
    for words in hashed_words(texts, LOOSE):
        count = len(words.hashes)
        row = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        padded = np.concatenate([np.zeros(REACH, np.uint64), words.hashes, np.zeros(SPAN + REACH, np.uint64)])
        for mask, codes in zip(MASKS, _MASK_CODES):
            seeds = np.zeros(count, np.uint64)
            for k in mask:
                seeds += padded[REACH + k : REACH + k + count] * codes[k]
            seeds = mixed(seeds)
            good = np.arange(count) + mask[-1] < words.bounds[row + 1]
            if bitmap is not None:
                bit = seeds >> np.uint64(64 - BITMAP_BITS)
                good &= (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at = np.flatnonzero(good)
            around = at[:, None] + np.arange(-REACH, SPAN + REACH)
            own = (around >= words.bounds[row[at]][:, None]) & (around < words.bounds[row[at] + 1][:, None])
            yield words.row + row[at], seeds[at], np.where(own, (padded[around + REACH] | np.uint64(1)).astype(np.uint32), np.uint32(0))


def _seed_rows(texts: DataFrame, bitmap=None) -> DataFrame:
    """texts: key and text. Returns key, seed and around, packed 32-bit hashes with 0 beyond the text's ends."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, seeds, around in _seeds(batch.column(1), bitmap and np.frombuffer(bitmap.value, np.uint8)):
                width = around.shape[1] * 4
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.arange(len(row) + 1, dtype=np.int32) * width), pa.py_buffer(around.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(seeds.view(np.int64)), packed], ["key", "seed", "around"])

    return texts.mapInArrow(find, "key long, seed long, around binary")


def _bitmap(seeds: DataFrame) -> bytes:
    """One bit per leading bits of a seed. At most 2 ** BITMAP_BITS / 64 rows reach the driver."""
    bit = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    found = seeds.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(2 ** (BITMAP_BITS - 6), np.int64)
    out[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.tobytes()


def _agreement(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of surroundings: the most words that agree within one overlap, and the number needed."""
    present = theirs != 0
    sums = np.cumsum(np.pad((ours == theirs) & present, ((0, 0), (1, 0))), axis=1)
    inside = np.cumsum(np.pad(present, ((0, 0), (1, 0))), axis=1)
    # An item of fewer than OVERLAP words lies whole in the surroundings of each of its seeds.
    length = np.minimum(OVERLAP, inside[:, -1])
    agreed = np.where(inside[:, OVERLAP:] - inside[:, :-OVERLAP] >= length[:, None], sums[:, OVERLAP:] - sums[:, :-OVERLAP], 0).max(axis=1)
    return agreed, np.where(length < SHORTEST, OVERLAP + 1, length - SUBSTITUTED * length // OVERLAP)


def overlaps(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a text and a benchmark item that share a passage.

    texts: key and text; items: item_id and text. Returns key, item_id and n_agreeing, the most
    words that agree within one overlap.
    """
    items = items.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("key")).select("key", "text")
    wanted = materialize(_seed_rows(items))
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(wanted))  # of fixed size
    wanted = wanted.select("seed", F.col("key").alias("item_id"), F.col("around").alias("item_around"))
    hits = _seed_rows(texts, bitmap).join(wanted, "seed").select("key", "item_id", "around", "item_around")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ours, theirs = [np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for k in (2, 3)]
                agreed, needed = _agreement(ours, theirs)
                good = pa.array(agreed >= needed)
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(good), batch.column(1).filter(good), pa.array(agreed.astype(np.int32)).filter(good)], ["key", "item_id", "n_agreeing"])

    found = hits.mapInArrow(verify, "key long, item_id long, n_agreeing int")
    return found.groupBy("key", "item_id").agg(F.max("n_agreeing").alias("n_agreeing"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a passage of a benchmark item: doc_id, item_id and n_agreeing."""
    found = overlaps(docs.select(F.col("doc_id").alias("key"), "text"), benchmark.select("item_id", "text"))
    return found.withColumnRenamed("key", "doc_id")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with any benchmark item, with all their columns."""
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    found = materialize(overlaps(texts, benchmark.select("item_id", "text")).select("key").distinct())
    return without(docs, F.xxhash64(docs["text"]), found)
