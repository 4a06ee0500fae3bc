"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Each text is a bag of five-word shingles. A shingle weighs its count times the mean inverse
document frequency of its words, damped so that the words of a large group of copies still
count. Improved consistent weighted sampling draws, per bin of shingles, the same sample from two
bags with the probability of their weighted Jaccard similarity. Bands of samples bring similar
texts into one bucket. Pairs whose exact weighted Jaccard similarity reaches the threshold are
links, and linked texts form a class.

In a small bucket all texts of different classes are compared with each other. In a large one each is
compared with one text, its centre. Where several classes remain there, the texts go on once to finer
buckets with longer bands and new centres. This joins most texts with few comparisons, but can part two
that are similar. So the texts of large buckets that still hold several classes are joined exactly at
the end: two similar texts share one of their rarest shingles, and all pairs of different classes that
do are compared.

Defined results: equal texts share a class, whatever their length. A text without words, and a
null text, is a class of its own row. Upper and lower case and the punctuation that closes a word
make no difference. Repeated rows and null ids are kept. Columns other than doc_id and text are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreport.llm.graph import components
from fieldreport.llm.removal import one_of_each, without
from fieldreport.llm.scratch import Scratch
from fieldreport.llm.words import LOOSE, Words, hashed_words, mixed, window_hashes
from fieldreport.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
#: Samples in a band of the finer buckets.
FINER = 3 * ROWS
#: Words in fewer documents than this share all count as rarest; at most
#: 1 / SHARE times the mean number of distinct words per document are more frequent.
SHARE = 0.01
#: Buckets of so many texts are small: there each text is compared with every other.
SMALL = 8
#: Texts that one centre is compared with under one key.
BLOCK = 1000

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_FALLBACK = np.argsort(np.random.Generator(np.random.PCG64(5)).random((BANDS * ROWS, BANDS * ROWS)), axis=1)


def word_frequencies(docs: DataFrame) -> DataFrame:
    """In how many texts each word occurs: columns word (a hash) and n_docs; word null counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in hashed_words(batch.column(0), LOOSE):
                row = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(words.bounds))
                _, first = np.unique(mixed(words.hashes + row * _ODD[0]), return_index=True)
                found.append(words.hashes[first])
            word, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word.view(np.int64), 0), mask=np.arange(len(word) + 1) == len(word)),
                                              pa.array(np.append(n, batch.num_rows))], ["word", "n_docs"])

    return docs.select("text").mapInArrow(count, "word long, n_docs long").groupBy("word").agg(F.sum("n_docs").alias("n_docs"))


class Idf:
    """Damped inverse document frequency of words, from 1 to 2."""

    def __init__(self, docs: DataFrame):
        counts = materialize(word_frequencies(docs))
        total = counts.where("word IS NULL").agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
        common = counts.where(F.col("word").isNotNull() & (F.col("n_docs") > SHARE * total)).toPandas()
        order = np.argsort(common["word"].to_numpy(np.int64).view(np.uint64))
        self.words = np.append(common["word"].to_numpy(np.int64).view(np.uint64)[order], np.uint64(2**64 - 1))
        share = common["n_docs"].to_numpy(float)[order] / max(total, 1)
        self.values = np.append(1 + np.log(1 / share) / np.log(1 / SHARE), 2.0).astype(np.float32)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, words)
        return np.where(self.words[at] == words, self.values[at], np.float32(2))


def weighted_shingles(words: Words, idf: Idf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and weight of every distinct shingle, ordered by text.

    A text of fewer than five words is one shingle.
    """
    counts = np.diff(words.bounds)
    values = np.concatenate([[0.0], np.cumsum(idf(words.hashes), dtype=np.float64)])
    hashes = window_hashes(words.hashes, SHINGLE_WORDS)
    row = np.repeat(np.arange(len(words)), counts)[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + SHINGLE_WORDS <= words.bounds[row + 1])
    weights = (values[at + SHINGLE_WORDS] - values[at]) / SHINGLE_WORDS
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.array([np.bitwise_xor.reduce(mixed(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)))
                      for a, b in zip(words.bounds[short], words.bounds[short + 1])], np.uint64)
    row, hashes, weights = np.append(row[at], short), np.append(hashes[at], whole), np.append(weights, np.ones(len(short)))
    _, first, n = np.unique(mixed(hashes + row.astype(np.uint64) * _ODD[0]), return_index=True, return_counts=True)
    order = np.argsort(row[first], kind="stable")
    first, n = first[order], n[order]
    return row[first], hashes[first], weights[first] * n


def _uniform(shingles: np.ndarray, which: int) -> np.ndarray:
    return ((mixed(shingles * _ODD[which] + _ODD[-1 - which]) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def samples(row: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """BANDS * ROWS consistent weighted samples of each text; 0 where a text has no shingle.

    A shingle takes part in the bin that its hash picks. An empty bin repeats the first filled
    one in an order of its own, the same for all texts.
    """
    bins = BANDS * ROWS
    r = -np.log(_uniform(shingles, 0) * _uniform(shingles, 1))
    c = -np.log(_uniform(shingles, 2) * _uniform(shingles, 3))
    step = np.floor(np.log(weights.astype(np.float32)) / r + _uniform(shingles, 4))
    rank = np.log(c) - r * (step - _uniform(shingles, 4)) - r
    place = row * bins + (shingles % np.uint64(bins)).astype(np.int64)
    order = np.lexsort((shingles, rank, place))
    first = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
    out = np.zeros(texts * bins, np.uint64)
    out[place[first]] = mixed(shingles[first] + step[first].astype(np.int64).view(np.uint64) * _ODD[1]) | np.uint64(1)
    out = out.reshape(texts, bins)
    sparse = np.flatnonzero((out == 0).any(axis=1) & (out != 0).any(axis=1))
    for some in np.array_split(sparse, len(sparse) // 500 + 1):
        filled = out[some] != 0
        source = np.take_along_axis(np.broadcast_to(_FALLBACK, (len(some), bins, bins)), filled[:, _FALLBACK].argmax(axis=2)[:, :, None], axis=2)[:, :, 0]
        out[some] = np.take_along_axis(out[some], np.where(filled, np.arange(bins), source), axis=1)
    return out


def band_hashes(found: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash per text and band of so many samples; longer bands split the buckets of shorter ones."""
    total = np.zeros((len(found), BANDS), np.uint64)
    for k in range(rows):
        total = mixed(total * _ODD[0] + found[:, (np.arange(BANDS) * ROWS + k) % (BANDS * ROWS)])
    return mixed(total + np.arange(BANDS, dtype=np.uint64) * _ODD[2])


def _buckets(texts: DataFrame, idf, rows: int) -> DataFrame:
    """The texts of every bucket of two or more: band, size and node. Texts without words have none."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), LOOSE):
                bands = band_hashes(samples(*weighted_shingles(words, idf.value), len(words)), rows)
                some = np.flatnonzero(np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(words)).take(pa.array(some)),
                     pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS, pa.array(bands[some].ravel().view(np.int64)))], ["node", "bands"])

    signed = texts.select("node", "text").mapInArrow(sign, "node long, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands"))
    signed = signed.select("node", F.explode("bands").alias("band"))
    return signed.join(signed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")


def _bags(texts: pa.Array, idf: Idf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles and weights of every text."""
    for words in hashed_words(texts, LOOSE):
        row, shingles, weights = weighted_shingles(words, idf)
        ends = np.searchsorted(row, np.arange(len(words) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            yield shingles[a:b], weights[a:b]


def _jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at], b[1][bt]).sum()
    return shared / max(a[1].sum() + b[1].sum() - shared, 1e-9)


def _compared(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """The pairs (node, centre and other columns) with their weighted Jaccard similarity.

    The texts of a popular centre's pairs are dealt out over blocks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre = batch["centre"].to_numpy()
            opens = np.diff(centre, prepend=centre[:1] + 1) != 0
            centres, own, found = _bags(batch["centre_text"].filter(pa.array(opens)), idf.value), None, []
            for is_new, bag in zip(opens.tolist(), _bags(batch["text"], idf.value)):
                own = next(centres) if is_new else own
                found.append(_jaccard(bag, own))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["centre"], pa.array(found, pa.float64())], ["node", "centre", "similarity"])

    load = pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = pairs.select("node", "centre").join(load, "centre").select("node", "centre", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    asked = dealt.select("centre", "block").distinct().join(texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre")
    both = dealt.join(texts, "node").join(asked, ["centre", "block"]).select("node", "centre", "text", "centre_text")
    return pairs.join(both.mapInArrow(compare, "node long, centre long, similarity double"), ["node", "centre"])


def _open(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of every bucket that holds several classes, with their class (root) and the bucket's centre."""
    members = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = members.groupBy("band").agg(F.max(F.struct("rank", "node", "root")).alias("centre"), F.min("root").alias("low"), F.max("root").alias("high"))
    return members.join(several.where("low < high").drop("low", "high"), "band")


def _pairs(members: DataFrame) -> DataFrame:
    """Texts of one bucket and different classes: node, centre and their classes root and centre_root.

    Every text meets its bucket's centre and, in a small bucket, every other text.
    """
    columns = ["node", "centre", "root", "centre_root"]
    central = members.where(F.col("root") != F.col("centre.root")).select("node", F.col("centre.node").alias("centre"), "root", F.col("centre.root").alias("centre_root"))
    few = members.where(F.col("size") <= SMALL)
    others = few.select("band", F.col("node").alias("centre"), F.col("root").alias("centre_root"))
    small = few.drop("centre").join(others, "band").where("node < centre AND root <> centre_root")
    return central.select(columns).union(small.select(columns)).dropDuplicates(["node", "centre"])


def _rare_shingles(texts: DataFrame, idf, threshold: float) -> DataFrame:
    """The rarest shingles of every text, so many that two similar texts have one in common.

    Columns: node, shingle, left (the weight of it and all more frequent ones) and total (that of the text). The shared weight of two similar texts is at least threshold times the weight (total) of either. So the rarest shingle
    that they share comes, in both, before the point from which less than that weight is left.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), LOOSE):
                row, shingles, weights = weighted_shingles(words, idf.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, len(words)).take(pa.array(row)), pa.array(shingles.view(np.int64)), pa.array(weights, pa.float64())],
                                                 ["node", "shingle", "weight"])

    spelled = texts.select("node", "text").mapInArrow(spell, "node long, shingle long, weight double")
    counted = spelled.join(spelled.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
    rest = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"left": F.sum("weight").over(rest), "total": F.sum("weight").over(Window.partitionBy("node"))})
    # Shingles of one text only lead to no other. The tolerance covers rounding.
    return ranked.where((F.col("left") >= (threshold - 1e-6) * F.col("total")) & (F.col("texts") > 1)).select("node", "shingle", "left", "total")


def _exact_pairs(rare: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts of different classes that can be similar, with the columns of _pairs."""
    members = rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed_up = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    members = members.join(mixed_up, "shingle")
    others = members.select("shingle", F.col("node").alias("centre"), F.col("root").alias("centre_root"), F.col("left").alias("centre_left"), F.col("total").alias("centre_total"))
    pairs = members.join(others, "shingle").where("node < centre AND root <> centre_root")
    # From their rarest common shingle on, both have at least the weight that similar texts of their weights share.
    enough = F.least("left", "centre_left") >= (threshold / (1 + threshold) - 1e-6) * (F.col("total") + F.col("centre_total"))
    return pairs.where(enough).select("node", "centre", "root", "centre_root").distinct()


def _merged(roots: DataFrame, found: DataFrame, threshold: float, kept) -> DataFrame:
    """The classes after the links among the compared pairs. Whole classes are joined by their roots."""
    above = components(found.where(F.col("similarity") >= threshold).select(F.col("root").alias("a"), F.col("centre_root").alias("b")), kept)
    lower = above.select(F.col("node").alias("root"), F.col("root").alias("above"))
    return kept(roots.join(lower, "root", "left").select("node", F.coalesce("above", "root").alias("root")).union(above))


def similar_texts(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of each text that is similar to another: node and root.

    Texts are named by node, xxhash64 of the text.
    """
    texts = docs.select(F.xxhash64("text").alias("node"), "text")
    idf = docs.sparkSession.sparkContext.broadcast(Idf(docs))  # bounded by SHARE
    with Scratch(docs.sparkSession) as scratch:
        buckets = scratch.kept(_buckets(texts, idf, ROWS))
        texts = scratch.kept(texts.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
        # The most connected text of a bucket is its first centre. Each text first meets only the most connected of its centres.
        buckets = scratch.kept(buckets.join(buckets.groupBy("node").agg(F.sum("size").alias("rank")), "node"))
        large = buckets.where(F.col("size") > SMALL)
        centres = buckets.groupBy("band").agg(F.max(F.struct("rank", "node")).alias("centre"))
        first = buckets.join(centres, "band").groupBy("node").agg(F.max("centre")["node"].alias("centre")).where("node <> centre")
        seen = scratch.kept(_compared(scratch.kept(first), texts, idf))
        roots = components(seen.where(F.col("similarity") >= threshold).select(F.col("node").alias("a"), F.col("centre").alias("b")), scratch.kept)

        def met(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
            """The classes and the compared pairs after the texts of these buckets have met."""
            pairs = scratch.kept(_pairs(scratch.kept(_open(buckets, roots))).join(seen, ["node", "centre"], "left_anti"))
            found = scratch.kept(_compared(pairs, texts, idf))
            return _merged(roots, found, threshold, scratch.kept), seen.union(found.select(seen.columns))

        roots, seen = met(buckets)
        left = scratch.kept(_open(large, roots).select("node").distinct())
        if not left.isEmpty():
            finer = _buckets(texts.join(left, "node", "left_semi"), idf, FINER)
            roots, seen = met(scratch.kept(finer.withColumn("rank", F.xxhash64("node", F.lit(FINER)))))
            left = scratch.kept(_open(large, roots).select("node").distinct())
            rare = scratch.kept(_rare_shingles(texts.join(left, "node", "left_semi"), idf, threshold))
            pairs = scratch.kept(_exact_pairs(rare, roots, threshold).join(seen, ["node", "centre"], "left_anti"))
            roots = _merged(roots, _compared(pairs, texts, idf), threshold, scratch.kept)
        return materialize(roots)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document.

    Columns: doc_id, class_id (the smallest doc_id of the class) and class_size (its documents).
    """
    rows = _named(docs, docs["doc_id"]).join(similar_texts(docs, threshold), "node", "left").select("document", F.coalesce("root", "node").alias("root"))
    classes = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("document").alias("class_id"), F.count("*").alias("class_size"))
    rows = rows.join(classes, "root", "left")
    return rows.select(F.col("document").alias("doc_id"), F.when(F.col("root").isNull(), F.col("document")).otherwise(F.col("class_id")).alias("class_id"),
                       F.coalesce("class_size", F.lit(1)).alias("class_size"))


def _named(docs: DataFrame, document: Column) -> DataFrame:
    """document and node, the name of its text; null for texts without words."""
    return docs.select(document.alias("document"), F.when(_has_words(docs), F.xxhash64(docs["text"])).alias("node"))


def _has_words(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns: that with the smallest doc_id.

    Texts without words all stay. The choice is made on ids and hashes alone; the documents that stay are not
    shuffled, but for a few.
    """
    similar = similar_texts(docs, threshold)
    key = F.xxhash64(docs["doc_id"], F.xxhash64(docs["text"]))
    rows = docs.where(_has_words(docs)).select("doc_id", F.xxhash64("text").alias("node"), key.alias("key"))
    rows = rows.join(similar, "node", "left").select("key", F.coalesce("root", "node").alias("root"), F.struct(F.col("doc_id").isNull(), "doc_id", "key").alias("rank"))
    classes = rows.groupBy("root").agg(F.min("rank")["key"].alias("first"), F.count("*").alias("size")).where("size > 1")
    # A row that occurs several times is dropped too, and comes back once.
    found = rows.join(classes, "root").groupBy("key").agg(F.count("*").alias("rows"), F.max(F.col("key") == F.col("first")).alias("stays"))
    found = materialize(found.where("rows > 1 OR NOT stays"))
    return without(docs, key, found.select("key")).union(one_of_each(docs, key, found.where("stays").select("key")))
