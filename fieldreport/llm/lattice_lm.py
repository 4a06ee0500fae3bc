"""Likelihood of texts under a subword lattice.

The pieces of an existing vocabulary are the units. Every way to cut a word into pieces is a path
through its lattice, and the word's probability is the sum over all paths, by forward recursion in
log space. Since no piece crosses a blank, a text's probability is the product of those of its words
and of its end. The vocabulary's own scores give the first piece probabilities; expected counts over
all training texts (expectation maximisation) then fit them to the corpus.

Each distinct word is scored once. The most frequent words, whose number is bounded by FREQUENT,
travel to the texts; the texts' other words travel to the table of words. A plain word model, with
0.1 added to every count, is evaluated beside it.

Defined results: upper-case A-Z count as lower case. A null or empty text consists of its end alone.
Repeated rows each get a row, and count once each. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.llm.words import EXACT, LOWERED, Powers, hashed_words, mixed
from fieldreport.session import materialize

#: Words with at least this share of all tokens; there are at most 1 / FREQUENT of them.
FREQUENT = 2e-6
#: Passes of expectation maximisation.
PASSES = 2
#: Added to the log10 of a word's count.
ADDED = 0.1
#: Bytes of words in one lattice.
LATTICE_BYTES = 200_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """Hashes of the vocabulary's pieces in ascending order, their natural log probabilities, and that of a text's end."""

    hashes: np.ndarray
    logs: np.ndarray
    longest: int
    end: float
    #: Whether any piece's hash begins with these 20 bits; most parts of words are no pieces.
    begun: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of pieces, -1 for what is none."""
        out = np.full(hashes.shape, -1)
        likely = self.begun[(hashes >> np.uint64(44)).view(np.int64)]
        some = hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, some), len(self.hashes) - 1)
        out[likely] = np.where(self.hashes[at] == some, at, -1)
        return out


def read_pieces(path: str) -> Pieces:
    """The pieces of a vocabulary file; a better score (a lower rank) makes a piece likelier, by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found: dict[bytes, float] = {bytes([b]): 1e-7 for b in range(256)}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            piece = model.id_to_piece(k).replace("▁", " ").encode()
            found[piece] = max(found.get(piece, 0), 1 / (10 - model.get_score(k)))
    up, _ = Powers.upto(max(map(len, found)))
    hashes = np.array([mixed((EXACT[np.frombuffer(x, np.uint8)] * up[: len(x)]).sum(keepdims=True))[0] for x in found], np.uint64)
    order = np.argsort(hashes)
    values = np.array(list(found.values()))[order]
    begun = np.zeros(1 << 20, bool)
    begun[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return Pieces(hashes[order], np.log(values / values.sum()), max(map(len, found)), np.log(1e-3), begun)


def _lattices(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of one length, and their bytes behind a blank as a matrix."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data, sizes = np.frombuffer(words.buffers()[2], np.uint8), np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        for some in np.array_split(same, len(same) * int(sizes[same[0]] + 1) // LATTICE_BYTES + 1):
            letters = data[offsets[some][:, None] + np.arange(sizes[same[0]])]
            yield some, np.concatenate([np.full((len(some), 1), 32, np.uint8), letters], axis=1)


class Lattice:
    """All cuts of words of one length into pieces.

    pieces: for each end a matrix of words and piece lengths, with -1 where there is no piece.
    """

    def __init__(self, letters: np.ndarray, model: Pieces):
        count, length = letters.shape
        up, down = Powers.upto(length + 1)
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum(EXACT[letters] * up[:length], axis=1, out=sums[:, 1:])
        self.model = model
        self.pieces = []
        for end in range(1, length + 1):
            starts = np.arange(end - 1, max(-1, end - 1 - model.longest), -1)
            self.pieces.append(model.find(mixed((sums[:, [end]] - sums[:, starts]) * down[starts])))
        self.logs = np.append(model.logs, -np.inf)
        self.forward = np.full((count, length + 1), -np.inf)
        self.forward[:, 0] = 0
        for end, pieces in enumerate(self.pieces, 1):
            self.forward[:, end] = _log_sum(self.forward[:, end - pieces.shape[1] : end][:, ::-1] + self.logs[pieces])

    def total(self) -> np.ndarray:
        """The natural log probability of each word."""
        return self.forward[:, -1]

    def expected(self, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each taken so many times."""
        out = np.zeros(len(self.logs))
        backward = np.full(self.forward.shape, -np.inf)
        backward[:, -1] = 0
        for end in range(len(self.pieces), 0, -1):
            pieces = self.pieces[end - 1]
            onward = backward[:, [end]] + self.logs[pieces]
            first = end - pieces.shape[1]
            share = np.exp(self.forward[:, first:end][:, ::-1] + onward - self.total()[:, None])
            out += np.bincount(pieces.ravel() % len(out), (share * times[:, None]).ravel(), len(out))
            backward[:, first:end] = np.logaddexp(backward[:, first:end], onward[:, ::-1])
        return out[:-1]


def _log_sum(values: np.ndarray) -> np.ndarray:
    highest = values.max(axis=1)
    return highest + np.log(np.exp(values - highest[:, None]).sum(axis=1))


def word_counts(docs: DataFrame) -> DataFrame:
    """docs: text and learned (whether it counts). Every word in lower case, with its count in learned texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = np.asarray(batch.column(1).cast(pa.int8()))
            for words in hashed_words(batch.column(0), LOWERED):
                _, first, group = np.unique(words.hashes, return_index=True, return_inverse=True)
                weights = np.repeat(learned[words.row : words.row + len(words)], np.diff(words.bounds))
                times = np.bincount(group, weights, len(first)).astype(np.int64)
                data, starts, ends = _LOWER[words.data].tobytes(), words.starts[first].tolist(), words.ends[first].tolist()
                yield pa.RecordBatch.from_arrays([pa.array([data[a:b] for a, b in zip(starts, ends)], pa.binary()), pa.array(words.hashes[first].view(np.int64)), pa.array(times)], ["word", "hash", "n"])

    return docs.select("text", "learned").mapInArrow(count, "word binary, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n"))


def _improved(counts: DataFrame, model: Pieces, texts: int) -> Pieces:
    """Piece probabilities from the expected counts under the model's own."""
    shared = counts.sparkSession.sparkContext.broadcast(model)  # of the vocabulary's size

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.hashes))
        for batch in batches:
            times = np.asarray(batch.column(1), np.float64)
            for some, letters in _lattices(batch.column(0)) if batch.num_rows else ():
                total += Lattice(letters, shared.value).expected(times[some])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["piece", "times"])

    found = counts.where("n > 0").select("word", "n").mapInArrow(expect, "piece int, times double").groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
    times = np.full(len(model.hashes), 0.01)
    times[found["piece"]] += found["times"]
    whole = times.sum() + texts + 0.01
    return model._replace(logs=np.log(times / whole), end=float(np.log((texts + 0.01) / whole)))


def _word_scores(counts: DataFrame, model: Pieces) -> DataFrame:
    """hash, n, and score: the log10 probability of each word."""
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for some, letters in _lattices(batch.column(0)) if batch.num_rows else ():
                out[some] = Lattice(letters, shared.value).total() / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(out)], ["hash", "n", "score"])

    return counts.select("word", "hash", "n").mapInArrow(score, "hash long, n long, score double")


def _spread(docs: DataFrame, frequent) -> DataFrame:
    """Rows that add up to the scores of each text.

    One row per text sums over its frequent words. Each other word has a row with the times it
    occurs, to meet the table of words; the summed rows carry a hash of their own and meet nothing.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, counted, scores = frequent.value
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for words in hashed_words(batch.column(1), LOWERED):
                key = keys[words.row : words.row + len(words)]
                row = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                common = hashes[at] == words.hashes
                summed = [np.bincount(row[common], values[at[common]], len(words)) for values in (n > 0, counted, scores)]
                rare, rare_row = words.hashes[~common], row[~common]
                _, first, times = np.unique(mixed(rare + rare_row.astype(np.uint64) * EXACT[0]), return_index=True, return_counts=True)
                none = np.zeros(len(first))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([key, key[rare_row[first]]])), pa.array(np.concatenate([mixed(key.view(np.uint64)), rare[first]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(len(words), np.int64), times])), pa.array(np.concatenate([np.diff(words.bounds), none]).astype(np.int64)),
                    *[pa.array(np.concatenate([x, none]).astype(kind)) for x, kind in zip(summed, (np.int64, float, float))]],
                    ["key", "hash", "times", "n_tokens", "n_known", "base", "score"])

    return docs.select("key", "text").mapInArrow(spread, "key long, hash long, times long, n_tokens long, n_known long, base double, score double")


def scored(docs: DataFrame, piece_file: str) -> DataFrame:
    """The log10 probability of every text.

    A tenth of the documents, by their doc_id, is held out and not learned from. Columns: doc_id,
    held_out, n_tokens (words and the end), n_known (tokens that the training texts hold), train_tokens,
    base_score (word model) and score (lattice model).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out")).withColumn("learned", ~F.col("held_out"))
    counts = materialize(word_counts(docs))
    texts = docs.where("learned").count()
    words, kinds = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, scale = words + texts, float(np.log10(words + texts + ADDED * (kinds + (texts > 0) + 1)))
    model = read_pieces(piece_file)
    for _ in range(PASSES):
        model = _improved(counts, model, texts)
    table = materialize(_word_scores(counts, model).withColumn("base", F.log10(F.col("n") + ADDED)))
    common = table.where(F.col("n") >= max(1.0, FREQUENT * total)).toPandas()
    order = np.argsort(common["hash"].to_numpy(np.int64).view(np.uint64))
    columns = [np.append(common[c].to_numpy()[order], 0) for c in ("n", "base", "score")]
    hashes = np.append(common["hash"].to_numpy(np.int64).view(np.uint64)[order], np.uint64(2**64 - 1))
    frequent = docs.sparkSession.sparkContext.broadcast((hashes, *columns))  # bounded by FREQUENT
    # A row's place in its file names it, so that repeated rows stay apart.
    docs = docs.withColumn("key", F.monotonically_increasing_id())
    rare = table.select("hash", F.col("n").alias("w_n"), F.col("base").alias("w_base"), F.col("score").alias("w_score"))
    parts = _spread(docs, frequent).join(rare, "hash", "left")
    times = F.col("times")
    sums = parts.groupBy("key").agg(
        (F.sum("n_tokens") + 1).alias("n_tokens"), (F.sum(F.col("n_known") + F.when(F.col("w_n") > 0, times).otherwise(0)) + int(texts > 0)).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(times * F.col("w_base"), F.lit(0.0))).alias("base"), F.sum(F.col("score") + F.coalesce(times * F.col("w_score"), F.lit(0.0))).alias("score"))
    found = docs.select("key", "doc_id", "held_out").join(sums, "key")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        (F.col("base") + float(np.log10(texts + ADDED)) - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + model.end / float(np.log(10))).alias("score"))
