"""Text quality as a sparse rule ensemble over document statistics.

Small trees are grown on labelled documents, and every path from a root becomes a rule: a
conjunction of limits on statistics. A logistic regression with a lasso penalty weighs the rules and
drops most of them. What is left is compiled into one column expression.

Defined results: a null or empty text has all statistics at 0 and gets a score like any other. Without
labels of both kinds every score is the share of good labels, or 1 without any. Repeated rows each give
a row. Labels that contradict each other for one document are not read. Labels, language, source and
doc_id are no statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fieldreport.llm.trees import Split, conjunction, paths
from fieldreport.llm.words import EXACT, Words, hashed_words, mixed
from fieldreport.session import materialize

TREES, DEPTH, PENALTY = 20, 3, 0.002
#: Labelled documents in one partition while a model is fitted.
PART = 20_000

#: Bytes counted as a share of all in words.
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b".,;:!?", "symbols": b"#*$%&|<>=_{}[]\\/~^", "shouts": b"!"}
STATISTICS = ["n_words", "mean_length", "distinct_share", "repeat_share", "words_per_line", *[f"{name}_share" for name in _CLASSES]]


_MEMBERS = {name: np.isin(np.arange(256), np.frombuffer(members, np.uint8)) for name, members in _CLASSES.items()}

_FEATURES = [f"_statistics[{k}]" for k in range(len(STATISTICS))]


class Rules(NamedTuple):
    """Weighted conjunctions over STATISTICS."""

    base: float
    rules: list[tuple[tuple[Split, ...], float]]

    def score(self) -> Column:
        """The probability of a label of 1, from the column _statistics."""
        weights = [f"CASE WHEN {conjunction(splits, _FEATURES)} THEN {weight!r}D ELSE 0D END" for splits, weight in self.rules]
        return F.expr(f"1 / (1 + exp(-({' + '.join([repr(self.base) + 'D', *weights])})))")


def _statistics(words: Words) -> np.ndarray:
    """STATISTICS of each text, one row per text."""
    def within(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[words.edges])

    n = np.diff(words.bounds)
    row = np.repeat(np.arange(len(words)), n)
    kinds = np.unique(mixed(words.hashes + row.astype(np.uint64) * EXACT[0]), return_index=True)[1]
    repeats = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    letters = np.bincount(row, words.ends - words.starts, len(words))
    some = np.maximum(n, 1)
    return np.column_stack([
        n, letters / some, np.bincount(row[kinds], minlength=len(words)) / np.sqrt(some), np.bincount(row[1:][repeats], minlength=len(words)) / some,
        some / (1 + within(words.data == 10)), *[within(_MEMBERS[name][words.data]) / np.maximum(letters, 1) for name in _CLASSES]])


def with_statistics(docs: DataFrame) -> DataFrame:
    """docs: a column named text and others. Adds _statistics, the STATISTICS of the text as an array."""
    at = docs.columns.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(STATISTICS))), *map(_statistics, hashed_words(batch.column(at)))])
            column = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "_statistics"])

    return docs.mapInArrow(measure, StructType([*docs.schema.fields, StructField("_statistics", ArrayType(DoubleType()))]))


def fitted(labelled: DataFrame) -> Rules:
    """Rules for a label of 1. labelled: _statistics and label (0 or 1)."""
    share = labelled.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return Rules(30.0 if share is None else 60.0 * share - 30.0, [])
    data = materialize(labelled.select(F.col("label").cast("double").alias("label"), "_statistics", array_to_vector("_statistics").alias("features")))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(data)
    rules = list(dict.fromkeys(path.splits[:depth] for tree in paths(forest.toDebugString) for path in tree for depth in range(1, len(path.splits) + 1)))
    fires = data.select("label", F.expr(f"array({', '.join(f'double({conjunction(rule, _FEATURES)})' for rule in rules)})").alias("fires"))
    # Documents that fire the same rules are one row with their number as weight.
    fires = fires.groupBy("label", "fires").agg(F.count("*").alias("n")).sortWithinPartitions("label", "fires").select("label", "n", array_to_vector("fires").alias("features"))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=40, weightCol="n").fit(materialize(fires))
    return Rules(lasso.intercept, [(rule, weight) for rule, weight in zip(rules, lasso.coefficients.toArray().tolist()) if weight])


def held_out() -> Column:
    """A fifth of the documents, by their doc_id, whose labels are not read."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _measured(docs: DataFrame) -> DataFrame:
    return materialize(with_statistics(docs.select("doc_id", "text")).select("doc_id", "_statistics"))


def _learned(table: DataFrame, labels: DataFrame, label: str) -> Rules:
    """Rules for a label from the statistics of documents that are not held out."""
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).alias("label")).where("label IN (0, 1)")
    known = known.groupBy("labelled").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    known = table.where(~held_out()).join(known, F.col("doc_id") == F.col("labelled"))
    known = materialize(known.select("doc_id", "label", "_statistics"))
    # The forest draws rows by their place: a fixed order gives the same rules in every run.
    parts = 1 + known.count() // PART
    return fitted(known.repartition(parts, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "_statistics").select("label", "_statistics"))


def scored(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """doc_id, held_out and score, the probability that each document is good.

    labels: doc_id and the label column, 0 or 1.
    """
    table = _measured(docs)
    return table.select("doc_id", held_out().alias("held_out"), _learned(table, labels, label).score().alias("score"))


def of_quality(docs: DataFrame, labels: DataFrame, least: float, label: str = "quality") -> DataFrame:
    """The documents that score at least so much, with all their columns."""
    rules = _learned(_measured(docs), labels, label)
    # The table's own names cannot clash with that of the statistics.
    plain = docs.toDF(*["text" if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)])
    return with_statistics(plain).where(rules.score() >= least).drop("_statistics").toDF(*docs.columns)
