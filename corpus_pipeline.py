"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

Every stage takes the session, the documents that the stage before it kept and the folder of the
tables, and returns a DataFrame. `run` writes the result of each stage as Parquet into the shared
checkpoint folder and reads it back, so that a lost executor costs no more than its own stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport.llm import bpe, decontamination, near_dedup, pii, quality_classifier
from fieldreport.llm.queries import GOOD_SCORE, rank_file
from fieldreport.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_classifier.of_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), GOOD_SCORE)


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redacted(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    found = bpe.encoded(docs, rank_file())
    return found.select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [("quality", good_quality), ("near_duplicates", distinct), ("benchmark", uncontaminated), ("personal_data", private), ("tokens", encoded)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under root."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
