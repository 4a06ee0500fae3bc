"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport.llm import (bpe, clustering, decontamination, fill_middle, html_text, language_id, lattice_lm, near_dedup, pii, quality_classifier, quality_rules,
                             substring_dedup, url_filter)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

#: Documents that score less are of poor quality.
GOOD_SCORE = 0.3
#: Hosts and sections that are allowed or blocked whatever links to them.
URL_RULES = [url_filter.Rule("com/", "allow"), url_filter.Rule("example.com/en/", "block"), url_filter.Rule("www.example.com/en/", "allow"),
             url_filter.Rule("net/es/", "block"), url_filter.Rule("net/fr/", "block")]


def rank_file() -> str:
    """The vocabulary that texts are encoded with, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with these items."""
    return decontamination.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a digest of the rest."""
    kept = substring_dedup.without_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page is allowed or blocked by its url."""
    return url_filter.judged(_table(spark, root, "pages"), URL_RULES)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of repetition and symbols, and whether every document reads like its language."""
    return quality_rules.checked(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, as the labels mark it."""
    found = quality_classifier.scored(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    found = pii.personal_data(_table(spark, root, "documents"))
    counts = [F.expr(f"size(filter(checked, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in pii.CHECKED]
    return found.select("doc_id", *counts, F.sha2(pii.listed("checked"), 256).alias("base_sha256"), pii.listed("spans").alias("spans"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under models of the corpus."""
    return lattice_lm.scored(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens and digests of its token ids and of the text they decode to."""
    found = bpe.encoded(_table(spark, root, "documents"), rank_file())
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language_id.predicted(_table(spark, root, "documents"))


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    found = fill_middle.transformed(_table(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding vector and how close the clusters are."""
    return clustering.clustered(_table(spark, root, "embeddings"))
