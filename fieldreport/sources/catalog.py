"""Listing of roster candidates in the object bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_objects(bucket_objects: DataFrame) -> DataFrame:
    """Objects whose name ends in `.json` exactly (case-sensitive), with their sizes."""
    return bucket_objects.where(F.col("path").endswith(".json")).select("path", "byte_size")


def json_files(spark: SparkSession, root: str) -> DataFrame:
    """The same listing over a real folder tree, without reading file contents."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select(F.col("path"), F.col("length").alias("byte_size")))
