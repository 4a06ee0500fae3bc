"""Intermediate tables in the shared checkpoint folder, deleted when their job is done."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldreport.session import checkpoint_dir


class Scratch:
    """A folder of its own for the tables of one job.

    Tables are written as Parquet: a lost executor only reads them again, and Spark knows their
    size when it chooses how to join them. Leaving the context deletes the folder, so that results
    which outlive it must be written elsewhere first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def kept(self, table: DataFrame) -> DataFrame:
        """Write a table and continue from there."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
