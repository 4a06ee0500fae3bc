"""Input tables, read once per run with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldreport import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The five tables every report reads. All are lazy DataFrames."""

    accounts: DataFrame
    tenant_config: DataFrame
    bucket_objects: DataFrame
    user_tests: DataFrame
    rx_entries: DataFrame

    def replace(self, **frames: DataFrame) -> "Inputs":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(frames)
        return Inputs(**values)


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Bind the five input tables under `root`."""
    return Inputs(**{name: read_table(spark, root, name) for name in schemas.TABLES})
