"""The tenant list: which tenants get reports, where their rosters live, which brand counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport import schemas

from fieldreport.functions.text import blank_to_null, strip_edges, strip_unicode_space


def clean_tenant_config(config: DataFrame) -> DataFrame:
    """One row per tenant with a usable roster path and prescription key.

    The roster path loses surrounding white space, then single quotes, then double
    quotes; inner text is kept exactly. A blank or missing key means the tenant's
    prescriptions are not counted (null).
    """
    path = strip_edges(strip_edges(strip_unicode_space(F.col("roster_path")), "'"), '"')
    key = blank_to_null(strip_unicode_space(F.col("rx_key")))
    return config.select("tenant_id", "tenant_name", path.alias("roster_path"), key.alias("rx_key"))


def read_tenant_list(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a tenant list file (csv with a header, json lines or parquet) with the declared schema."""
    reader = spark.read.schema(schemas.TENANT_CONFIG)
    if fmt == "csv":
        return reader.option("header", "true").option("multiLine", "true").csv(path)
    return reader.format(fmt).load(path)
