"""Fact tables read from a relational database over JDBC, in parallel ranges.

The reader splits the scan on a numeric or date column into `partitions` ranges, so
each executor task issues its own bounded query, and the month-to-date predicates
applied afterwards are pushed into every range query by the JDBC source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.functions.window import month_to_date


def read_facts(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
               column: str, lower: str, upper: str, partitions: int, where: Column | None = None) -> DataFrame:
    """Table `table` as the fact table `name` ("user_tests" or "rx_entries"), in declared columns.

    `column`, `lower` and `upper` define the partition ranges (for example camp_ts and the
    month's bounds); rows outside the bounds are still read, by the first and last range. `where` is
    applied to the table's own columns, so that the database can evaluate it.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties)
    df = df if where is None else df.where(where)
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_month(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
               as_of: dt.date, partitions: int) -> DataFrame:
    """The month-to-date rows of a fact table, split by camp time over the month's days."""
    first = as_of.replace(day=1).isoformat()
    end = (as_of + dt.timedelta(days=1)).isoformat()
    return read_facts(spark, url, table, name, properties, "camp_ts", first, end, partitions, month_to_date(F.col("camp_ts"), as_of, whole_day=True))
