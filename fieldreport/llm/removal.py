"""Dropping rows of a wide table by a key, without moving the rows that stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bitmap has at most 2 ** PLACES rows of 64 bits, 16 MB, whatever the number of keys.
PLACES = 20


def _place(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - PLACES)


def _bit(key: str) -> Column:
    """One of 64 bits, by the six bits of the key below its place."""
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {58 - PLACES}) & 63 as int))")


def split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is surely not among the keys, and the others.

    Both tables have a column `key`, a 64-bit hash. All rows whose key is listed are among the others, with
    a few that merely share a bit with a listed key; only they need an exact join. With very many
    keys the bitmap fills up and more rows take that way. Rows without a key are never listed.
    """
    bits = keys.groupBy(_place("key").alias("place")).agg(F.bit_or(_bit("key")).alias("bits"))
    met = rows.withColumn("place", _place("key")).join(F.broadcast(bits), "place", "left")  # bounded by PLACES
    listed = F.coalesce(F.col("bits").bitwiseAND(_bit("key")) != 0, F.lit(False))
    return met.where(~listed).select(rows.columns), met.where(listed).select(rows.columns)


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not among those dropped, with all their columns."""
    clear, others = split(docs.select(F.struct("*").alias("document"), key.alias("key")), dropped)
    return clear.union(others.join(dropped, "key", "left_anti").select("document", "key")).select("document.*")


def one_of_each(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """One document of each wanted key, with all its columns."""
    _, others = split(docs.select(F.struct("*").alias("document"), key.alias("key")), wanted)
    return others.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("document").alias("document")).select("document.*")
