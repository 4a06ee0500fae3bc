"""Connected components of large graphs by star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.session import materialize


def components(edges: DataFrame, kept: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The component of every node of an undirected graph.

    edges: columns a and b, of one orderable type without nulls; repeated edges and loops do no
    harm. Returns node and root, the smallest node of its component; roots themselves and nodes
    without edges are not listed.

    Each step hangs the larger neighbours of a node, then the smaller ones, on its smallest
    neighbour. Only edges travel, aggregated before each shuffle, and the number of steps grows
    with the logarithm of the longest path. kept writes every step to the checkpoint folder.
    """
    current = kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_stars(current):
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        current = kept(small.union(lowest.select("a", "low")).distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which hangs on no other. edges: distinct, with a > b."""
    ends = edges.select("a", F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 0 AND above + below > 1").isEmpty()
