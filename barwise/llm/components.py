"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import keep


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or larger ones only, so that all components are stars."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.max(F.col("up") + F.col("down"))).first()[0] in (None, 1)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link: node, component.

    `links` has longs a and b. Each step links every node's larger neighbours,
    then its smaller ones, to the smallest node next to it. That halves the
    depth of the trees, so a few steps settle even long chains, and the number
    of links never grows. The work ends once each component is a star around
    its smallest node. No step brings a whole component to one task: minima
    are combined before the shuffle, and a node's links are joined back to its
    minimum. Every step is written to the shared folder.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not _all_stars(edges):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = keep(small.where("a > b").distinct())
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
