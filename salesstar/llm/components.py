"""Connected components of a graph whose links are a distributed table.

Alternating large-star and small-star steps: every node passes its smallest
neighbour on to its larger ones, then its smaller ones are tied to their
minimum, until each component is a star around its smallest node.  Each step is
two joins on aggregated minima, so a node with very many links is split like
any skewed join key.  Steps are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.session import stage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, which itself has none: each component is a star."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``); others are their own."""
    star = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not _settled(star):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stage(large.distinct())
        least = _smallest_neighbour(large)
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = stage(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
    return star.select(F.col("a").alias("node"), F.col("b").alias("component"))
