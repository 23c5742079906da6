"""Connected components of an edge table, by alternating stars.

Each round links every neighbour of a node to the smallest node around it, first
among larger neighbours, then among smaller ones. Rounds grow with the
logarithm of the longest path. Minimums are combined before the shuffle, so a
node with very many edges is no hot group, and a join may be split where it
is skewed. Every round is cut off by a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwright.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node with an edge to another.

    ``edges`` has the bigint columns ``a`` and ``b``; direction, repeats, loops
    and nulls do not matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = seen
        current = _small_star(_large_star(current)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
