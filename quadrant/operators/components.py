"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node that can be reached from each end of an edge (a, b: long).

    Every node in turn hangs its larger neighbours, then its smaller ones and itself, under
    its smallest neighbour.  Chains halve in each round, so the number of rounds grows with
    the logarithm of the longest one; an edge stays one row throughout.
    """
    checkpoint_root(edges.sparkSession)
    now, before = edges.select("a", "b").where("a != b").distinct().checkpoint(), None
    while True:
        now = _hang(_hang(now, larger=True), larger=False).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # what is left are stars: each node beside the smallest of its component
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("top").alias("b")).union(least)
    return moved.where("a != b").distinct()
