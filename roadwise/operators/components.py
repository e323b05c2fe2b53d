"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwise.runtime import written


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them. ``a > b`` holds in each link."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node, named by its least node.

    ``links`` has two columns of one orderable type, ``a`` and ``b``. Returns ``node`` and
    ``component``; nodes without a link to another node aren't listed. The number of steps
    grows with the logarithm of the longest path, and each moves as many links at most as
    there were.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = written(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        now, before = written(_smaller_to_least(_to_least_neighbour(now)), "links"), state
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
