"""Connected components of a graph given as an edge table, by alternating star contractions.

Each round replaces an edge by one that points to the smallest neighbour, first for the larger neighbours of every
node, then for the smaller ones, until every component is a star around its smallest node. The number of rounds
grows with the logarithm of the graph, no neighbourhood is ever gathered in one place (only its minimum), and each
round is checkpointed, so a lost executor costs one round at most. Minima are joined by shuffles: broadcasts of many
rounds would add up in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestage.operators import storage


def _pointed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Edges have no direction, may repeat and may be loops; edges with a null end are ignored. No edges give no rows.
    """
    storage.work_root(edges.sparkSession)  # sets a checkpoint folder in a local session that has none
    current = _pointed(edges.select("a", "b").dropna()).checkpoint()
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        current = _pointed(_small_star(_pointed(_large_star(current)))).checkpoint()
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(centres)
