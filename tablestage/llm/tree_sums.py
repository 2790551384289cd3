"""Sums over all subtrees of a tree of any shape, by parallel tree contraction.

Every round removes all leaves (rake), whose sums are then known, and about half of every chain of nodes with a single
child (compress), whose sums follow from a node that stays. A tree of n nodes is gone after about log n rounds, also if it
is one long chain. The removed chain nodes are then taken back in reverse order, and each finds the sum it was
waiting for. Rounds are joins by unique ids and aggregations by parent, so neither a very deep branch nor a node with
very many children ends up in one task, and each round's result is stored, so a lost executor costs part of one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestage.llm.text import stored


def _order(prefix: str) -> Column:
    """Which of two neighbours in a chain goes first: odd levels, then odd multiples of two, of four and so on."""
    level = F.col(f"{prefix}.level")
    return F.struct(level.bitwiseAND(-level), F.xxhash64(f"{prefix}.id"), F.col(f"{prefix}.id"))


def _rake(live: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves, whose values are final, and the other nodes, to which their leaves have handed their values."""
    kids = live.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("kids"))
    marked = stored(live.join(kids, "id", "left"), "tree-leaves")
    leaves = marked.where("kids is null")
    handed = leaves.groupBy(F.col("parent").alias("id")).agg(*[F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"got_{v}") for v in values])
    own = [(F.col(v) + F.coalesce(f"got_{v}", F.lit(0))).alias(v) for v in values]
    rest = marked.where("kids is not null").join(handed, "id", "left").select("id", "parent", "level", *own, *[f"up_{v}" for v in values])
    return leaves.select("id", *values), stored(rest, "tree-inner-nodes")


def _compress(live: DataFrame, values: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """Nodes taken out of chains, as ``(id, kid, values to add to the kid's sum)``, and the tree without them."""
    kids = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("kids"), F.min("id").alias("kid"))
    links = stored(live.where("parent is not null").join(kids.where("kids = 1").drop("kids"), "id"), "tree-chains")
    if links.isEmpty():
        return None, live
    neighbours = links.alias("a").join(links.alias("b"), F.col("a.kid") == F.col("b.id"))
    later = neighbours.select(F.when(_order("a") < _order("b"), F.col("b.id")).otherwise(F.col("a.id")).alias("id")).distinct()
    gone = stored(links.join(later, "id", "left_anti"), "tree-removed")
    passed = gone.select(F.col("kid").alias("id"), F.col("id").alias("above"), F.col("parent").alias("to"), *[(F.col(v) + F.col(f"up_{v}")).alias(f"more_{v}") for v in values], *[F.col(v).alias(f"of_{v}") for v in values])
    left = stored(live.join(gone.select("id"), "id", "left_anti").join(passed, "id", "left"), "tree-spliced")
    # A removed node's sum is its own value, the kid's sum and what the kid passes up for nodes removed before.
    waiting = left.where("above is not null").select(F.col("above").alias("id"), F.col("id").alias("kid"), *[(F.col(f"of_{v}") + F.col(f"up_{v}")).alias(v) for v in values])
    up = [(F.col(f"up_{v}") + F.coalesce(f"more_{v}", F.lit(0))).alias(f"up_{v}") for v in values]
    return waiting, left.select("id", F.when(F.col("above").isNull(), F.col("parent")).otherwise(F.col("to")).alias("parent"), "level", *values, *up)


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node and everything below it.

    ``tree`` has a unique ``id`` of any type, ``parent`` (null for a root; there may be several), ``level`` (distance from the
    root) and whole numbers without nulls in ``values``. Other columns are ignored. No rows give no rows.
    """
    live = stored(tree.select("id", "parent", F.col("level").cast("bigint"), *[F.col(v).cast("bigint").alias(v) for v in values], *[F.lit(0).cast("bigint").alias(f"up_{v}") for v in values]), "tree")
    rounds = []
    while not live.isEmpty():
        leaves, inner = _rake(live, values)
        waiting, live = _compress(inner, values)
        rounds.append((leaves, waiting))
    known = []
    for leaves, waiting in reversed(rounds):
        if waiting is not None:
            later = reduce(DataFrame.unionByName, known).select(F.col("id").alias("kid"), *[F.col(v).alias(f"below_{v}") for v in values])
            known.append(stored(waiting.join(later, "kid").select("id", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]), "tree-restored"))
        known.append(leaves)
    return reduce(DataFrame.unionByName, known) if known else live.select("id", *values)
