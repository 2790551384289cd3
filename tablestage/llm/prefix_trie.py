"""The prefix tree of a set of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of first turns that one or more conversations begin with. Each turn is reduced to a hash with
its place, and the running sums of these hashes name the sequences, so no conversation is ever gathered in one
place, however long it is. Totals of subtrees come from ``subtree_sums``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestage.llm.joins import join_by_weight
from tablestage.llm.text import stored, text_or_empty
from tablestage.llm.tree_sums import subtree_sums
from tablestage.operators.ranking import row_number_within
from tablestage.operators.shipping import ship_package

#: A sequence is named by its length and two hashes.
NODE = ["depth", "name1", "name2"]
#: Turns of a conversation whose hashes one task adds up.
BLOCK = 1000


def _named(depth: Column, sum1: Column, sum2: Column, to: list[str]) -> list[Column]:
    return [depth.cast("bigint").alias(to[0]), F.xxhash64(sum1, sum2).alias(to[1]), F.xxhash64(sum2, sum1, F.lit(1)).alias(to[2])]


def openings(turns: DataFrame) -> DataFrame:
    """``(conv_id, node, parent, size)`` for every turn: the sequence that ends with it, the one before, its text's bytes.

    ``node`` and ``parent`` take three columns each.
    """
    role, text = text_or_empty(F.col("role")), text_or_empty(F.col("text"))
    content = [F.xxhash64(role, text).alias("content1"), F.xxhash64(text, role, F.lit(1)).alias("content2")]
    slim = turns.where("conv_id is not null").select("conv_id", "turn", *content, F.octet_length(text).cast("bigint").alias("size"))
    placed = row_number_within(slim, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("content1"), F.col("content2")], "depth")
    # Sums are kept as decimals: whole numbers of 64 bits would overflow.
    whole = lambda *parts: F.xxhash64(*parts).cast("decimal(20,0)")
    hashed = placed.select(
        "conv_id", "depth", "size", F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
        whole("depth", "content1", "content2").alias("own1"), whole("content2", "content1", "depth").alias("own2"),
    )
    hashed = stored(hashed, "hashed-turns")
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    sums = hashed.select("*", *[F.sum(f"own{i}").over(within).cast("decimal(38,0)").alias(f"sum{i}") for i in (1, 2)])
    # Long conversations only: what the blocks before add up to, from one row a block.
    blocks = hashed.groupBy("conv_id", "block").agg(F.sum("own1").alias("all1"), F.sum("own2").alias("all2"))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[F.sum(f"all{i}").over(so_far).cast("decimal(38,0)").alias(f"before{i}") for i in (1, 2)]).where("block > 0")
    first = sums.where("block = 0").select("*", *[F.lit(0).cast("decimal(38,0)").alias(f"before{i}") for i in (1, 2)])
    later = sums.where("block > 0").join(before, ["conv_id", "block"])
    total = [(F.col(f"sum{i}") + F.col(f"before{i}")).cast("decimal(38,0)") for i in (1, 2)]
    without = [(t - F.col(f"own{i}")).cast("decimal(38,0)") for i, t in enumerate(total, 1)]
    node = _named(F.col("depth"), *total, NODE)
    parent = _named(F.col("depth") - 1, *without, [f"parent_{c}" for c in NODE])
    return first.unionByName(later).select("conv_id", "size", *node, *parent)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and ``(conv_id, node)`` for every conversation: the node at which it ends.

    ``turns`` has ``conv_id``, ``turn`` (gives the order, null first; turns with equal numbers follow in an order that their
    content decides), ``role`` and ``text`` (null counts as empty). ``conversations`` may name further ``conv_id`` that have no
    turns: they end at the root. Rows without ``conv_id`` and other columns are ignored; repeated rows are turns of their own.
    Without any conversation there is no root either, and no rows.

    A node is named by the columns ``NODE``. It has ``conv_id`` (its smallest member), ``parent_conv_id`` (the parent's, null for the
    root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (sequences below it, itself included,
    that nothing continues) and ``saved_bytes`` (of turns that one copy of the shared text in its subtree would save).
    """
    steps = stored(openings(turns), "openings")
    ids = steps.select("conv_id") if conversations is None else steps.select("conv_id").union(conversations.select("conv_id").dropna())
    ids = stored(ids.distinct(), "conversation-ids")
    zero = F.lit(0).cast("decimal(38,0)")
    at_root = ids.select("conv_id", F.lit(0).cast("bigint").alias("size"), *_named(F.lit(0), zero, zero, NODE), *[F.lit(None).cast("bigint").alias(f"parent_{c}") for c in NODE])
    parent = [f"parent_{c}" for c in NODE]
    members = steps.unionByName(at_root).groupBy(*NODE)
    nodes = stored(members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"), *[F.max(p).alias(p) for p in parent]), "trie-nodes")

    children = nodes.where("parent_depth is not null").groupBy(*[F.col(p).alias(c) for p, c in zip(parent, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-counted")
    above = counted.where("n_children > 0").select(*[F.col(c).alias(p) for p, c in zip(parent, NODE)], F.col("conv_id").alias("parent_conv_id"), "n_children")
    linked = join_by_weight(counted, stored(above.withColumnRenamed("n_children", "weight"), "trie-parents"), parent, "weight").drop(*parent)
    linked = stored(linked, "trie-linked")

    # A sequence is also known by its length and its smallest member.
    own_id = F.struct("depth", "conv_id")
    parent_id = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")))
    saved = (F.col("n_convs") - 1) * F.col("size")
    tree = linked.select(own_id.alias("id"), parent_id.alias("parent"), F.col("depth").alias("level"), (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), saved.alias("saved_bytes"))
    sums = subtree_sums(tree, ["n_leaves", "saved_bytes"]).select("id.*", "n_leaves", "saved_bytes")
    last = steps.unionByName(at_root).groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    return linked.drop("size").join(sums, ["depth", "conv_id"]), last.select("conv_id", "node.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, which arrive in order; only the digest under way is kept in memory."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key != node:
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield _digest_rows(done)
    if digest:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*NODE, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of the comma-joined, ascending ids of the conversations that end at a node.

    Ids are joined in blocks first, so the task that hashes a node with very many of them reads few rows.
    """
    placed = row_number_within(ends, NODE, [F.col("conv_id")], "place")
    blocks = placed.groupBy(*NODE, F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ship_package(ends.sparkSession)
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(_digests, "depth bigint, name1 bigint, name2 bigint, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every node of the prefix tree, with a digest of the conversations that end there instead of their list."""
    nodes, ends = prefix_trie(turns, conversations)
    report = nodes.join(end_digests(ends), NODE, "left")
    return report.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
