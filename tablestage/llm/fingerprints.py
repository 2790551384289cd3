"""Document fingerprints that do not depend on paragraph order and can be updated in place.

A fingerprint is a homomorphic multiset hash. Every paragraph is hashed to a wide vector of zeros and
ones, and a text's fingerprint is the sum of its paragraphs' vectors, each lane modulo 2^31, plus the
number of paragraphs modulo 2^31. Hence texts with the same paragraphs in any order have equal fingerprints,
a paragraph is inserted or deleted by adding or subtracting its vector, and the fingerprint of joined texts is
the sum of their fingerprints. The hashes are fast, not cryptographic: nobody should rely on
them against texts built to collide.

Read as votes of plus or minus one, the lanes also estimate how many paragraphs two texts share
(``likeness``), without looking at either text again.

Paragraphs are the lines of a text; a line of several sentences counts sentence by sentence, so an edit in a
long line touches only part of its weight. Everything here is a column expression: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.llm.text import let, stored, table, text_or_empty

#: A line break, or the space after a sentence.
PARAGRAPH_BREAKS = r"\n+|(?<=[.!?]) +"

#: One 64-bit hash of a paragraph fills this many words of two lanes each.
_WORDS = 31
_HASHES = 2
LANES = 2 * _WORDS * _HASHES
_LANE = (1 << 31) - 1
_PAIR = (1 << 31) | 1


def paragraphs(text: Column) -> Column:
    return F.filter(F.split(text_or_empty(text), PARAGRAPH_BREAKS), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """``array<bigint>``: the number of paragraphs, then the lanes, packed in pairs. Null counts as empty text."""
    return let(paragraphs(text), fingerprint_paragraphs)


def fingerprint_paragraphs(parts: Column) -> Column:
    """The fingerprint of an array of paragraphs."""

    def lanes(seed: int) -> Column:
        def summed(hashes: Column) -> Column:
            # Bits k and k + 31 of each hash are two zero-or-one lanes; their sums cannot meet inside one long.
            def word(k: int) -> Column:
                return F.aggregate(
                    hashes,
                    F.lit(0).cast("bigint"),
                    lambda total, h: total + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR)),
                )

            return F.array(*[word(k) for k in range(_WORDS)])

        return let(F.transform(parts, lambda p: F.xxhash64(p, F.lit(seed))), summed)

    count = F.array(F.size(parts).cast("bigint"))
    return F.concat(count, *[lanes(seed) for seed in range(1, _HASHES + 1)])


def _per_lane(a: Column, b: Column, sign: int) -> Column:
    def joined(x: Column, y: Column) -> Column:
        low = (x.bitwiseAND(F.lit(_LANE)) + F.lit(sign) * y.bitwiseAND(F.lit(_LANE))).bitwiseAND(F.lit(_LANE))
        high = (F.shiftright(x, 31) + F.lit(sign) * F.shiftright(y, 31)).bitwiseAND(F.lit(_LANE))
        return F.shiftleft(high, 31).bitwiseOR(low)

    return F.zip_with(a, b, joined)


def insert(base: Column, added: Column) -> Column:
    """The fingerprint after adding the paragraphs of ``added`` (itself a fingerprint)."""
    return _per_lane(base, added, 1)


def delete(base: Column, removed: Column) -> Column:
    """The fingerprint after taking away the paragraphs of ``removed``."""
    return _per_lane(base, removed, -1)


def to_hex(value: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits for each packed word."""
    return F.lower(F.array_join(F.transform(value, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def _votes(a: Column, b: Column) -> Column:
    """Sum over the lanes of the product of both texts' plus-or-minus-one votes."""
    n_a, n_b = F.element_at(a, 1), F.element_at(b, 1)

    def both(x: Column, y: Column) -> Column:
        low = (2 * x.bitwiseAND(F.lit(_LANE)) - n_a).cast("double") * (2 * y.bitwiseAND(F.lit(_LANE)) - n_b)
        high = (2 * F.shiftright(x, 31) - n_a).cast("double") * (2 * F.shiftright(y, 31) - n_b)
        return low + high

    lanes = F.zip_with(F.slice(a, 2, _WORDS * _HASHES), F.slice(b, 2, _WORDS * _HASHES), both)
    return F.aggregate(lanes, F.lit(0.0), lambda total, v: total + v)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1, from two fingerprints; equal ones give 1, a missing one null."""
    estimate = 2 * _votes(a, b) / F.nullif(_votes(a, a) + _votes(b, b), F.lit(0.0))
    bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(estimate, F.lit(0.0))))
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), bounded)


def next_keys(df: DataFrame, key: str) -> DataFrame:
    """Each distinct non-null ``key`` with the next larger one (``next_key``); the largest is followed by the smallest.

    Keys are range-partitioned and stored with their slice; each slice is then ordered on its own, and only one row
    per slice is needed to link the end of a slice with the start of the following one.
    """
    keys = df.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    sliced = stored(keys.repartitionByRange("key").withColumn("slice", F.spark_partition_id()), "key-slices")
    inner = sliced.withColumn("following", F.lead("key").over(Window.partitionBy("slice").orderBy("key")))
    starts = sliced.groupBy("slice").agg(F.min("key").alias("start"))
    ring = Window.orderBy("slice")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    links = starts.select("slice", F.coalesce(F.lead("start").over(ring), F.min("start").over(whole)).alias("start"))
    joined = inner.join(F.broadcast(links), "slice")  # one row per slice, so as small as the number of partitions
    return joined.select("key", F.coalesce("following", "start").alias("next_key"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare both with the next document.

    The edit replaces the last quarter of a text's code points by as many from the start of the next document in
    ``doc_id`` order (the first follows the last). One row per input row. Null text is empty text. A row without
    ``doc_id`` has no next document: its last quarter is only cut off, and ``near_next`` is null. Rows that repeat
    a ``doc_id`` share one next document; among several texts under the next id, the smallest is taken.
    """
    read = table(spark, data_dir, "documents").select("doc_id", text_or_empty(F.col("text")).alias("text"))
    read = read.withColumn("mark", fingerprint(F.col("text")))
    docs = read.where("doc_id is not null")
    lengths = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    links = next_keys(docs, "doc_id").join(lengths, F.col("key") == F.col("doc_id"))
    wanted = links.select("key", F.floor(F.col("n") / 4).cast("int").alias("take"), F.col("next_key").alias("doc_id"))
    # Only the start of the next text travels to its predecessor; both joins use the documents as dealt by doc_id.
    heads = (
        docs.join(wanted, "doc_id")
        .select("key", F.struct(F.substring("text", F.lit(1), F.col("take")).alias("head"), "mark").alias("next"))
        .groupBy("key")
        .agg(F.min("next").alias("next"))
        .withColumnRenamed("key", "doc_id")
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    kept = F.substring("text", F.lit(1), n - quarter)
    edited = F.concat(kept, F.substring(text_or_empty(F.col("next.head")), F.lit(1), quarter))
    unnamed = read.where("doc_id is null").withColumn("next", F.lit(None).cast(heads.schema["next"].dataType))
    pairs = docs.join(heads, "doc_id", "left").union(unnamed).select(
        "doc_id", "text", "mark", F.col("next.mark").alias("next_mark"), edited.alias("edited")
    )
    pairs = pairs.withColumn("edited_mark", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        to_hex(F.col("mark")).alias("fingerprint"),
        to_hex(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )
