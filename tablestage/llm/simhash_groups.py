"""Near-duplicate groups of documents by SimHash, found with multi-index hashing.

A 64-bit fingerprint takes each bit's majority over the hashes of a text's word shingles. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and every connected group gets the smallest id in it.

Search: if two fingerprints differ in at most 4 bits, one of their two halves differs in at most 2. Every distinct
fingerprint is therefore entered in a table under each half and under that half with any single bit flipped; two
halves within 2 bits always meet under a common entry. The fingerprints meeting there are compared in
full, and only as many links are kept as connect them: a group of n near copies yields n - 1 links, not n^2.
Entries shared by very many fingerprints are cut into blocks, and each pair of blocks is one small task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.llm.components import connected_components
from tablestage.llm.membership import split_by_filter
from tablestage.llm.text import flat, shingle_hashes, small_batches, stored, table, words
from tablestage.operators.shipping import ship_package

#: Largest supported distance: each half is searched within 2 bits.
MAX_RADIUS = 5
#: Fingerprints compared with one another at once.
BLOCK = 2048
#: Fingerprints whose table entries one task lists.
ENTERED_AT_ONCE = 1 << 15

_HALF = 0xFFFFFFFF
_FIELDS = np.uint64(0x0001000100010001)
_FIELD_ROWS = 65535


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of ``hashes`` (``starts`` holds where runs begin, then the end): bits set in over half of it.

    Four 16-bit counters share one word while summing, so a run is summed in pieces of at most 65,535 hashes.
    """
    sizes = np.diff(starts)
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    pieces = [np.arange(starts[i], starts[i + 1], _FIELD_ROWS) for i in full]
    first = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    cuts = np.concatenate(pieces)
    half = sizes[full] / 2
    bits = np.zeros(len(full), dtype=np.uint64)
    for shift in range(16):
        counters = np.add.reduceat((hashes >> np.uint64(shift)) & _FIELDS, cuts)
        for field in range(4):
            place = np.uint64(16 * field)
            counts = np.add.reduceat((counters >> place) & np.uint64(0xFFFF), first)
            bits |= (counts > half).astype(np.uint64) << np.uint64(shift + 16 * field)
    out[full] = bits
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, arrays of shingle hashes, by their fingerprints."""
    for batch in small_batches(batches):
        values, offsets = flat(batch.column(batch.num_columns - 1))
        marks = pa.array(majority_bits(values.view(np.uint64), offsets).view(np.int64))
        kept = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*kept, marks], names=[*batch.schema.names[:-1], "fingerprint"])


def simhash(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)``, the latter as ``bigint``; a text without words (or null) has fingerprint 0."""
    ship_package(docs.sparkSession)
    hashed = docs.select("doc_id", shingle_hashes(words(F.col("text")), shingle_words).alias("hashes"))
    schema = T.StructType([hashed.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return hashed.mapInArrow(_fingerprint_batches, schema)


def _entries(fingerprint: Column) -> Column:
    """The table entries of a fingerprint: each half as it is and with one bit flipped, tagged by half."""
    flips = F.array(*[F.lit(0).cast("bigint")], *[F.lit(1 << bit) for bit in range(32)])
    low = fingerprint.bitwiseAND(F.lit(_HALF))
    high = F.shiftrightunsigned(fingerprint, 32)
    return F.concat(
        F.transform(flips, lambda flip: low.bitwiseXOR(flip)),
        F.transform(flips, lambda flip: high.bitwiseXOR(flip).bitwiseOR(F.lit(1 << 32))),
    )


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs within ``radius`` would connect."""
    rest, links = np.unique(values), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            found = rest[near]
            links += [(int(at), int(x)) for x in found.view(np.int64)]
            queue += list(found)
            rest = rest[~near]
    return links


def _linker(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by (entry, block pair), which may continue in the next batch."""
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[["entry", "pair"]] == rows[["entry", "pair"]].iloc[-1]).all(axis=1).to_numpy()
            held = rows[last]
            yield _links(rows[~last], radius)
        if held is not None:
            yield _links(held, radius)

    return link


def _links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    values = rows["fingerprint"].to_numpy().view(np.uint64)
    new = np.ones(len(rows), dtype=bool)
    for name in ("entry", "pair"):
        column = rows[name].to_numpy()
        new[1:] = (column[1:] != column[:-1]) | (new[1:] if name == "pair" else False)
    starts = np.append(np.flatnonzero(new), len(rows))
    sizes = np.diff(starts)
    twos = starts[:-1][sizes == 2]
    close = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= radius]
    found = [np.stack([values[close], values[close + 1]], axis=1).view(np.int64)]
    for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        links = _forest(values[start : start + size], radius)
        if links:
            found.append(np.array([(np.uint64(a).astype(np.int64), b) for a, b in links], dtype=np.int64))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links between the distinct values of the one column of ``fingerprints``.

    The links connect two values exactly if a chain of values, each within ``radius`` bits of the next, does.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be 0 to {MAX_RADIUS}")
    ship_package(fingerprints.sparkSession)
    values = fingerprints.toDF("fingerprint")
    dealt = values.repartition(values.count() // ENTERED_AT_ONCE + 1, "fingerprint")
    entered = dealt.select("fingerprint", F.explode(_entries(F.col("fingerprint"))).alias("entry"))
    shared = entered.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.least(i, own) * blocks + F.greatest(i, own))
    # Spark takes the entries to be as few as the fingerprints and would broadcast them, through the driver's memory.
    met = entered.join(shared.hint("merge"), "entry").select("entry", F.explode(others).alias("pair"), "fingerprint")
    blocked = met.repartition("entry", "pair").sortWithinPartitions("entry", "pair")
    return blocked.mapInPandas(_linker(radius), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches. Texts without words share the
    fingerprint 0 and are linked like any others. Rows with a null ``doc_id`` are grouped too, but do not name a group
    unless no other row is in it (then it is null). Repeated rows are kept. Other columns are ignored.
    """
    marked = stored(simhash(docs, shingle_words), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    grouped = stored(grouped.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "simhash-groups")
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id`` (null comes last).

    Rows that share a ``doc_id`` but not their text count as different documents; of rows equal in both, one stays.
    Rows that nothing resembles are neither changed nor shuffled.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = stored(near_duplicate_groups(docs.select(name.alias("doc_id"), "text"), shingle_words, radius), "near-duplicates")
    key = F.xxhash64("doc_id")
    later = groups.where("doc_id <> component_id").select(key.alias("key")).distinct()
    repeated = groups.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    clear, touched = split_by_filter(docs.withColumn("_key", F.xxhash64(name)), "_key", later.union(repeated).distinct())
    kept = touched.join(later.toDF("_later_key"), F.col("_key") == F.col("_later_key"), "left_anti").dropDuplicates(["_key"])
    return clear.union(kept).drop("_key")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, at most four differing bits."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
