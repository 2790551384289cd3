"""Stored tables that newer rows are merged into, by key, without rewriting the old ones.

Rows are divided into buckets by a hash of their key. A bucket holds base files and the files that merges have added;
a reader takes the newest row of every key that was added and the base rows of all other keys. When a bucket has
many additions, it alone is rewritten. A table may also hold many rows per key, as with the lines of a file: then all rows of
a key are replaced together, which rewrites the buckets of replaced keys and adds to the others. Every step switches the table's record once, after its files are complete, so a
stop at any point leaves the rows as they were before it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.functions.codecs import q
from tablestage.operators import storage
from tablestage.operators import tables as tbl

BUCKET = "_bucket"
#: Buckets of a table; with some gigabytes in each, a rewritten bucket is a small part of the table.
BUCKETS = 16
#: A bucket with more additions than this is rewritten.
MAX_ADDITIONS = 8


def newest(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """One row per key: that with the greatest ``order``; of equal ones, that with the greatest other columns."""
    rest = [order, *[c for c in df.columns if c not in (*key, order)]]
    best = df.groupBy(*[q(k) for k in key]).agg(F.max(F.struct(*[q(c) for c in rest])).alias("_best"))
    return best.select(*[q(c) if c in key else F.col("_best")[c].alias(c) for c in df.columns])


def _with_bucket(df: DataFrame, key: list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[q(k) for k in key]), F.lit(buckets)).cast("int"))


def write_keyed(df: DataFrame, path: str, key: list[str], order: str, buckets: int = BUCKETS) -> tbl.TableRecord:
    """Store the newest row of every key of ``df`` as a table that ``merge`` can extend."""
    notes = {"key": ",".join(key), "order": order, "buckets": str(buckets)}
    return tbl.write_table(_with_bucket(newest(df, key, order), key, buckets), path, partition_by=[BUCKET], notes=notes)


def write_groups(df: DataFrame, path: str, key: list[str], format: str = "parquet", buckets: int = BUCKETS, **options) -> tbl.TableRecord:
    """Store all rows of ``df``, many to a key, as a table in which ``replace_groups`` can replace a key's rows."""
    notes = {"key": ",".join(key), "buckets": str(buckets)}
    return tbl.write_table(_with_bucket(df, key, buckets), path, format=format, partition_by=[BUCKET], notes=notes, **options)


def _record(spark: SparkSession, path: str) -> tbl.TableRecord:
    rec = tbl.read_record(spark, path)
    if rec is None or "buckets" not in rec.options:
        raise tbl.TableError(f"{path!r} is not a stored table with keys")
    return rec


def _current(spark: SparkSession, path: str, rec: tbl.TableRecord) -> DataFrame:
    """The newest rows with their bucket. Additions are newer than all that was there before, so base rows need no sorting."""
    if "order" not in rec.options:
        return tbl.load_version(spark, path, rec)
    base, added, seen = [], [], set()
    for folder in rec.folders:
        bucket = folder.rsplit("/", 1)[1]
        (added if bucket in seen else base).append(folder)
        seen.add(bucket)
    rows = tbl.load_version(spark, path, replace(rec, folders=base))
    if not added:
        return rows
    key = rec.options["key"].split(",")
    latest = newest(tbl.load_version(spark, path, replace(rec, folders=added)), key, rec.options["order"])
    return rows.join(latest.select(*[q(k) for k in key]), key, "left_anti").select(rows.columns).unionByName(latest)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    return _current(spark, path, _record(spark, path)).drop(BUCKET)


def merge(df: DataFrame, path: str) -> tuple[int, int]:
    """Insert the rows of ``df`` whose key is new and those newer than the stored row; returns how many of each.

    Rows that are not newer change nothing, so a merge can be repeated. Keys must not be null.
    """
    spark = df.sparkSession
    rec = _record(spark, path)
    key, order = rec.options["key"].split(","), rec.options["order"]
    rows = _with_bucket(newest(df, key, order), key, int(rec.options["buckets"]))
    stored = _current(spark, path, rec).select(*[q(k) for k in key], q(order).alias("_stored"), F.lit(True).alias("_known"))
    found = rows.join(stored, key, "left").where(F.col("_known").isNull() | (q(order) > F.col("_stored")))
    # Stored first, since the counts must be those of the rows that are added.
    changes = storage.fresh_dir(spark, "merged-rows")
    found.write.parquet(changes)
    found = spark.read.schema(found.schema).parquet(changes)
    inserted, updated = found.agg(F.count_if(F.col("_known").isNull()), F.count("_known")).first()
    if inserted or updated:
        tbl.overwrite_partitions(found, path, add=True, n_rows=rec.n_rows + inserted)
        compact(spark, path)
    storage.remove_created(spark, changes)
    return inserted, updated


def replace_groups(df: DataFrame, keys: DataFrame, path: str) -> tbl.TableRecord:
    """Put the rows of ``df`` in place of all stored rows with the same key, and remove those of ``keys`` that ``df`` has none for.

    ``keys`` lists every key to replace. Buckets without stored rows of these keys keep their files and only get new ones.
    A repeated call leaves the same rows. Columns that ``df`` lacks are null.
    """
    spark = df.sparkSession
    rec = _record(spark, path)
    key, buckets = rec.options["key"].split(","), int(rec.options["buckets"])
    keys = keys.select(*[q(k) for k in key]).distinct()
    held = tbl.read_partitions(spark, path, _with_bucket(keys, key, buckets).select(BUCKET))
    touched = held.join(keys, key, "left_semi").select(BUCKET).distinct()
    # One row per bucket at most, needed twice below.
    touched = spark.createDataFrame(touched.collect(), touched.schema)
    rest = tbl.read_partitions(spark, path, touched).join(keys, key, "left_anti")
    rows = rest.unionByName(_with_bucket(df, key, buckets), allowMissingColumns=True)
    tbl.overwrite_partitions(rows, path, touched=touched, add=True)
    compact(spark, path)
    return _record(spark, path)


def compact(spark: SparkSession, path: str, max_additions: int = MAX_ADDITIONS) -> int:
    """Rewrite the buckets with more than ``max_additions`` additions; returns how many."""
    rec = _record(spark, path)
    times: dict[str, int] = {}
    for folder in rec.folders:
        times[folder.rsplit("/", 1)[1]] = times.get(folder.rsplit("/", 1)[1], 0) + 1
    full = {bucket for bucket, n in times.items() if n > max_additions + 1}
    if full:
        rows = _current(spark, path, replace(rec, folders=[f for f in rec.folders if f.rsplit("/", 1)[1] in full]))
        tbl.overwrite_partitions(rows, path, n_rows=rec.n_rows)
    return len(full)
