"""Row numbers within groups that do not depend on any group fitting in one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every
row of a key to one task; when one key holds a large share of the rows, that
task does all the work. Here rows are instead range-partitioned on
(key, order) with sampled boundaries, so a hot key is spread over many
tasks; each task numbers its slice, and the slices of a key are shifted by
the row counts of the slices before them. Only one count per (task, key) is
gathered, which is bounded by tasks x keys spanning them.

The boundaries are drawn by sampling, so two evaluations of the same plan may
slice differently. The sliced rows are therefore checkpointed once, and both
the numbering and the counts read that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestage.operators.storage import work_root


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``keys`` group in ``order`` (ties in the order get consecutive numbers)."""
    work_root(df.sparkSession)  # sets a checkpoint folder in a local session that has none
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + order
    parted = df.repartitionByRange(*sort_cols).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = parted.withColumn("_local", F.row_number().over(local_w))
    counts = parted.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = [F.col("l._slice") == F.col("o._slice")] + [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    joined = local.alias("l").join(offsets.alias("o"), same, "left")
    number = (F.col("o._offset") + F.col("l._local")).cast("bigint")
    return joined.select(*[F.col(f"l.{c}") for c in df.columns if c != name], number.alias(name))
