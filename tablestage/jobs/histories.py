"""Jobs that follow the raw data from delivery to delivery and keep what they know, so old rows are never read again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.functions.profiles import period_profile, profile_history
from tablestage.jobs.common import SHOP_PROJECT, table
from tablestage.jobs.receipts import LAST_RUN_CUTOFF, receipts
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir
from tablestage.sources.catalog import load_catalog
from tablestage.sources.delimited import TYPE_COUNTS, counted_type, type_counts
from tablestage.sources.lines import cell_values, is_blank

NESTED_COLUMNS = ["tags", "attrs", "payment"]
#: Entries whose files begin with a header.
HEADER_ENTRIES = ["till_exports", "price_lists", "store_register"]


# ---------------------------------------------------------------- column profiles


def extend_receipt_profile(rows: DataFrame, path: str) -> None:
    """Add the profile of the months in which ``rows`` arrived to the stored one; a month that comes again is replaced."""
    columns = [c for c in rows.columns if c not in NESTED_COLUMNS]
    profile = period_profile(rows, F.trunc("arrived_at", "month"), columns)
    if tbl.read_record(rows.sparkSession, path) is None:
        tbl.write_table(profile, path, partition_by=["period"])
    else:
        tbl.overwrite_partitions(profile, path)


def receipts_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing and distinct values of each receipt column by arrival month; later months extend the stored profile."""
    path = fresh_dir(spark, "receipt_profile")
    rows, cutoff = receipts(spark, data_dir), F.lit(LAST_RUN_CUTOFF)
    extend_receipt_profile(rows.where(F.col("arrived_at") < cutoff), path)
    extend_receipt_profile(rows.where(F.col("arrived_at") >= cutoff), path)
    return profile_history(tbl.read_raw(spark, path)).withColumnRenamed("period", "arrival_month")


# ---------------------------------------------------------------- column types


def delivery_type_counts(lines: DataFrame, catalog: dict) -> DataFrame:
    """What the cells of every delivery's columns look like: ``type_counts`` per entry, delivery and header name."""
    found = []
    for name in HEADER_ENTRIES:
        sep = (catalog[name].get("load_args") or {}).get("sep", ",")
        own = lines.where(F.col("entry_name") == name)
        cells = F.posexplode(cell_values("line", sep))
        heads = own.where("line_no = 1").select("entry_name", "file_id", "arrived_at", cells.alias("position", "column_name"))
        body = own.where((F.col("line_no") != 1) & ~is_blank("line")).select("file_id", cells.alias("position", "value"))
        # Counted by position first, so the header joins a row per column instead of every cell.
        counts = type_counts(body, ["file_id", "position"])
        found.append(heads.join(counts, ["file_id", "position"], "left"))
    named = reduce(DataFrame.unionByName, found).where("column_name is not null").groupBy("entry_name", "file_id", "column_name", "arrived_at")
    return named.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", *TYPE_COUNTS.values())])


def take_in_deliveries(spark: SparkSession, data_dir: str, path: str, since: dt.datetime | None, until: dt.datetime | None) -> None:
    """Store the type counts of the deliveries that arrived in a span of time beside the earlier ones."""
    lines = table(spark, data_dir, "source_lines")
    lines = lines if since is None else lines.where(F.col("arrived_at") >= F.lit(since))
    lines = lines if until is None else lines.where(F.col("arrived_at") < F.lit(until))
    counts = delivery_type_counts(lines, load_catalog(table(spark, data_dir, "catalog_entries"), SHOP_PROJECT))
    counts = counts.withColumn("arrival_month", F.trunc("arrived_at", "month"))
    if tbl.read_record(spark, path) is None:
        tbl.write_table(counts, path, partition_by=["arrival_month"])
    else:
        tbl.overwrite_partitions(counts, path, add=True)


def delivery_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered column's own type, and that of all deliveries of its entry before and with it."""
    path = fresh_dir(spark, "delivery_types")
    take_in_deliveries(spark, data_dir, path, None, LAST_RUN_CUTOFF)
    take_in_deliveries(spark, data_dir, path, LAST_RUN_CUTOFF, None)
    in_order = Window.partitionBy("entry_name", "column_name").orderBy("arrived_at", "file_id")
    columns = ["n", *TYPE_COUNTS.values()]
    after = [F.sum(c).over(in_order).alias(f"after_{c}") for c in columns]
    before = [F.sum(c).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias(f"before_{c}") for c in columns]
    types = [counted_type().alias("own_type"), counted_type("before_").alias("type_before"), counted_type("after_").alias("type_after")]
    return tbl.read_raw(spark, path).select("*", *before, *after).select("entry_name", "file_id", "column_name", "arrived_at", *types)
