"""Incremental maintenance of the primary receipts and the store-day totals.

A run processes only the raw rows that arrived since the previous run's
cutoff. The primary table is merged (new lines inserted, newer versions
replacing older ones); the store-day totals are recomputed only for the
(store, day) groups those rows touch, and only those days' partitions of
the stored totals are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.jobs.common import SHOP_PROJECT, params
from tablestage.jobs.receipts import (
    _CONFORMED_SQL,
    LAST_RUN_CUTOFF,
    RECEIPTS_PRIMARY_SQL,
    RECEIPT_KEY,
    conform_lines,
    day_totals,
    primary_lines,
    receipts,
)
from tablestage.operators import tables as tbl
from tablestage.operators.keyed import merge, write_keyed
from tablestage.operators.storage import fresh_dir


def upsert_receipts(spark: SparkSession, data_dir: str, path: str, since: dt.datetime) -> DataFrame:
    """Merge raw rows arriving at or after ``since`` into the stored primary table at ``path``; stored files stay as they are."""
    cur = params(spark, data_dir, SHOP_PROJECT).get("currency_default") or "EUR"
    inserted, updated = merge(conform_lines(receipts(spark, data_dir).where(F.col("arrived_at") >= F.lit(since)), cur), path)
    n_rows = tbl.read_record(spark, path).n_rows
    return spark.createDataFrame([(inserted, updated, n_rows)], "n_inserted bigint, n_updated bigint, n_rows bigint")


def receipts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the primary receipts of rows before the cutoff, then merge the later rows into it."""
    cur = params(spark, data_dir, SHOP_PROJECT).get("currency_default") or "EUR"
    path = fresh_dir(spark, "receipts_primary")
    before = conform_lines(receipts(spark, data_dir).where(F.col("arrived_at") < F.lit(LAST_RUN_CUTOFF)), cur)
    write_keyed(before, path, RECEIPT_KEY, "arrived_at")
    return upsert_receipts(spark, data_dir, path, LAST_RUN_CUTOFF)


def refresh_touched_days(spark: SparkSession, data_dir: str, totals_path: str, since: dt.datetime) -> DataFrame:
    """Recompute store-day totals for groups touched by rows arriving at or after ``since``.

    A correction may move a line to another day, so the days that any version
    of a newly arrived line names are refreshed, and every line seen on those
    days is reduced over all its versions first. Only those days' partitions
    of the stored totals are replaced; a day that has lost all its lines loses
    its partition. Returns the refreshed groups
    with whether they existed before.
    """
    cur = params(spark, data_dir, SHOP_PROJECT).get("currency_default") or "EUR"
    conformed = conform_lines(receipts(spark, data_dir), cur)
    new = conformed.where(F.col("arrived_at") >= F.lit(since))
    touched = new.select("store", "sold_date").distinct()
    days = conformed.join(new.select(*RECEIPT_KEY).distinct(), RECEIPT_KEY, "left_semi").select("sold_date").distinct()
    seen = conformed.join(days, "sold_date", "left_semi").select(*RECEIPT_KEY).distinct()
    primary = primary_lines(conformed.join(seen, RECEIPT_KEY, "left_semi")).join(days, "sold_date", "left_semi")
    fresh = day_totals(primary)
    stored = tbl.read_partitions(spark, totals_path, days).select("store", "sold_date", F.lit(True).alias("was_present"))
    refreshed = fresh.join(touched, ["store", "sold_date"], "left_semi").join(stored, ["store", "sold_date"], "left")
    out = refreshed.select(
        "store", "sold_date", F.col("n_lines").cast("bigint"), "gross", F.coalesce("was_present", F.lit(False)).alias("was_present")
    )
    result = fresh_dir(spark, "refreshed_groups")
    tbl.write_table(out, result)
    tbl.overwrite_partitions(fresh, totals_path, touched=days)
    return tbl.read_raw(spark, result)


def store_day_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build store-day totals from rows before the cutoff, then refresh only the groups later rows touch."""
    cur = params(spark, data_dir, SHOP_PROJECT).get("currency_default") or "EUR"
    before = conform_lines(receipts(spark, data_dir).where(F.col("arrived_at") < F.lit(LAST_RUN_CUTOFF)), cur)
    path = fresh_dir(spark, "store_day_totals")
    tbl.write_table(day_totals(primary_lines(before)), path, partition_by=["sold_date"])
    return refresh_touched_days(spark, data_dir, path, LAST_RUN_CUTOFF)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_CUTOFF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

_PRIMARY_BEFORE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY arrived_at DESC) AS rn
  FROM ({_CONFORMED_SQL}) WHERE arrived_at < {_CUTOFF_SQL}
) WHERE rn = 1
"""

LATE_REFRESH_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
touched AS (SELECT DISTINCT store, sold_date FROM c WHERE arrived_at >= {_CUTOFF_SQL}),
before AS (SELECT DISTINCT store, sold_date FROM ({_PRIMARY_BEFORE_SQL})),
p AS ({RECEIPTS_PRIMARY_SQL})
SELECT t.store, t.sold_date, count(*)::BIGINT AS n_lines, COALESCE(sum(p.amount), 0.0) AS gross,
       (b.store IS NOT NULL) AS was_present
FROM touched t JOIN p ON p.store = t.store AND p.sold_date = t.sold_date
LEFT JOIN before b ON b.store = t.store AND b.sold_date = t.sold_date
GROUP BY t.store, t.sold_date, b.store
"""

UPSERT_COUNTS_SQL = f"""
WITH a AS ({RECEIPTS_PRIMARY_SQL}), b AS ({_PRIMARY_BEFORE_SQL})
SELECT count(*) FILTER (WHERE b.receipt_id IS NULL)::BIGINT AS n_inserted,
       count(*) FILTER (WHERE b.receipt_id IS NOT NULL AND a.arrived_at > b.arrived_at)::BIGINT AS n_updated,
       count(*)::BIGINT AS n_rows
FROM a LEFT JOIN b USING (receipt_id, line_no)
"""
