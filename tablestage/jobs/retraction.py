"""Taking faulty deliveries back out of stored tables.

The receipts and their store-day totals are stored by sale date. Taking back the rows of a span of time rewrites just the days
that a faulty line was in, or is in again. The totals are switched first and the receipts last: after a stop in between,
the receipts still show what is to be taken back, and another run does both steps again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.jobs.receipts import _CONFORMED_SQL, RECEIPT_KEY, RECEIPTS_PRIMARY_SQL, primary_lines, receipts_intermediate
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir

#: The month whose deliveries proved faulty.
FAULTY_SINCE, FAULTY_UNTIL = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)


def line_totals(primary: DataFrame) -> DataFrame:
    """Number and sum of the lines of each store and sale date."""
    return primary.groupBy("store", "sold_date").agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("gross"))


def store_by_day(primary: DataFrame, lines_path: str, totals_path: str) -> None:
    """Store primary lines and their totals, both divided by sale date."""
    tbl.write_table(primary, lines_path, partition_by=["sold_date"])
    tbl.write_table(line_totals(tbl.read_raw(primary.sparkSession, lines_path)), totals_path, partition_by=["sold_date"])


def take_back(delivered: DataFrame, lines_path: str, totals_path: str, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Take the rows that arrived in ``[since, until)`` out of the stored lines and totals, as if they had never come.

    A line whose stored row is one of them gets its latest earlier row among ``delivered`` back, or goes if it has none.
    Returns every store and sale date that such a line was in or is in now, with the lines removed from it, those restored
    to it, and its totals. Nothing is written when no stored row is from that time.
    """
    spark = delivered.sparkSession
    stored = tbl.read_raw(spark, lines_path)
    faulty = (F.col("arrived_at") >= F.lit(since)) & (F.col("arrived_at") < F.lit(until))
    hit = stored.where(faulty).select(*RECEIPT_KEY, F.struct("store", "sold_date").alias("was"))
    earlier = primary_lines(delivered.where(F.col("arrived_at") < F.lit(since)).join(hit, RECEIPT_KEY, "left_semi"))
    again = earlier.select(*RECEIPT_KEY, F.struct(*stored.columns).alias("again"))
    # Stored first: the changes are read from the very folders that they replace.
    changes_path = fresh_dir(spark, "retracted-lines")
    tbl.write_table(hit.join(again, RECEIPT_KEY, "left"), changes_path)
    changes = tbl.read_raw(spark, changes_path)

    removed, restored = F.col("again").isNull().cast("int"), F.col("again").isNotNull().cast("int")
    was = changes.select("was.*", removed.alias("removed"), F.lit(0).alias("restored"))
    now = changes.where("again is not null").select("again.store", "again.sold_date", F.lit(0).alias("removed"), restored.alias("restored"))
    groups = was.unionByName(now).groupBy("store", "sold_date").agg(F.sum("removed").alias("n_removed"), F.sum("restored").alias("n_restored"))
    days = groups.select("sold_date").distinct()
    if not changes.isEmpty():
        rest = tbl.read_partitions(spark, lines_path, days).where(~faulty)
        lines = rest.unionByName(changes.where("again is not null").select("again.*"))
        tbl.overwrite_partitions(line_totals(lines), totals_path, touched=days)
        tbl.overwrite_partitions(lines, lines_path, touched=days)
    return groups.join(tbl.read_partitions(spark, totals_path, days), ["store", "sold_date"], "left").select(
        "store", "sold_date", "n_removed", "n_restored",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("gross", F.lit(0.0)).alias("gross"),
    )


def undo_faulty_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store receipts and totals of all deliveries, then take a faulty month's deliveries back out of both."""
    delivered = receipts_intermediate(spark, data_dir)
    lines_path, totals_path = fresh_dir(spark, "receipts-by-day"), fresh_dir(spark, "totals-by-day")
    store_by_day(primary_lines(delivered), lines_path, totals_path)
    return take_back(delivered, lines_path, totals_path, FAULTY_SINCE, FAULTY_UNTIL)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_FAULTY_SQL = f"arrived_at >= TIMESTAMP '{FAULTY_SINCE}' AND arrived_at < TIMESTAMP '{FAULTY_UNTIL}'"

UNDONE_LOAD_SQL = f"""
WITH hit AS (SELECT * FROM ({RECEIPTS_PRIMARY_SQL}) WHERE {_FAULTY_SQL}),
rest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY arrived_at DESC) AS rn
    FROM ({_CONFORMED_SQL}) WHERE NOT ({_FAULTY_SQL})
  ) WHERE rn = 1
),
moves AS (
  SELECT h.store, h.sold_date, (r.receipt_id IS NULL)::INT AS removed, 0 AS restored FROM hit h LEFT JOIN rest r USING (receipt_id, line_no)
  UNION ALL
  SELECT r.store, r.sold_date, 0, 1 FROM hit h JOIN rest r USING (receipt_id, line_no)
),
totals AS (SELECT store, sold_date, count(*) AS n_lines, COALESCE(sum(amount), 0.0) AS gross FROM rest GROUP BY store, sold_date)
SELECT m.store, m.sold_date, sum(removed)::BIGINT AS n_removed, sum(restored)::BIGINT AS n_restored,
       COALESCE(any_value(n_lines), 0) AS n_lines, COALESCE(any_value(gross), 0.0) AS gross
FROM moves m LEFT JOIN totals t ON t.store = m.store AND t.sold_date = m.sold_date GROUP BY m.store, m.sold_date
"""
