"""What became of every delivered row: skipped, repeated, superseded or current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.jobs.common import table
from tablestage.jobs.receipts import RECEIPT_KEY
from tablestage.sources.lines import HEADER_ENTRIES, is_blank

_COUNTS = ["n_delivered", "n_skipped", "n_repeated", "n_superseded", "n_current"]


def receipt_rows(receipts: DataFrame) -> DataFrame:
    """Per receipt line and arrival: one row is current or superseded by a later arrival, further ones are repeats."""
    arrivals = receipts.groupBy(*RECEIPT_KEY, "arrived_at").agg(F.count(F.lit(1)).alias("n_delivered"))
    is_last = F.col("arrived_at") == F.max("arrived_at").over(Window.partitionBy(*RECEIPT_KEY))
    return arrivals.select(
        F.lit("shop_receipts").alias("source"), "arrived_at", "n_delivered", F.lit(0).alias("n_skipped"),
        (F.col("n_delivered") - 1).alias("n_repeated"), (~is_last).cast("int").alias("n_superseded"), is_last.cast("int").alias("n_current"),
    )


def file_rows(lines: DataFrame) -> DataFrame:
    """Per delivered file: all lines are superseded by a later delivery of its path, else blank and header lines are skipped."""
    is_header = (F.col("line_no") == 1) & F.col("entry_name").isin(list(HEADER_ENTRIES))
    files = lines.groupBy("entry_name", "file_path", "file_id").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_delivered"), F.count_if(is_blank("line") | is_header).alias("skip")
    )
    delivery = F.struct("arrived_at", "file_id")
    marked = files.withColumn("is_last", delivery == F.max(delivery).over(Window.partitionBy("file_path")))
    n, skip = F.col("n_delivered"), F.col("skip")
    return marked.select(
        F.col("entry_name").alias("source"), "arrived_at", "n_delivered", F.when(F.col("is_last"), skip).otherwise(0).alias("n_skipped"),
        F.lit(0).alias("n_repeated"), F.when(F.col("is_last"), 0).otherwise(n).alias("n_superseded"),
        F.when(F.col("is_last"), n - skip).otherwise(0).alias("n_current"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and arrival day, how many delivered rows were skipped, repeated, superseded or are current."""
    rows = receipt_rows(table(spark, data_dir, "shop_receipts")).unionByName(file_rows(table(spark, data_dir, "source_lines")))
    return rows.groupBy("source", F.to_date("arrived_at").alias("arrived_on")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _COUNTS]
    )


DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT 'shop_receipts' AS source, arrived_at,
         row_number() OVER (PARTITION BY receipt_id, line_no, arrived_at) > 1 AS repeated,
         arrived_at < max(arrived_at) OVER (PARTITION BY receipt_id, line_no) AS old, false AS skipped
  FROM shop_receipts
), best AS (
  SELECT file_path, arg_max(file_id, (arrived_at, file_id)) AS file_id FROM source_lines GROUP BY 1
), l AS (
  SELECT entry_name AS source, arrived_at, false AS repeated, s.file_id <> best.file_id AS old,
         trim(line, ' ' || chr(9) || chr(10) || chr(13)) = ''
           OR (line_no = 1 AND entry_name IN ('till_exports', 'price_lists', 'store_register')) AS skipped
  FROM source_lines s JOIN best USING (file_path)
)
SELECT source, CAST(arrived_at AS DATE) AS arrived_on, count(*) AS n_delivered,
       count(*) FILTER (NOT old AND skipped) AS n_skipped, count(*) FILTER (repeated) AS n_repeated,
       count(*) FILTER (NOT repeated AND old) AS n_superseded, count(*) FILTER (NOT repeated AND NOT old AND NOT skipped) AS n_current
FROM (SELECT * FROM r UNION ALL SELECT * FROM l) GROUP BY 1, 2
"""
