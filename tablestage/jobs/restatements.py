"""How sales that were reported once still change as late and corrected lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.jobs.receipts import _CONFORMED_SQL, RECEIPT_KEY, latest_per_key, receipts_intermediate


def monthly_restatements(lines: DataFrame) -> DataFrame:
    """For each month of arrivals the sale months it changed: new and corrected lines, and the sales before and after.

    Each line is followed through the months in which a version of it arrived. A version counts from its month until that
    of the next one, so lines can be summed by these two months once, and every state is a sum over those few rows.
    """
    versions = lines.select(*RECEIPT_KEY, F.trunc("arrived_at", "month").alias("arrival_month"), "arrived_at",
                            F.trunc("sold_date", "month").alias("sale_month"), "amount")
    versions = latest_per_key(versions, [*RECEIPT_KEY, "arrival_month"])
    by_line = Window.partitionBy(*RECEIPT_KEY).orderBy("arrival_month")
    followed = versions.select(
        "arrival_month", "sale_month", "amount",
        F.lag("sale_month").over(by_line).alias("sale_month_before"), F.lead("arrival_month").over(by_line).alias("until"),
    )
    spans = followed.groupBy("sale_month", "sale_month_before", "arrival_month", "until").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )
    new = F.col("sale_month_before").isNull()
    now = F.struct("sale_month", F.when(new, F.col("n")).otherwise(0).alias("new"), F.when(new, 0).otherwise(F.col("n")).alias("corrected"))
    left = F.struct(F.col("sale_month_before").alias("sale_month"), F.lit(0).cast("bigint").alias("new"), F.lit(0).cast("bigint").alias("corrected"))
    changes = spans.select("arrival_month", F.inline(F.array(now, left))).where("sale_month is not null")
    changes = changes.groupBy("sale_month", "arrival_month").agg(F.sum("new").alias("n_new"), F.sum("corrected").alias("n_corrected"))
    held = spans.select("sale_month", F.col("arrival_month").alias("since"), "until", "amount")
    stands = (F.col("since") <= F.col("arrival_month")) & (F.col("until").isNull() | (F.col("until") > F.col("arrival_month")))
    summed = changes.join(held, "sale_month", "left").groupBy("sale_month", "arrival_month", "n_new", "n_corrected").agg(
        F.coalesce(F.sum(F.when(stands, F.col("amount"))), F.lit(0.0)).alias("gross")
    )
    before = F.lag("gross", 1, 0.0).over(Window.partitionBy("sale_month").orderBy("arrival_month"))
    return summed.select("sale_month", "arrival_month", "n_new", "n_corrected", before.alias("gross_before"), "gross")


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales still changed in later months of arrivals."""
    return monthly_restatements(receipts_intermediate(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

RESTATEMENTS_SQL = f"""
WITH c AS (SELECT *, date_trunc('month', arrived_at)::DATE AS am, date_trunc('month', sold_at)::DATE AS sm FROM ({_CONFORMED_SQL})),
months AS (SELECT DISTINCT am AS m FROM c),
state AS (
  SELECT m, receipt_id, line_no, arg_max(sm, arrived_at) AS sm, arg_max(struct_pack(a := amount), arrived_at).a AS amount, max(am) AS am
  FROM months JOIN c ON c.am <= m GROUP BY m, receipt_id, line_no
),
steps AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM months),
changed AS (
  SELECT s.m, n.sm, o.sm AS old_sm, o.receipt_id IS NULL AS is_new
  FROM steps s JOIN state n ON n.m = s.m AND n.am = s.m
  LEFT JOIN state o ON o.m = s.p AND o.receipt_id = n.receipt_id AND o.line_no = n.line_no
),
rows AS (SELECT m, sm FROM changed UNION SELECT m, old_sm FROM changed WHERE old_sm IS NOT NULL),
gross AS (SELECT m, sm, sum(amount) AS g FROM state GROUP BY m, sm)
SELECT r.sm AS sale_month, r.m AS arrival_month,
       (SELECT count(*) FROM changed c WHERE c.m = r.m AND c.sm = r.sm AND is_new) AS n_new,
       (SELECT count(*) FROM changed c WHERE c.m = r.m AND c.sm = r.sm AND NOT is_new) AS n_corrected,
       COALESCE(b.g, 0.0) AS gross_before, COALESCE(a.g, 0.0) AS gross
FROM rows r JOIN steps s ON s.m = r.m
LEFT JOIN gross a ON a.m = r.m AND a.sm = r.sm LEFT JOIN gross b ON b.m = s.p AND b.sm = r.sm
"""
