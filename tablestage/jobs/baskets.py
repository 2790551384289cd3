"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.jobs.receipts import RECEIPTS_PRIMARY_SQL, receipts_primary
from tablestage.operators.storage import work_root

#: A receipt with more products is paired in slices of about this many, so that several tasks share its pairs.
SLICE_PRODUCTS = 1000


def product_pairs(held: DataFrame, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """``(sku_a, sku_b, n_both)``: in how many receipts two products occur together, from distinct ``(receipt_id, sku)`` rows.

    Each pair is named once, the product that sorts first in front. Pairs are counted where they arise, so frequent
    ones are not shuffled one by one.
    """
    large = held.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_products)
    slices = F.coalesce(F.ceil(F.col("n") / slice_products), F.lit(1)).cast("int")
    sliced = held.join(large, "receipt_id", "left").withColumn("slices", slices)
    first = sliced.select("receipt_id", F.col("sku").alias("sku_a"), F.pmod(F.xxhash64("sku"), "slices").cast("int").alias("slice"))
    second = sliced.select("receipt_id", F.col("sku").alias("sku_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = first.join(second, ["receipt_id", "slice"]).where("sku_a < sku_b")
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_both"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that some receipt holds, and how much more often than chance would have it (``lift``)."""
    work_root(spark)  # sets a checkpoint folder in a local session that has none
    held = receipts_primary(spark, data_dir).where("sku is not null").select("receipt_id", "sku").distinct().checkpoint()
    n_receipts = float(held.agg(F.count_distinct("receipt_id")).first()[0])
    sold = held.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    first, second = (sold.select(F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("n_both") * F.lit(n_receipts) / (F.col("n_a").cast("double") * F.col("n_b"))
    found = product_pairs(held).join(first, "sku_a").join(second, "sku_b")
    return found.select("sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

PRODUCT_PAIRS_SQL = f"""
WITH held AS (SELECT DISTINCT receipt_id, sku FROM ({RECEIPTS_PRIMARY_SQL})),
sold AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_both
  FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.sku < b.sku GROUP BY a.sku, b.sku
)
SELECT sku_a, sku_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(DISTINCT receipt_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.sku = sku_a JOIN sold b ON b.sku = sku_b
"""
