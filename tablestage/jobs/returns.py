"""Goods brought back, matched to the receipts they were sold on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.jobs.common import table
from tablestage.jobs.receipts import RECEIPTS_PRIMARY_SQL, receipts_primary_table
from tablestage.operators.storage import fresh_dir
from tablestage.operators.tables import write_table


def store_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and sale day the sold lines, and how many returned lines belong to that day's receipts.

    A returned line belongs to the receipt it names, and to the store and day of that receipt's first line. Returned
    lines without a sold receipt are stored in a table of their own.
    """
    sold = receipts_primary_table(spark, data_dir).select("receipt_id", "line_no", "store", "sold_date")
    returned = table(spark, data_dir, "return_lines").dropDuplicates(["return_id"])
    receipt = sold.groupBy("receipt_id").agg(F.min_by(F.struct("store", "sold_date"), "line_no").alias("sale"))
    write_table(returned.join(receipt, "receipt_id", "left_anti"), fresh_dir(spark, "returns_without_receipt"))
    back = returned.join(receipt, "receipt_id").groupBy("sale.store", "sale.sold_date").agg(
        F.count(F.lit(1)).alias("n_returned"), F.sum("qty").alias("returned_qty")
    )
    lines = sold.groupBy("store", "sold_date").agg(F.count(F.lit(1)).alias("n_lines"))
    none = F.lit(0).cast("bigint")
    return lines.join(back, ["store", "sold_date"], "left").select(
        "store", "sold_date", "n_lines", F.coalesce("n_returned", none).alias("n_returned"), F.coalesce("returned_qty", none).alias("returned_qty")
    )


STORE_DAY_RETURNS_SQL = f"""
WITH p AS ({RECEIPTS_PRIMARY_SQL}),
r AS (SELECT DISTINCT ON (return_id) * FROM return_lines),
s AS (SELECT receipt_id, arg_min(store, line_no) AS store, arg_min(sold_date, line_no) AS sold_date FROM p GROUP BY 1),
b AS (SELECT s.store, s.sold_date, count(*) AS n, sum(r.qty) AS qty FROM r JOIN s USING (receipt_id) GROUP BY 1, 2)
SELECT p.store, p.sold_date, count(*)::BIGINT AS n_lines, COALESCE(any_value(b.n), 0)::BIGINT AS n_returned,
       COALESCE(any_value(b.qty), 0)::BIGINT AS returned_qty
FROM p LEFT JOIN b ON b.store = p.store AND b.sold_date = p.sold_date GROUP BY 1, 2
"""
