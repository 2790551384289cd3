"""Readers of raw files on storage agree with the line-based scans and with the source table."""

from pyspark.sql import functions as F

from compare import data_dir, diff, rows_of_spark
from tablestage.jobs import budgets


def test_catalog_formats_return_the_table(spark):
    scanned = budgets.scan_catalog_formats(spark, data_dir("sf0.01"))
    base = rows_of_spark(budgets.budget_sheets(spark, data_dir("sf0.01")).select(budgets.BUDGET_COLUMNS + ["sheet_idx"]))
    for fmt in ("csv", "parquet", "json", "orc"):
        assert diff(rows_of_spark(scanned.where(F.col("format") == fmt).drop("format")), base) == ""
