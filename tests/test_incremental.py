"""Incremental totals and project steps agree with totals and prices built from scratch."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir, diff, rows_of_spark
from tablestage.jobs import incremental, project_run, receipts
from tablestage.jobs.common import SHOP_PROJECT, params
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir
from tablestage.plans.deploy import project_root, run_project


def test_refresh_follows_lines_moved_to_another_day(spark, tmp_path):
    """Made-up corrections move lines of one day to another, one of them the only line of its day."""
    source = data_dir("sf0.001")
    base = spark.read.parquet(f"{source}/shop_receipts.parquet").limit(6)
    since = dt.datetime(2025, 7, 1)

    def version(first, last, day, arrived):
        rows = base.withColumn("receipt_id", (F.monotonically_increasing_id() + 1).cast("bigint")).withColumn("line_no", F.lit(1).cast("int"))
        at = F.lit(dt.datetime.fromisoformat(day)).cast("timestamp_ntz")
        return rows.where(F.col("receipt_id").between(first, last)).withColumns({
            "store_code": F.lit("ST-0001"), "sold_at": at, "sold_on": F.to_date(at), "amount": F.lit("5.0"),
            "arrived_at": F.lit(dt.datetime.fromisoformat(arrived)).cast("timestamp_ntz"),
        })

    versions = [version(1, 3, "2025-01-01", "2025-01-02"), version(4, 5, "2025-01-05", "2025-01-06"), version(6, 6, "2025-01-09", "2025-01-10"),
                version(1, 1, "2025-01-05", "2025-08-01"), version(6, 6, "2025-01-05", "2025-08-01")]
    rows = versions[0]
    for v in versions[1:]:
        rows = rows.unionByName(v)
    rows.write.parquet(f"{tmp_path}/shop_receipts.parquet")
    spark.read.parquet(f"{source}/step_params.parquet").write.parquet(f"{tmp_path}/step_params.parquet")

    incremental.store_day_late_refresh(spark, str(tmp_path)).collect()
    conformed = receipts.conform_lines(receipts.receipts(spark, str(tmp_path)), "EUR")
    path = fresh_dir(spark, "totals")
    before = receipts.day_totals(receipts.primary_lines(conformed.where(F.col("arrived_at") < F.lit(since))))
    tbl.write_table(before, path, partition_by=["sold_date"])
    incremental.refresh_touched_days(spark, str(tmp_path), path, since)
    stored = tbl.read_raw(spark, path)
    whole = receipts.day_totals(receipts.primary_lines(conformed)).select(stored.columns)
    assert {(str(r.sold_date), r.n_lines) for r in stored.collect()} == {("2025-01-01", 2), ("2025-01-05", 4)}
    assert diff(rows_of_spark(stored), rows_of_spark(whole)) == ""


def test_project_steps_agree_with_the_jobs(spark):
    source, root = data_dir("sf0.001"), fresh_dir(spark, "project")
    project_run.deploy_projects(spark, source, root)
    proot = project_root(root, SHOP_PROJECT)
    run_project(spark, root, SHOP_PROJECT, project_run.step_functions(proot), params(spark, source, SHOP_PROJECT))
    want = receipts.receipts_with_prices(spark, source)
    got = tbl.read_raw(spark, f"{proot}/priced_receipts").select(want.columns)
    assert diff(rows_of_spark(got), rows_of_spark(want)) == ""
    regions = receipts.store_day_master(spark, source).select("store", "sold_date", "region")
    got = tbl.read_raw(spark, f"{proot}/store_day_totals").select(regions.columns)
    assert diff(rows_of_spark(got), rows_of_spark(regions)) == ""
