"""Taking deliveries back leaves the tables as if they had never come; pairs of products are right for any slicing."""

from pyspark.sql import functions as F

from compare import data_dir, diff, rows_of_spark
from tablestage.jobs import baskets, retraction
from tablestage.jobs.receipts import primary_lines, receipts_intermediate
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir


def test_tables_equal_those_built_without_the_faulty_rows(spark):
    delivered = receipts_intermediate(spark, data_dir("odd"))
    lines, totals = fresh_dir(spark, "lines"), fresh_dir(spark, "totals")
    retraction.store_by_day(primary_lines(delivered), lines, totals)
    before = {path: set(tbl.read_record(spark, path).folders) for path in (lines, totals)}
    span = retraction.FAULTY_SINCE, retraction.FAULTY_UNTIL
    touched = {f"sold_date={r.sold_date}" for r in retraction.take_back(delivered, lines, totals, *span).collect()}
    faulty = F.col("arrived_at").between(F.lit(span[0]), F.lit(span[1])) & (F.col("arrived_at") != F.lit(span[1]))
    rest = primary_lines(delivered.where(~faulty))
    stored = tbl.read_raw(spark, lines)
    assert touched and diff(rows_of_spark(stored), rows_of_spark(rest.select(stored.columns))) == ""
    assert diff(rows_of_spark(tbl.read_raw(spark, totals)), rows_of_spark(retraction.line_totals(rest))) == ""
    after = {path: tbl.read_record(spark, path) for path in (lines, totals)}
    assert after[lines].n_rows == rest.count()
    for path, old in before.items():
        assert {f.split("/")[1] for f in old - set(after[path].folders)} == touched & {f.split("/")[1] for f in old}
    assert retraction.take_back(delivered, lines, totals, *span).count() == 0
    assert {path: tbl.read_record(spark, path) for path in (lines, totals)} == after


def test_pairs_of_a_large_receipt_are_counted_in_slices(spark):
    rows = [(1, f"p{i}") for i in range(25)] + [(2, "p1"), (2, "p2"), (3, "p3")]
    held = spark.createDataFrame(rows, "receipt_id bigint, sku string")
    whole, sliced = (rows_of_spark(baskets.product_pairs(held, n)) for n in (1000, 4))
    assert len(whole) == 25 * 24 // 2 and ("p1", "p2", 2) in whole and diff(whole, sliced) == ""
