import pytest
from pyspark.sql import functions as F

from tablestage.operators.ranking import row_number_within
from tablestage.sources.lines import split_cells


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ranks_of_a_large_table_with_payload(spark, coalesce):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = spark.range(1_000_000).select(
            (F.col("id") % 3).alias("key"), F.floor(F.col("id") / 3).alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
        )
        ranked = row_number_within(rows.orderBy("payload"), ["key"], [F.col("at")], "rank")
        assert ranked.where("rank <> at + 1").count() == 0 and ranked.count() == 1_000_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_many_quoted_cells_in_one_line(spark):
    cells = [f'"a,{i}"' if i % 2 else f"b{i}" for i in range(20_000)]
    lines = spark.createDataFrame([(",".join(cells),), ('x,"y ""q"", z",',), ("",)], "line string")
    got = [r[0] for r in lines.select(split_cells("line", ",")).collect()]
    assert got == [cells, ["x", '"y ""q"", z"', ""], [""]]
