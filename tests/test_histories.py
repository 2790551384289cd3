"""Profiles and column types that grow with the deliveries, against versions that look at all rows each time."""

import pytest

from compare import data_dir, duck
from tablestage.jobs import histories


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_history_matches_exact_counts(spark, scale):
    con = duck(data_dir(scale))
    got = {(r.column_name, r.arrival_month): r for r in histories.receipts_profile_history(spark, data_dir(scale)).collect()}
    months = [m for (m,) in con.sql("SELECT DISTINCT date_trunc('month', arrived_at)::DATE FROM shop_receipts").fetchall()]
    columns = [c for c in con.sql("SELECT * FROM shop_receipts").columns if c not in histories.NESTED_COLUMNS]
    assert set(got) == {(c, m) for c in columns for m in months}
    for c in columns:
        value = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "disc_rate" else c
        exact = f"SELECT count(*), count(*) - count({value}), count(DISTINCT {value}) FROM shop_receipts WHERE date_trunc('month', arrived_at)::DATE"
        for m in months:
            r = got[c, m]
            n, missing, distinct = con.execute(f"{exact} = ?", [m]).fetchone()
            so_far = con.execute(f"{exact} <= ?", [m]).fetchone()[2]
            assert (r.n_rows, r.n_missing) == (n, missing)
            assert r.n_distinct == pytest.approx(distinct, rel=0.05 if distinct > 10 else 0)
            assert r.n_distinct_so_far == pytest.approx(so_far, rel=0.05 if so_far > 10 else 0)


def test_types_follow_the_deliveries(spark, tmp_path):
    # Made-up deliveries of one entry whose amounts widen and whose columns change places.
    files = [(1, "2025-01-02", ["id,amount", "1,5", "2,"]), (2, "2025-03-01", ["amount,id", "2.5,3"]), (3, "2025-08-01", ["id,amount,day", "x,7,2025-01-01"]), (4, "2025-08-01", ["id,day", "9,"])]
    rows = [(f, "till_exports", f"f{f}", i + 1, line, day) for f, day, lines in files for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_id bigint, entry_name string, file_path string, line_no int, line string, day string")
    lines.selectExpr("* except (day)", "cast(day as timestamp_ntz) as arrived_at").write.parquet(f"{tmp_path}/source_lines.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/catalog_entries.parquet").write.parquet(f"{tmp_path}/catalog_entries.parquet")
    got = {(r.file_id, r.column_name): (r.own_type, r.type_before, r.type_after) for r in histories.delivery_column_types(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "id"): ("INT", None, "INT"), (1, "amount"): ("INT", None, "INT"),
        (2, "id"): ("INT", "INT", "INT"), (2, "amount"): ("DOUBLE", "INT", "DOUBLE"),
        (3, "id"): ("STRING", "INT", "STRING"), (3, "amount"): ("INT", "DOUBLE", "DOUBLE"), (3, "day"): ("DATE", None, "DATE"),
        (4, "id"): ("INT", "STRING", "STRING"), (4, "day"): (None, "DATE", "DATE"),
    }


def test_the_last_type_is_that_of_all_deliveries(spark):
    rows = histories.delivery_column_types(spark, data_dir("sf0.01")).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.file_id)):
        assert r.type_before == last.get((r.entry_name, r.column_name))
        last[r.entry_name, r.column_name] = r.type_after
    assert {e for e, _ in last} == set(histories.HEADER_ENTRIES)
