import datetime as dt

import pytest

from pyspark.sql import functions as F

from tablestage.operators import storage
from tablestage.operators import tables as tbl
from tablestage.sources import delimited, lines
from tablestage.sources.ingest import IngestSources, ingest, ingest_new_deliveries
from tablestage.sources.lines import cell_values, is_blank
from tablestage.sources.workbooks import book_schema


def test_whole_numbers_are_cast_once(spark):
    values = ["+5", "-2147483648", "2147483647", "2147483648", "9223372036854775808", "1.5", "x", " 7", None]
    cells = spark.createDataFrame([("e", v) for v in values], "entry_name string, value string")
    counts = delimited.type_counts(cells, ["entry_name"])
    assert counts.first().asDict() == {"entry_name": "e", "n": 8, "not_int": 5, "not_big": 4, "not_dbl": 2, "not_date": 8, "not_ts": 8}
    assert " as int)" not in counts._jdf.queryExecution().optimizedPlan().toString().lower()


def test_lines_with_and_without_quotes(spark):
    texts = ['a,,\\N,"b"', "a,,\\N,b", '"x,""y""",1', "", " \t", None]
    df = spark.createDataFrame([(x,) for x in texts], "line string")
    got = [tuple(r) for r in df.select(cell_values("line", ",", ("\\N",)), is_blank("line")).collect()]
    cells = [["a", None, None, "b"], ["a", None, None, "b"], ['x,"y"', "1"], [None], [" \t"], None]
    assert got == list(zip(cells, [False, False, False, True, True, None]))


def test_migration_sums_up_the_old_rows_while_it_rewrites_them(spark, monkeypatch):
    path = storage.fresh_dir(spark, "migrated")
    df = spark.createDataFrame([(1, "a", [1]), (1, "a", [1]), (None, None, None)], "n int, t string, l array<int>")
    tbl.write_table(df, path, format="tsv")
    looks, checksum = [], tbl.checksum
    monkeypatch.setattr(tbl, "checksum", lambda rows: looks.append(rows) or checksum(rows))
    assert tbl.migrate_format(spark, path, "parquet") == (3, 3, True, "table")
    assert len(looks) == 1


CATALOG = {n: {"entry_name": n, "file_format": "csv"} for n in ("shop", "till", "quiet")}


def _delivered(spark, deliveries):
    rows = [(e, i, p, n + 1, line, dt.datetime(2025, 1, day)) for e, i, p, day, text in deliveries for n, line in enumerate(text)]
    names = "entry_name string, file_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz"
    return IngestSources(lines=spark.createDataFrame(rows, names))


def _looks_for_deliveries(monkeypatch):
    looks, winners = [], lines.delivery_winners
    monkeypatch.setattr(lines, "delivery_winners", lambda *a: looks.append(a) or winners(*a))
    return looks


def test_current_deliveries_are_found_once_for_all_entries(spark, tmp_path, monkeypatch):
    deliveries = [
        ("shop", 1, "a.csv", 1, ["id,name", "1,x", "2,y"]),
        ("shop", 2, "a.csv", 2, ["name,id", "z,3", ""]),
        ("shop", 3, "b.csv", 1, ["id,name", "4,v", "4,v"]),
        ("shop", None, "c.csv", 1, ["id,name", "5,no id"]),
        ("shop", 4, "d.csv", 1, [" ", "6,no header"]),
        ("till", 5, "a.csv", 1, ["n", "7"]),
    ]
    looks = _looks_for_deliveries(monkeypatch)
    got = ingest(spark, CATALOG, ["shop", "till"], _delivered(spark, deliveries), str(tmp_path))
    assert [(r.entry_name, r.n_rows) for r in got.collect()] == [("shop", 3), ("till", 1)]
    stored = tbl.read_raw(spark, f"{tmp_path}/shop").select("_file_path", "id", "name").collect()
    assert sorted(map(tuple, stored)) == [("a.csv", 3, "z"), ("b.csv", 4, "v"), ("b.csv", 4, "v")]
    assert len(looks) == 1


def test_new_deliveries_are_found_once_for_all_entries(spark, tmp_path, monkeypatch):
    sources = _delivered(spark, [
        ("shop", 1, "a.csv", 1, ["id,name", "1,x", "2,y"]),
        ("shop", 2, "b.csv", 1, ["id,name", "3,z"]),
        ("shop", 3, "a.csv", 5, ["id,name", "4,v", "4,v"]),
        ("shop", 4, "c.csv", 5, ["id,name", "5,u"]),
        ("shop", 5, "c.csv", 6, ["id,name", "6,t"]),
        ("shop", None, "d.csv", 6, ["id,name", "7,no id"]),
        ("till", 6, "a.csv", 1, ["n", "7"]),
        ("till", 7, "b.csv", 5, ["n", "8"]),
        ("quiet", 8, "a.csv", 1, ["n", "9"]),
    ])
    root, since = str(tmp_path), dt.datetime(2025, 1, 4)
    ingest(spark, CATALOG, [*CATALOG], sources, root, until=since)
    looks = _looks_for_deliveries(monkeypatch)
    for _ in range(2):
        got = ingest_new_deliveries(spark, CATALOG, [*CATALOG], sources, root, since)
        assert [tuple(r) for r in got.collect()] == [("shop", 1, 1, 4), ("till", 1, 0, 2), ("quiet", 0, 0, 1)]
        stored = tbl.read_raw(spark, f"{root}/shop").select("_file_path", "id", "name").collect()
        assert sorted(map(tuple, stored)) == [("a.csv", 4, "v"), ("a.csv", 4, "v"), ("b.csv", 3, "z"), ("c.csv", 6, "t")]
    assert len(looks) == 2


@pytest.mark.parametrize("ddl, found", [("id BIGINT, note STRING", ["id", "note"]), ("id BIGINT", ["id", "note"]), (None, ["id", "note"])])
def test_declared_columns_need_no_data_cells(spark, ddl, found):
    cells = [("w", "s", 0, 0, "s", " ID"), ("w", "s", 0, 1, "s", "note"), ("w", "s", 0, 2, "s", None), ("w", "s", 1, 0, "n", "1"), ("w", "s", 1, 1, "s", "x")]
    df = spark.createDataFrame(cells, "workbook_id string, sheet string, row_idx int, col_idx int, cell_type string, value string")
    read = spark.sparkContext.accumulator(0)

    def look(row, value):
        read.add(int(row > 0))
        return value

    watched = df.withColumn("value", F.udf(look, "string")("row_idx", "value"))
    assert book_schema({"schema_ddl": ddl}, watched).names == found
    assert (read.value == 0) == (ddl == "id BIGINT, note STRING")
