"""Operators on small hand-made rows, including odd ones (nulls, NaN, repeats, awkward text)."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.columns import conform_schema, null_profile
from tablestage.functions.parsing import canonical_store, parse_double, parse_int, whole_number
from tablestage.operators import tables as tbl
from tablestage.operators.sheets import sheet_keys, split_sheets, stack_sheets, stringify_nulls
from tablestage.operators.steps import BindingError, apply_step, map_pandas, map_sheets
from tablestage.operators.storage import fresh_dir
from tablestage.sources.lines import cell_values, current_lines


def test_number_rules(spark):
    texts = [" 12.50 ", "1.2500e+01", "12,50", "NaN", "-infinity", "Infinity", "", None, "one", "+5", "99999999999", "1e1", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(parse_double("s").alias("d"), parse_int("s").alias("i"), whole_number(parse_double("s")).alias("w")).collect()
    d = [r.d for r in rows]
    assert d[0] == d[1] == 12.5
    assert d[2] is None and d[5] == float("inf") and d[4] == float("-inf") and d[3] != d[3]
    assert d[6] is None and d[7] is None and d[8] is None and d[12] is None
    assert [r.i for r in rows][9] == 5 and rows[10].i is None and rows[11].i is None
    assert rows[11].w == 10 and rows[10].w is None


def test_canonical_store(spark):
    df = spark.createDataFrame([(" st-0004",), ("ST0129",), ("ST-0005 ",), (None,)], "s string")
    assert [r[0] for r in df.select(canonical_store("s")).collect()] == ["ST-0004", "ST-0129", "ST-0005", None]


def test_cell_values_quotes_and_nulls(spark):
    df = spark.createDataFrame([('a,"b,c",,"x""y","",',)], "line string")
    cells = df.select(cell_values("line", ",").alias("c")).first().c
    assert cells == ["a", "b,c", None, 'x"y', "", None]


def test_current_delivery_wins_latest_then_larger_id(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "p", 1, "old", t1), (2, "p", 1, "new", t2), (3, "q", 1, "a", t1), (4, "q", 1, "b", t1)]
    df = spark.createDataFrame(rows, "file_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz")
    got = {r.file_path: r.line for r in current_lines(df).collect()}
    assert got == {"p": "new", "q": "b"}


def test_stack_sheets_reconciles_names_and_types(spark):
    a = spark.createDataFrame([(1, "x")], "ID int, v string")
    b = spark.createDataFrame([(2.5, 7, "old")], "id double, v int, sheet_idx string")
    out = stack_sheets({"a": a, "b": b})
    assert out.columns == ["ID", "v", "sheet_idx"]
    assert dict(out.dtypes) == {"ID": "double", "v": "string", "sheet_idx": "string"}
    assert sorted(out.collect()) == sorted([(1.0, "x", "a"), (2.5, "7", "b")])
    with pytest.raises(ValueError):
        stack_sheets({"": a})


def test_sheet_keys_and_split(spark):
    df = spark.createDataFrame([(1, "01"), (2, "1"), (3, None), (4, "nan"), (5, " feb"), (5, " feb")], "id int, sheet_idx string")
    assert sorted(r.sheet_key for r in sheet_keys(df).collect()) == [" feb", "01", "1", "nan"]
    parts = split_sheets(df)
    assert sorted(r.id for r in parts["nan"].collect()) == [3, 4]
    assert parts[" feb"].count() == 2 and "sheet_idx" not in parts["01"].columns


def test_stringify_nulls_only_text(spark):
    df = spark.createDataFrame([(None, None, float("nan"), "")], "a string, b double, c double, d string")
    r = stringify_nulls(df).first()
    assert r.a == "nan" and r.b is None and r.c != r.c and r.d == ""


def test_write_table_overwrite_and_refuse_self(spark):
    path = fresh_dir(spark, "t")
    tbl.write_table(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    tbl.write_table(spark.createDataFrame([(2.5,), (None,)], "z double"), path)
    back = tbl.read_raw(spark, path)
    assert back.columns == ["z"] and back.count() == 2
    with pytest.raises(tbl.TableError):
        tbl.write_table(back.where(F.col("z") > 0), path)
    assert tbl.read_raw(spark, path).count() == 2


def test_sheet_set_keys_survive_storage(spark):
    path = fresh_dir(spark, "sheets")
    df = spark.createDataFrame([(1, "01"), (2, "1"), (3, " feb"), (4, None)], "id int, sheet_idx string")
    tbl.write_table(df, path, kind="sheets")
    got = sorted((r.id, r.sheet_idx) for r in tbl.read_table(spark, path).collect())
    assert got == [(1, "01"), (2, "1"), (3, " feb"), (4, "nan")]
    assert [r.id for r in tbl.read_table(spark, path, sheets=["01"]).collect()] == [1]


def test_same_rows_compares_multisets(spark):
    a = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "x int, y string")
    same = spark.createDataFrame([(2, "b"), (None, None), (1, "a"), (1, "a")], "x int, y string")
    fewer = spark.createDataFrame([(1, "a"), (None, None), (2, "b"), (2, "b")], "x int, y string")
    assert tbl.same_rows(a, same)
    assert not tbl.same_rows(a, fewer)
    assert not tbl.same_rows(a, a.limit(3))


def test_partitioned_write_with_a_hot_value_and_partition_overwrite(spark):
    path = fresh_dir(spark, "parted")
    # One day holds most rows; another day has a null partition value.
    rows = [(i, "2024-01-01" if i % 4 else f"2024-01-0{2 + i % 3}", float(i)) for i in range(400)] + [(999, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, day string, v double")
    rec = tbl.write_table(df, path, partition_by=["day"])
    assert rec.n_rows == 401
    assert sorted(tuple(r) for r in tbl.read_raw(spark, path).collect()) == sorted(rows, key=lambda r: r)
    change = spark.createDataFrame([(1000, "2024-01-02", 5.0), (1001, None, 6.0)], "id int, day string, v double")
    rec = tbl.overwrite_partitions(change, path)
    expect = [r for r in rows if r[1] not in ("2024-01-02", None)] + [(1000, "2024-01-02", 5.0), (1001, None, 6.0)]
    back = sorted(tuple(r) for r in tbl.read_raw(spark, path).collect())
    assert back == sorted(expect) and rec.n_rows == len(expect)


ODD_TEXT = ["tab\there", 'quote " in', "line\nbreak", "crlf\r\nx", "cr\ronly", "trailing\\", "", "  padded  ", "ünïcødé ✓", "\\N"]


def test_tsv_round_trip_keeps_odd_values(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("d", T.DoubleType()),
            T.StructField("m", T.DecimalType(12, 2)),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("a", T.ArrayType(T.StringType())),
            T.StructField("mp", T.MapType(T.StringType(), T.StringType())),
            T.StructField("st", T.StructType([T.StructField("k", T.StringType()), T.StructField("b", T.BooleanType())])),
        ]
    )
    rows = [
        (t, float("nan") if i == 0 else i / 3, decimal.Decimal("12.34"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
         [None, "x"] if i % 2 else [], {"k": None} if i % 2 else {}, (None, True) if i % 2 else None)
        for i, t in enumerate(ODD_TEXT)
    ] + [(None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    path = fresh_dir(spark, "tsv")
    tbl.write_table(df, path, format="tsv")
    back = tbl.read_raw(spark, path)
    assert back.schema == tbl._plain_schema(schema)
    expect = [tuple(None if (j == 0 and v == "\\N") else v for j, v in enumerate(r)) for r in df.collect()]

    def key(r):
        return repr([("nan" if isinstance(v, float) and v != v else v) for v in r])

    assert sorted(map(key, back.collect())) == sorted(map(key, expect))


def test_write_tsv_files_round_trip(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("day", T.DateType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    )
    rows = [(t, i, dt.date(2024, 2, 29), ["a\tb", None] if i % 2 else []) for i, t in enumerate(ODD_TEXT)]
    rows += [(None, None, None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    path = fresh_dir(spark, "tsv_files")
    tbl.write_tsv(df, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    back = tbl.read_tsv_files(spark, path, schema)
    expect = [tuple(None if (j == 0 and v == "\\N") else v for j, v in enumerate(r)) for r in df.collect()]
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(r)) for r in expect)


def test_conform_schema_counts_discards(spark):
    df = spark.createDataFrame([("5", "1.5"), (" 7 ", "x"), (None, ""), ("1.5", "NaN")], "q string, a string")
    target = T.StructType([T.StructField("q", T.IntegerType()), T.StructField("a", T.DoubleType())])
    rows = conform_schema(df, target, discard_column="n").collect()
    assert [r.q for r in rows] == [5, 7, None, None]
    assert [r.n for r in rows] == [0, 1, 1, 1]


def test_null_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), "", []), (None, None, None), (1.0, "a", ["x"])], "d double, s string, a array<string>")
    got = {r.column_name: (r.position, r.has_null, r.n_missing) for r in null_profile(df).collect()}
    assert got == {"d": (1, True, 2), "s": (2, True, 1), "a": (3, True, 1)}


def test_apply_step_binding(spark):
    df = spark.createDataFrame([(1,), (5,)], "x int")
    out = apply_step(lambda t, m, p: (t.where(F.col("x") >= m), len(p)), ["t", "params:m", "parameters"], ["big", "n"],
                     {"t": df}, {"m": 3, "other": None})
    assert out["big"].count() == 1 and out["n"] == 2
    with pytest.raises(BindingError):
        apply_step(lambda t: t, ["missing"], ["o"], {"t": df})
    with pytest.raises(BindingError):
        apply_step(lambda t, v: t, ["t", "my_params:m"], ["o"], {"t": df}, {"m": 1})
    assert apply_step(lambda t, v: t, ["t", "my_params:m"], ["o"], {"t": df}, {"m": 1}, lenient_params=True)["o"] is df
    assert apply_step(lambda t: None, ["t"], [], {"t": df}) == {}


def test_map_pandas_does_not_depend_on_batches(spark):
    df = spark.createDataFrame([(i, "a\r\nb" * (i % 3)) for i in range(50)], "i int, s string")

    def f(pdf):
        return pdf.assign(n=pdf["s"].str.len())

    results = []
    for size in ("1", "7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        results.append(sorted(map_pandas(df, f, "i int, s string, n long").collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1] == results[2]


def test_map_sheets_sees_whole_sheets(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "x int, sheet_idx string")

    def f(pdf):
        return pdf.groupby("sheet_idx", as_index=False).agg(n=("x", "count"))

    got = sorted((r.sheet_idx, r.n) for r in map_sheets(df, f, "sheet_idx string, n long").collect())
    assert got == [("a", 2), ("nan", 1)]
