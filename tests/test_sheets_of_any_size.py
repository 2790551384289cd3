"""Functions over whole sheets, stacks of many layouts and table checksums."""

import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tablestage.jobs import budgets, staging
from tablestage.operators import tables as tbl
from tablestage.operators.steps import fold_sheets
from tablestage.operators.storage import fresh_dir


def test_a_sheet_may_be_cut_in_any_way(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["big", "big", "big", "b", None]), rng.randint(0, 99)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "sheet_idx string, v int")
    partial = lambda rows: pd.DataFrame({"low": [rows["v"].min()], "high": [rows["v"].max()], "n": [len(rows)]})
    merge = lambda s: pd.DataFrame({"low": [s["low"].min()], "high": [s["high"].max()], "n": [s["n"].sum()]})
    finish = lambda s: pd.DataFrame({"width": s["high"] - s["low"], "n": s["n"]})
    values = {k: [v for key, v in rows if (key or "nan") == k] for k in ("big", "b", "nan")}
    want = {(k, max(v) - min(v), len(v)) for k, v in values.items()}
    for parts in (1, 7, 40):
        cut = fold_sheets(df.repartition(parts), partial, merge, finish, "low bigint, high bigint, n bigint", "width bigint, n bigint")
        assert {tuple(r) for r in cut.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stacked_books_match_a_plain_version(spark, scale):
    cells = pq.read_table(f"{data_dir(scale)}/workbook_cells.parquet").to_pylist()
    names, sheets, rows, values = {}, set(), set(), {}
    for c in sorted(cells, key=lambda c: -c["col_idx"]):
        sheet = (c["workbook_id"], c["sheet"])
        sheets.add(sheet)
        name = c["value"].strip().lower()
        if c["row_idx"] == 0 and name not in ("", "sheet_idx"):
            names.setdefault(sheet, {})[name] = c["col_idx"]
    for c in cells:
        sheet = (c["workbook_id"], c["sheet"])
        if c["row_idx"] == 0:
            continue
        rows.add((*sheet, c["row_idx"]))
        name = next((n for n, i in names.get(sheet, {}).items() if i == c["col_idx"]), None)
        if name is None or c["cell_type"] == "e":
            continue
        try:
            number = float(c["value"]) if c["cell_type"] == "n" else None
        except ValueError:
            continue
        kind = c["cell_type"] if c["cell_type"] in "nb" else "s"
        values.setdefault(name, {})[(*sheet, c["row_idx"])] = "whole" if kind == "n" and number == int(number) else kind
    types = lambda kinds: "BIGINT" if kinds == {"whole"} else "DOUBLE" if kinds and kinds <= {"whole", "n"} else "BOOLEAN" if kinds == {"b"} else "STRING"
    want = {(n, types(set(values.get(n, {}).values())), sum(n in s for s in names.values()), len(rows), len(values.get(n, {}))) for s in names.values() for n in s}
    assert {tuple(r) for r in budgets.stack_budget_books(spark, data_dir(scale)).collect()} == want | {("sheet_idx", "STRING", len(sheets), len(rows), len(rows))}


def test_checksums_ignore_order_and_format_but_no_change(spark):
    schema = "a string, b string, c double, d array<int>"
    rows = [("x", None, 1.0, [1]), (None, "x", 1.0, [1]), ("x", None, 1.0, [1]), ("", "\\N", None, None)]
    df = spark.createDataFrame(rows, schema)
    assert tbl.checksum(df) == tbl.checksum(spark.createDataFrame(rows[::-1], schema).repartition(3))
    path = fresh_dir(spark, "checked")
    tbl.write_table(df, path, format="tsv")
    assert tbl.checksum(tbl.read_raw(spark, path)) == tbl.checksum(df)
    for changed in ([*rows[:3], (None, "\\N", None, None)], rows[:3], [rows[0], rows[0], *rows[2:]], [*rows, rows[0]]):
        assert tbl.checksum(spark.createDataFrame(changed, schema)) != tbl.checksum(df)
    assert tbl.checksum(df.where("false")) == (0, 0, 0)


def test_format_migration_keeps_rows_and_kinds(spark):
    got = {r.entry_name: r for r in staging.catalog_format_migration(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(staging.RAW_ENTRIES)
    assert all(r.same_rows and r.n_before == r.n_after > 0 for r in got.values())
    assert {n for n, r in got.items() if r.kind == "sheets"} == {"budget_books"}
