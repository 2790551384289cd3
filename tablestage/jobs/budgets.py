"""Jobs over budget sheet sets and workbooks.

Budget workbooks hold one sheet per month; the stored form is a sheet set,
one table tagged by ``sheet_idx``. These jobs stack, split, store, read
back and transform sheet sets with the library's sheet operators.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import q
from tablestage.jobs.common import SHOP_PROJECT, params, table
from tablestage.operators import tables as tbl
from tablestage.operators.sheets import SHEET_KEY, sheet_key_text, sheet_keys, split_sheets, stack_sheets, stringify_nulls
from tablestage.operators.ranking import row_number_within
from tablestage.operators.steps import fold_sheets, run_step, sheet_outputs
from tablestage.operators.storage import fresh_dir
from tablestage.sources.workbooks import every_column, scan_workbooks, schema_drift, sheet_inventory, stack_every_column
from tablestage.sources.xlsx import cells_of_files

BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("booked_on", T.DateType()),
    ]
)
BUDGET_COLUMNS = ["id", "name", "amount", "note", "booked_on"]


def budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "budget_sheets")


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "workbook_cells")


def read_budget_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every budget workbook as one table tagged by sheet name, in the budget schema."""
    return scan_workbooks(workbook_cells(spark, data_dir), BUDGET_SCHEMA)


def load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of the current workbook files, stored as one sheet set; unreadable files are listed in a table.

    Of a path delivered several times only the last delivery counts, also when that is no complete workbook.
    """
    files = table(spark, data_dir, "workbook_files")
    last = files.groupBy("file_path").agg(F.max(F.struct("arrived_at", "file_id")).file_id.alias("file_id"))
    root = fresh_dir(spark, "workbook_files")
    tbl.write_table(cells_of_files(files.join(last.select("file_id"), "file_id", "left_semi")), f"{root}/cells")
    cells = tbl.read_raw(spark, f"{root}/cells")
    tbl.write_table(cells.where(~F.col("readable")).select("file_path"), f"{root}/unreadable")
    tbl.write_table(scan_workbooks(cells.where("readable"), BUDGET_SCHEMA), f"{root}/sheets", kind="sheets")
    return tbl.read_raw(spark, f"{root}/sheets")


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, data rows, cells and error cells of every workbook sheet."""
    return sheet_inventory(workbook_cells(spark, data_dir))


def workbook_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each sheet lacks compared with the other sheets of its workbook."""
    return schema_drift(workbook_cells(spark, data_dir))


def stacked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three differently shaped tables stacked into one sheet set, reconciling names and types."""
    r = table(spark, data_dir, "shop_receipts").select(
        F.col("receipt_id").alias("id"), F.col("line_no").alias("n"), F.col("amount").alias("amount_text"), "note"
    )
    b = budget_sheets(spark, data_dir).select("id", "amount", "name", "note", "sheet_idx")
    f = table(spark, data_dir, "flower_samples").select(
        F.col("sample_id").alias("ID"), F.col("petal_length").alias("n"), F.col("species").alias("name")
    )
    return stack_sheets({"receipts": r, "budget": b, "flowers": f})


def budget_sheet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sheet keys of the budget sheet set as text."""
    return sheet_keys(budget_sheets(spark, data_dir))


def budget_stringified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget sheet set with null text replaced by 'nan'; numbers and dates keep their nulls."""
    return stringify_nulls(budget_sheets(spark, data_dir))


def split_budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget sheet set split into one stored table per sheet key, read back as one table.

    The split is a single partitioned write: each key's rows land in their
    own folder, which is one output table per key, without a pass per key.
    """
    df = budget_sheets(spark, data_dir)
    keyed = df.select(sheet_key_text(df).alias("sheet_key"), *BUDGET_COLUMNS)
    path = fresh_dir(spark, "split_sheets")
    tbl.write_table(keyed, path, kind="sheets", key="sheet_key")
    return tbl.read_raw(spark, path).select("sheet_key", *BUDGET_COLUMNS)


def split_budget_parts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The budget sheet set as a dict of lazy per-sheet DataFrames (only keys reach the driver)."""
    return split_sheets(budget_sheets(spark, data_dir))


def store_budget_sheet_set(spark: SparkSession, data_dir: str) -> str:
    path = fresh_dir(spark, "budget_sheets")
    tbl.write_table(budget_sheets(spark, data_dir), path, kind="sheets")
    return path


def read_jan_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the budget sheet set, read it back in its recorded shape, and return sheet 'jan'.

    The read names only the wanted sheet, so only that sheet's files are scanned.
    """
    path = store_budget_sheet_set(spark, data_dir)
    df = tbl.read_table(spark, path, sheets=["jan"])
    return df.drop(SHEET_KEY).select(BUDGET_COLUMNS)


def rank_budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ranked by amount within each sheet, ties by id; rows without a number get no rank.

    The ranking does not gather a sheet in one task: rows are range-partitioned
    on (sheet, amount, id), numbered per slice and shifted by earlier slices'
    counts (``row_number_within``), so the largest sheet spreads over many tasks.
    """
    df = budget_sheets(spark, data_dir)
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    keyed = df.select(sheet_key_text(df).alias("sheet_key"), "id", "amount", valid.alias("valid"))
    ranked = row_number_within(keyed.where("valid"), ["sheet_key"], [F.col("amount").desc(), F.col("id").asc()], "rank")
    unranked = keyed.where(~F.col("valid")).withColumn("rank", F.lit(None).cast("bigint"))
    out = ranked.unionByName(unranked)
    return out.select("sheet_key", "id", "amount", F.col("rank").cast("int").alias("rank_in_sheet"))


def sheet_shares(df: DataFrame) -> DataFrame:
    """Each row's share of its sheet's total of valid amounts."""
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    totals = df.groupBy(SHEET_KEY).agg(F.sum(F.when(valid, F.col("amount"))).alias("total"))
    joined = df.join(totals, SHEET_KEY, "left")
    share = F.when(valid & (F.col("total") != 0), F.col("amount") / F.col("total"))
    return joined.select(SHEET_KEY, "id", "amount", share.alias("share"))


def refresh_sheet_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a stored sheet set, compute shares of each sheet's total, store the result as a sheet set.

    The per-sheet totals are a grouped aggregation (partial sums before the
    shuffle) joined back on the key, so a large sheet spreads over many tasks.
    """
    src = store_budget_sheet_set(spark, data_dir)
    df = tbl.read_table(spark, src)
    out_path = fresh_dir(spark, "budget_shares")
    tbl.write_table(sheet_shares(df), out_path, kind="sheets")
    return tbl.read_raw(spark, out_path).select(SHEET_KEY, "id", "amount", "share")


def big_sheet_summary(df: DataFrame, min_amount: float) -> DataFrame:
    """Per sheet: rows, rows with amount >= min_amount, their total, and the latest booking date."""
    amt = F.col("amount")
    big = amt.isNotNull() & ~F.isnan(amt) & (amt >= F.lit(float(min_amount)))
    return df.groupBy(SHEET_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(big).cast("bigint").alias("n_big"),
        F.coalesce(F.sum(F.when(big, amt)), F.lit(0.0)).alias("big_total"),
        F.max("booked_on").alias("last_booked"),
    )


def summarise_budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-sheet function with params:min_amount applied to a stored sheet set, stored as a sheet set.

    The summary is expressed with Spark aggregates, which combine partial
    results per sheet, so the hot sheet is not one task's burden.
    """
    min_amount = params(spark, data_dir, SHOP_PROJECT).get("min_amount", 100.0)
    src = store_budget_sheet_set(spark, data_dir)
    df = tbl.read_raw(spark, src)
    keyed = df.withColumn(SHEET_KEY, sheet_key_text(df))
    out_path = fresh_dir(spark, "budget_summary")
    tbl.write_table(big_sheet_summary(keyed, min_amount), out_path, kind="sheets")
    return tbl.read_raw(spark, out_path).select(SHEET_KEY, "n_rows", "n_big", "big_total", "last_booked")


# The spread and the trend of a sheet's amounts, as a function in three steps (see ``fold_sheets``). A state holds the
# number of rows, the means of amount and day, and the sums of squares and products around them.
TREND_STATE = "n bigint, amount double, day double, aa double, dd double, ad double, first double, last double"


def amount_state(rows: pd.DataFrame) -> pd.DataFrame:
    usable = rows[np.isfinite(rows["amount"].astype(float)) & rows["booked_on"].notna()]
    amount = usable["amount"].astype(float)
    day = (pd.to_datetime(usable["booked_on"]) - pd.Timestamp("1970-01-01")).dt.days.astype(float)
    n, a, d = len(usable), amount.mean() if len(usable) else 0.0, day.mean() if len(usable) else 0.0
    squares = ((amount - a) ** 2).sum(), ((day - d) ** 2).sum(), ((amount - a) * (day - d)).sum()
    return pd.DataFrame([(n, a, d, *squares, day.min(), day.max())], columns=TREND_STATE.replace(",", "").split()[::2])


def merge_amount_states(states: pd.DataFrame) -> pd.DataFrame:
    n = states["n"].sum()
    a, d = ((states["n"] * states[c]).sum() / max(n, 1) for c in ("amount", "day"))
    off_a, off_d = states["amount"] - a, states["day"] - d
    sums = [(states[c] + states["n"] * x * y).sum() for c, x, y in (("aa", off_a, off_a), ("dd", off_d, off_d), ("ad", off_a, off_d))]
    return pd.DataFrame([(n, a, d, *sums, states["first"].min(), states["last"].max())], columns=states.columns[: len(TREND_STATE.split(","))])


def amount_trend(state: pd.DataFrame) -> pd.DataFrame:
    s = state.iloc[0]
    n = int(s["n"])
    stddev = np.sqrt(s["aa"] / (n - 1)) if n > 1 else None
    slope = s["ad"] / s["dd"] if n and s["first"] < s["last"] else None
    return pd.DataFrame({"n": [n], "mean": [s["amount"] if n else None], "stddev": [stddev], "slope": [slope]})


def sheet_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and trend of every budget sheet's amounts, by a function that may see a sheet in pieces."""
    path = store_budget_sheet_set(spark, data_dir)
    sheets = tbl.read_raw(spark, path).select(SHEET_KEY, "amount", "booked_on")
    schema = "n bigint, mean double, stddev double, slope double"
    found = fold_sheets(sheets, amount_state, merge_amount_states, amount_trend, TREND_STATE, schema)
    return found.withColumnRenamed(SHEET_KEY, "sheet_key")


def stack_budget_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack all sheets of all workbooks with every column into one stored sheet set; a row for each of its columns."""
    cells = workbook_cells(spark, data_dir)
    columns = every_column(cells)
    path = fresh_dir(spark, "stacked_books")
    rec = tbl.write_table(stack_every_column(cells, columns), path, kind="sheets")
    stack = tbl.read_raw(spark, path)
    filled = stack.agg(*[F.count(q(f.name)) for f in rec.schema.fields]).first()
    n_sheets = {**{c.name: c.n_sheets for c in columns}, SHEET_KEY: cells.select("workbook_id", "sheet").distinct().count()}
    rows = [(f.name, f.dataType.simpleString().upper(), n_sheets[f.name], rec.n_rows, n) for f, n in zip(rec.schema.fields, filled)]
    return spark.createDataFrame(rows, "column_name string, data_type string, n_sheets bigint, n_rows bigint, n_filled bigint")


@sheet_outputs("big_budget")
def split_big_budget(budget: DataFrame, min_amount: float):
    """Two outputs: the rows with amount >= min_amount (a sheet set) and row counts per sheet."""
    amt = F.col("amount")
    big = budget.where(amt.isNotNull() & ~F.isnan(amt) & (amt >= F.lit(float(min_amount))))
    counts = budget.groupBy(SHEET_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return big, counts


def run_budget_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-output step on the stored budget sheet set and report what was stored."""
    root = fresh_dir(spark, "step_run")
    tbl.write_table(budget_sheets(spark, data_dir), f"{root}/budget_sheets", kind="sheets")
    p = params(spark, data_dir, SHOP_PROJECT)
    report = run_step(spark, root, split_big_budget, ["budget_sheets", "params:min_amount"], ["big_budget", "sheet_counts"], p)
    return spark.createDataFrame(report, "output_name string, kind string, n_rows bigint")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store flower samples at a path, overwrite with the budget sheets, and read back the second."""
    path = fresh_dir(spark, "overwrite")
    tbl.write_table(table(spark, data_dir, "flower_samples"), path)
    tbl.write_table(budget_sheets(spark, data_dir), path)
    return tbl.read_raw(spark, path)


def convert_budget_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the budget sheets as Parquet, convert to TSV, then to ORC, and read the ORC copy."""
    root = fresh_dir(spark, "convert")
    tbl.write_table(budget_sheets(spark, data_dir), f"{root}/parquet", format="parquet")
    tbl.convert_format(spark, f"{root}/parquet", f"{root}/tsv", "tsv")
    tbl.convert_format(spark, f"{root}/tsv", f"{root}/orc", "orc")
    return tbl.read_raw(spark, f"{root}/orc")


def budget_vs_actual_months(totals: DataFrame, budget: DataFrame) -> DataFrame:
    """Budgeted amounts against actual gross per calendar month.

    Budget rows are deduplicated by id (repeated rows are copies) and placed
    in the month of their booking date; actuals are store-day gross summed
    per month. Months present on either side appear once.
    """
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    b = (
        budget.groupBy("id").agg(F.first("amount", ignorenulls=True).alias("amount"), F.first("booked_on", ignorenulls=True).alias("booked_on"))
        .where(F.col("booked_on").isNotNull())
        .select(F.trunc("booked_on", "month").alias("month"), F.when(valid, F.col("amount")).alias("amount"))
        .groupBy("month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("budget"), F.count(F.lit(1)).cast("bigint").alias("n_budget_rows"))
    )
    actual = totals.groupBy(F.trunc("sold_date", "month").alias("month")).agg(
        F.sum("gross").alias("actual"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )
    out = b.join(actual, "month", "full")
    return out.select(
        "month",
        F.coalesce("budget", F.lit(0.0)).alias("budget"),
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
        (F.coalesce("actual", F.lit(0.0)) - F.coalesce("budget", F.lit(0.0))).alias("gap"),
        F.coalesce("n_budget_rows", F.lit(0)).cast("bigint").alias("n_budget_rows"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def monthly_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget sheets compared with actual store-day totals of the primary receipts per month."""
    from tablestage.jobs.receipts import day_totals, receipts_primary

    return budget_vs_actual_months(day_totals(receipts_primary(spark, data_dir)), budget_sheets(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

SHEET_KEYS_SQL = "SELECT DISTINCT COALESCE(sheet_idx, 'nan') AS sheet_key FROM budget_sheets"

STRINGIFIED_BUDGET_SQL = """
SELECT id, COALESCE(name, 'nan') AS name, amount, COALESCE(note, 'nan') AS note, booked_on,
       COALESCE(sheet_idx, 'nan') AS sheet_idx FROM budget_sheets
"""

SPLIT_SHEETS_SQL = "SELECT COALESCE(sheet_idx, 'nan') AS sheet_key, id, name, amount, note, booked_on FROM budget_sheets"

JAN_SHEET_SQL = """
SELECT id, COALESCE(name, 'nan') AS name, amount, COALESCE(note, 'nan') AS note, booked_on
FROM budget_sheets WHERE sheet_idx = 'jan'
"""

RANKED_SHEETS_SQL = """
SELECT COALESCE(sheet_idx, 'nan') AS sheet_key, id, amount,
       CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN
         CAST(row_number() OVER (PARTITION BY COALESCE(sheet_idx, 'nan'), amount IS NOT NULL AND NOT isnan(amount)
                                 ORDER BY amount DESC, id) AS INTEGER) END AS rank_in_sheet
FROM budget_sheets
"""

SHEET_SHARES_SQL = """
WITH b AS (SELECT COALESCE(sheet_idx, 'nan') AS sheet_idx, id, amount FROM budget_sheets),
t AS (SELECT sheet_idx, sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS total FROM b GROUP BY 1)
SELECT b.sheet_idx, id, amount,
       CASE WHEN amount IS NOT NULL AND NOT isnan(amount) AND total <> 0 THEN amount / total END AS share
FROM b JOIN t USING (sheet_idx)
"""

SHEET_SUMMARY_SQL = """
SELECT COALESCE(sheet_idx, 'nan') AS sheet_idx, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE amount >= 100.0 AND NOT isnan(amount))::BIGINT AS n_big,
       COALESCE(sum(amount) FILTER (WHERE amount >= 100.0 AND NOT isnan(amount)), 0.0) AS big_total,
       max(booked_on) AS last_booked
FROM budget_sheets GROUP BY 1
"""

BUDGET_ROWS_SQL = "SELECT * FROM budget_sheets"

STACKED_TABLES_SQL = """
SELECT receipt_id AS id, CAST(line_no AS DOUBLE) AS n, amount AS amount_text, note, NULL::DOUBLE AS amount,
       NULL::VARCHAR AS name, 'receipts' AS sheet_idx FROM shop_receipts
UNION ALL
SELECT id, NULL, NULL, note, amount, name, 'budget' FROM budget_sheets
UNION ALL
SELECT sample_id, petal_length, NULL, NULL, NULL, species, 'flowers' FROM flower_samples
"""

WORKBOOK_INVENTORY_SQL = """
SELECT workbook_id, sheet, count(*) FILTER (WHERE row_idx = 0)::BIGINT AS n_cols,
       count(DISTINCT row_idx) FILTER (WHERE row_idx >= 1)::BIGINT AS n_rows,
       count(*) FILTER (WHERE row_idx >= 1)::BIGINT AS n_cells,
       count(*) FILTER (WHERE cell_type = 'e')::BIGINT AS n_errors
FROM workbook_cells GROUP BY 1, 2
"""


def scan_catalog_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget rows delivered as CSV, Parquet, JSON and ORC files, each loaded through a catalog entry.

    One row per budget row and format, tagged with the entry's format; a
    reader is chosen from the entry's format and load options.
    """
    from tablestage.sources.catalog import scan_catalog

    root = fresh_dir(spark, "catalog_formats")
    rows = budget_sheets(spark, data_dir)
    ddl = "id BIGINT, name STRING, amount DOUBLE, note STRING, booked_on DATE, sheet_idx STRING"
    catalog = {}
    for fmt in ("csv", "parquet", "json", "orc"):
        writer = rows.write.mode("errorifexists")
        if fmt == "csv":
            writer = writer.options(header="true", nullValue="\\N", emptyValue='""', ignoreLeadingWhiteSpace="false",
                                    ignoreTrailingWhiteSpace="false")
        writer.format(fmt).save(f"{root}/{fmt}")
        args = {"header": "true", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"} if fmt == "csv" else {}
        catalog[f"budget_{fmt}"] = {"entry_name": f"budget_{fmt}", "file_format": fmt.upper() if fmt == "csv" else fmt,
                                    "filepath": f"{fmt}/*", "load_args": args, "schema_ddl": ddl}
    parts = [scan_catalog(spark, catalog, name, base=root).select(BUDGET_COLUMNS + ["sheet_idx"]).withColumn("format", F.lit(name[7:]))
             for name in catalog]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

SHEET_TREND_SQL = """
WITH r AS (
  SELECT coalesce(sheet_idx, 'nan') AS sheet_key, amount AS a, booked_on - DATE '1970-01-01' AS d,
         (amount IS NOT NULL AND isfinite(amount) AND booked_on IS NOT NULL) AS ok
  FROM budget_sheets
)
SELECT sheet_key, count(*) FILTER (ok)::BIGINT AS n, avg(a) FILTER (ok) AS mean,
       CASE WHEN count(*) FILTER (ok) > 1 THEN stddev_samp(a) FILTER (ok) END AS stddev,
       CASE WHEN count(DISTINCT d) FILTER (ok) > 1 THEN regr_slope(a, d) FILTER (ok) END AS slope
FROM r GROUP BY sheet_key
"""
