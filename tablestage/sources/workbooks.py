"""Spreadsheet workbooks delivered as cell tables, read into one table tagged by sheet.

Workbooks arrive as one row per non-empty cell (workbook, sheet, row, column,
cell type, text). Row 0 of each sheet is its header. Reading a workbook set
against a schema is a join of the cells with their header names followed by
a per-row aggregation, so no workbook or sheet is ever gathered whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN, parse_int, strip_ws
from tablestage.operators.sheets import SHEET_KEY
from tablestage.sources.catalog import entry_schema, resolve_path
from tablestage.sources.xlsx import cells_of_files

# Day zero of spreadsheet serial dates.
SERIAL_DAY_ZERO = "1899-12-30"
ERROR_CELL = "e"
BOOLEAN_CELL = "b"


def header_columns(cells: DataFrame) -> DataFrame:
    """Per (workbook_id, sheet): each header cell's column index and its name trimmed and lower-cased."""
    return cells.where(F.col("row_idx") == 0).select(
        "workbook_id", "sheet", "col_idx", F.lower(strip_ws("value")).alias("header")
    )


def _number(value: Column) -> Column:
    t = strip_ws(value)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def cell_as(value: Column, cell_type: Column, dtype: T.DataType) -> Column:
    """Convert one cell to ``dtype``: errors are null, numbers must look like numbers, booleans are 1/0."""
    ok = cell_type != ERROR_CELL
    if isinstance(dtype, T.StringType):
        out = value
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        # Digits alone convert exactly; a double, which holds 53 bits, is only used for fractions and exponents.
        n = _number(value)
        digits = strip_ws(value).rlike(INTEGER_PATTERN)
        out = F.when(digits, parse_int(value, dtype.simpleString())).when(n == F.floor(n), n.try_cast(dtype))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = _number(value).cast(dtype)
    elif isinstance(dtype, T.DateType):
        n = _number(value)
        out = F.when(n.isNotNull(), F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), F.floor(n).cast("int")))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(strip_ws(value))
        out = (
            F.when(cell_type == BOOLEAN_CELL, F.when(low == "1", True).when(low == "0", False))
            .when(low == "true", True)
            .when(low == "false", False)
        )
    else:
        out = value.try_cast(dtype)
    return F.when(ok, out)


def book_schema(entry: dict[str, Any], cells: DataFrame) -> T.StructType:
    """The entry's declared columns, then every other column that a sheet's header names.

    A column without a declared type is a whole number, a number or a truth value if all of its cells are, else text.
    """
    declared = entry_schema(entry) or T.StructType([])
    known = ["", SHEET_KEY, *[f.name.lower() for f in declared.fields]]
    heads = header_columns(cells).where(~F.col("header").isin(known))
    # With every column declared, the header rows alone tell the schema.
    if declared.fields and heads.isEmpty():
        return declared
    first = heads.groupBy("workbook_id", "sheet", "header").agg(F.min("col_idx").alias("col_idx"))
    data = cells.where((F.col("row_idx") >= 1) & (F.col("cell_type") != ERROR_CELL))
    found = first.join(data, ["workbook_id", "sheet", "col_idx"], "left").groupBy("header").agg(
        F.min("col_idx").alias("position"), F.count("value").alias("n"),
        F.count_if((F.col("cell_type") == "n") & cell_as(F.col("value"), F.col("cell_type"), T.LongType()).isNotNull()).alias("whole"),
        F.count_if((F.col("cell_type") == "n") & _number(F.col("value")).isNotNull()).alias("numbers"),
        F.count_if(F.col("cell_type") == BOOLEAN_CELL).alias("truths"),
    )

    def dtype(r):
        kinds = ((r.whole, T.LongType()), (r.numbers, T.DoubleType()), (r.truths, T.BooleanType()))
        return next((t for n, t in kinds if r.n and n == r.n), T.StringType())

    others = [T.StructField(r.header, dtype(r)) for r in found.orderBy("position", "header").collect()]
    return T.StructType([*declared.fields, *others])


def scan_workbooks(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Every data row of every sheet as one table tagged by ``sheet_idx``, conformed to ``schema``.

    Header names match schema columns after trimming, ignoring case; the
    first matching column of a sheet wins and other columns are dropped.
    A row exists when it holds at least one cell; absent cells are null.
    """
    wanted = {f.name.lower(): f for f in schema.fields}
    heads = header_columns(cells).where(F.col("header").isin(list(wanted)))
    first = heads.groupBy("workbook_id", "sheet", "header").agg(F.min("col_idx").alias("col_idx"))
    data = cells.where(F.col("row_idx") >= 1)
    tagged = data.join(first, ["workbook_id", "sheet", "col_idx"], "left")
    aggs = []
    for low, f in wanted.items():
        conv = cell_as(F.col("value"), F.col("cell_type"), f.dataType)
        aggs.append(F.max(F.when(F.col("header") == low, F.struct(conv.alias("v")))).v.alias(f.name))
    rows = tagged.groupBy("file_path", "sheet", "row_idx").agg(*aggs)
    return rows.select(
        "file_path", F.col("sheet").alias("sheet_idx"), "row_idx", *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


@dataclass
class StackedColumn:
    """A column of stacked sheets, and how many sheets have it."""

    name: str
    dtype: T.DataType
    n_sheets: int


def _named_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns of each sheet (of equal names the first counts), and the sheets' other cells with their column's name.

    Cells with an error and number cells without a number are null.
    """
    heads = header_columns(cells).where(~F.col("header").isin("", SHEET_KEY)).groupBy("workbook_id", "sheet", "header").agg(F.min("col_idx").alias("col_idx"))
    bad = (F.col("cell_type") == ERROR_CELL) | ((F.col("cell_type") == "n") & _number(F.col("value")).isNull())
    data = cells.where("row_idx >= 1").withColumn("value", F.when(~bad, F.col("value")))
    return heads, data.join(heads, ["workbook_id", "sheet", "col_idx"], "left")


def every_column(cells: DataFrame) -> list[StackedColumn]:
    """Every column that any sheet has, with the type that all of its cells fit; only names and types reach the driver."""
    heads, named = _named_cells(cells)
    number, value = F.col("cell_type") == "n", F.col("value")
    whole = number & cell_as(value, F.col("cell_type"), T.LongType()).isNotNull()
    counts = named.where("value is not null").groupBy("header").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(whole).alias("whole"), F.count_if(number).alias("numbers"), F.count_if(F.col("cell_type") == BOOLEAN_CELL).alias("truths")
    )
    columns = heads.groupBy("header").agg(F.count(F.lit(1)).alias("n_sheets"), F.min("col_idx").alias("position")).join(counts, "header", "left")

    def dtype(r):
        kinds = ((r.whole, T.LongType()), (r.numbers, T.DoubleType()), (r.truths, T.BooleanType()))
        return next((t for n, t in kinds if r.n and n == r.n), T.StringType())

    return [StackedColumn(r.header, dtype(r), r.n_sheets) for r in columns.orderBy("position", "header").collect()]


def stack_every_column(cells: DataFrame, columns: list[StackedColumn]) -> DataFrame:
    """All rows of all sheets in one table with all ``columns``, tagged by sheet name.

    One pass over the cells, however many sheets and layouts there are: a row's cells are gathered as a map from
    column name to text, from which each column takes its own.
    """
    _, named = _named_cells(cells)
    # Copies of a cell are one entry; cells without a named column only make their row exist.
    entry = F.when(F.col("header").isNotNull() & F.col("value").isNotNull(), F.struct("header", "value"))
    rows = named.groupBy("workbook_id", "sheet", "row_idx").agg(F.map_from_entries(F.collect_set(entry)).alias("cells"))
    kind = {T.LongType(): "n", T.DoubleType(): "n", T.BooleanType(): BOOLEAN_CELL, T.StringType(): "s"}
    typed = [cell_as(F.try_element_at("cells", F.lit(c.name)), F.lit(kind[c.dtype]), c.dtype).alias(c.name) for c in columns]
    return rows.select(*typed, F.col("sheet").alias(SHEET_KEY))


def sheet_inventory(cells: DataFrame) -> DataFrame:
    """Per (workbook_id, sheet): header columns, data rows, data cells and error cells."""
    data = F.col("row_idx") >= 1
    return cells.groupBy("workbook_id", "sheet").agg(
        F.count_if(F.col("row_idx") == 0).alias("n_cols"),
        F.count_distinct(F.when(data, F.col("row_idx"))).alias("n_rows"),
        F.count_if(data).alias("n_cells"),
        F.count_if(F.col("cell_type") == ERROR_CELL).alias("n_errors"),
    ).select(
        "workbook_id", "sheet",
        *[F.col(c).cast("bigint") for c in ("n_cols", "n_rows", "n_cells", "n_errors")],
    )


def schema_drift(cells: DataFrame) -> DataFrame:
    """Per sheet: its own columns and the columns other sheets of the workbook have and it lacks."""
    sheets = cells.select("workbook_id", "sheet").distinct()
    own = header_columns(cells).groupBy("workbook_id", "sheet").agg(F.collect_set("header").alias("own"))
    book = header_columns(cells).groupBy("workbook_id").agg(F.collect_set("header").alias("all_cols"))
    out = sheets.join(own, ["workbook_id", "sheet"], "left").join(book, "workbook_id", "left")
    empty = F.array().cast("array<string>")
    own_c = F.coalesce("own", empty)
    return out.select(
        "workbook_id",
        "sheet",
        F.array_sort(own_c).alias("columns"),
        F.array_sort(F.array_except(F.coalesce("all_cols", empty), own_c)).alias("missing"),
    )


def path_cells(spark: SparkSession, entry: dict[str, Any], base: str | None) -> DataFrame:
    """The cells of all workbook files that an entry's ``filepath`` matches; a file that is no workbook fails the read."""
    files = spark.read.format("binaryFile").load(resolve_path(entry["filepath"], base))
    cells = cells_of_files(files.select(F.col("path").alias("file_path"), "content"))
    broken = F.raise_error(F.concat(F.lit("not a workbook: "), "file_path"))
    return cells.withColumn("sheet", F.when(F.col("readable"), F.col("sheet")).otherwise(broken)).where(F.col("sheet").isNotNull())
