"""Tables from the delimited files of a catalog entry, delivered as lines or read from the entry's own path.

Both ways give the raw cells of every data line and the header of every file. ``typed_table`` then finds each
column by its name in the file's own header, so files of one entry may order their columns differently, and keeps
every surplus cell in ``_extra``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.parsing import strip_ws
from tablestage.sources.catalog import entry_format, entry_schema, reader_options, resolve_path
from tablestage.sources.delimited import METER_NULL_TOKENS, infer_column_types, surplus_cells, typed_cell
from tablestage.sources.lines import cell_values, is_blank

FILE_COL, LINE_COL, EXTRA_COL = "_file_path", "_line_no", "_extra"
DELIVERY_COL, ARRIVED_COL = "_file_id", "_arrived_at"
# Where a row came from; rows of files read from a path only have the first.
ORIGIN = {FILE_COL: "file_path", LINE_COL: "line_no", DELIVERY_COL: "file_id", ARRIVED_COL: "arrived_at"}
_CELLS, _HEADER, _RECORD = "_cells", "_header", "_record"
# A Unicode noncharacter, for files in which no text stands for null.
_NO_TOKEN = "\ufdd1"
_INFERRED = {"INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "DATE": T.DateType(),
             "TIMESTAMP": T.TimestampNTZType(), "STRING": T.StringType()}


def _options(entry: dict[str, Any]) -> dict[str, str]:
    """The entry's reader options, with quotes doubled inside quotes and ``\\N`` as null in tab-separated files."""
    null = METER_NULL_TOKENS[0] if entry_format(entry) == "tsv" else _NO_TOKEN
    return {"sep": ",", "quote": '"', "escape": '"', "nullValue": null, **reader_options(entry)}


def _is_true(options: dict[str, str], name: str) -> bool:
    return options[name].lower() == "true"


def _split(line: str, options: dict[str, str]):
    return cell_values(line, options["sep"], (options["nullValue"],), options["quote"])


def _headers(first_lines: DataFrame, options: dict[str, str]) -> DataFrame:
    """Per file its column names; a nameless column is called after its position, a repeated name gets it appended."""
    names = F.transform(_split("line", options), lambda c, i: F.coalesce(c, F.concat(F.lit("_c"), i)))

    def distinct_name(name, i):
        earlier = F.exists(F.slice(names, 1, i), lambda n: F.lower(n) == F.lower(name))
        return F.when(earlier, F.concat(name, F.lit("_"), i)).otherwise(name)

    return first_lines.select(FILE_COL, F.transform(names, distinct_name).alias(_HEADER))


def delivered_cells(entry: dict[str, Any], lines: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(cells of every data line, header of every file) of an entry delivered as lines; no headers if files have none.

    Headers come from the first lines in ``files`` (see ``current_files``) if given, which saves a pass over ``lines``.
    """
    options = _options(entry)
    body = lines.where(~is_blank("line")).select(*[F.col(c).alias(name) for name, c in ORIGIN.items()], "line")
    headers = None
    if _is_true(options, "header"):
        first_lines = body.where(F.col(LINE_COL) == 1)
        if files is not None:
            first_lines = files.where(F.col("line").isNotNull()).withColumnRenamed("file_path", FILE_COL)
        headers = _headers(first_lines, options)
        body = body.where(F.col(LINE_COL) != 1)
    return body.select(*ORIGIN, _split("line", options).alias(_CELLS)), headers


def file_cells(spark: SparkSession, entry: dict[str, Any], base: str | None) -> tuple[DataFrame, DataFrame | None]:
    """(cells of every data row, header of every file) of the files that the entry's ``filepath`` matches.

    Spark's reader gets all of the entry's options. It is told as many columns as the widest header or the declared
    schema has; where a row has another number, it hands over the row's text too, and further cells come from there.
    """
    options = _options(entry)
    path = resolve_path(entry["filepath"], base)
    text_options = {k: v for k, v in options.items() if k in ("encoding", "charset", "lineSep", "pathGlobFilter", "recursiveFileLookup")}
    path_of_file = F.col("_metadata.file_path")
    schema, headers, width = entry_schema(entry), None, 1
    if _is_true(options, "header"):
        text = spark.read.options(**text_options).text(path)
        starts = text.where((F.col("_metadata.file_block_start") == 0) & (strip_ws("value") != ""))
        placed = starts.select(path_of_file.alias(FILE_COL), "value", F.monotonically_increasing_id().alias("place"))
        headers = _headers(placed.groupBy(FILE_COL).agg(F.min_by("value", "place").alias("line")), options)
        width = headers.agg(F.max(F.size(_HEADER))).first()[0] or 1
    if schema is not None:
        width = len(schema)
    columns = [f"_c{i}" for i in range(width)]
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, _RECORD]])
    rows = spark.read.schema(text_schema).options(**{**options, "inferSchema": "false", "columnNameOfCorruptRecord": _RECORD}).csv(path)
    further = F.filter(_split(_RECORD, options), lambda c, i: i >= width)
    cells = F.concat(F.array(*columns), F.coalesce(further, F.array().cast("array<string>")))
    return rows.select(path_of_file.alias(FILE_COL), cells.alias(_CELLS)), headers


def _by_name(cells: DataFrame, headers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Cells in one order of columns for all files, surplus cells after them in ``_extra``, and the columns' names."""
    layouts = headers.select(_HEADER).distinct()
    named = layouts.select(F.posexplode(_HEADER).alias("position", "name")).groupBy(F.lower("name").alias("low"))
    columns = named.agg(F.min("position").alias("p"), F.min("name").alias("name"), F.count_if(F.col("position") == 0).alias("n_first"))
    found = columns.orderBy("p", "low").collect()
    names = [r.name for r in found]
    # Every layout has one first column.
    if sum(r.n_first for r in found) < 2:
        size = F.lit(len(names))
        return cells.select("*", surplus_cells(F.col(_CELLS), size).alias(EXTRA_COL)), names
    low = F.transform(_HEADER, F.lower)
    places = F.array(*[F.array_position(low, n.lower()) for n in names])
    files = headers.select(FILE_COL, places.alias("_places"), F.size(_HEADER).alias("_width"))
    # Place 0 stands for a column that the file does not have.
    value = F.transform("_places", lambda p: F.when(p > 0, F.try_element_at(_CELLS, F.greatest(p, F.lit(1)).cast("int"))))
    rows = cells.join(files, FILE_COL).withColumn(EXTRA_COL, surplus_cells(F.col(_CELLS), F.col("_width")))
    return rows.withColumn(_CELLS, value).drop("_places", "_width"), names


def inferred_types(cells: DataFrame, n_columns: int) -> list[str | None]:
    """The type each column's cells fit, None for a column without any."""
    # Without "outer", Spark splits every line once more, to filter those without cells.
    values = cells.select(F.lit("").alias("entry_name"), F.posexplode_outer(_CELLS).alias("position", "value"))
    found = {r.position: r.data_type for r in infer_column_types(values.where(F.col("position") < n_columns)).collect()}
    return [found.get(i) for i in range(n_columns)]


def declared_fields(entry: dict[str, Any]) -> list[tuple[str, T.DataType]] | None:
    """Names and types of the entry's declared schema; timestamps have no time zone."""
    schema = entry_schema(entry)
    if schema is None:
        return None
    return [(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields]


def typed_table(
    entry: dict[str, Any], cells: DataFrame, headers: DataFrame | None, known: dict[str, T.DataType] | None = None
) -> DataFrame | None:
    """One row per data row with typed columns and ``_extra``, the non-null cells that no column has.

    A declared schema names and types the columns by position. Otherwise names come from each file's header (without
    one: ``_c0`` and so on, as many as most rows have) and types from all cells, unless ``inferSchema`` is false. Cells
    that do not fit a declared type are null. With ``known`` types of an earlier load the same types are used; the
    result is None if new cells or columns do not fit them.
    """
    fields = declared_fields(entry)
    if fields is not None:
        rows = cells.withColumn(EXTRA_COL, surplus_cells(F.col(_CELLS), F.lit(len(fields))))
    else:
        if headers is not None:
            rows, names = _by_name(cells, headers)
        else:
            width = cells.agg(F.mode(F.size(_CELLS), True)).first()[0] or 0
            rows = cells.withColumn(EXTRA_COL, surplus_cells(F.col(_CELLS), F.lit(width)))
            names = [f"_c{i}" for i in range(width)]
        infer = _is_true(_options(entry), "inferSchema")
        types = inferred_types(rows, len(names)) if infer else ["STRING"] * len(names)
        if known is not None and not all(n in known and _fits(t, known[n]) for n, t in zip(names, types)):
            return None
        fields = [(n, known[n] if known else _INFERRED[t or "STRING"]) for n, t in zip(names, types)]
    keep = [c for c in ORIGIN if c in rows.columns]
    return rows.select(*keep, *[typed_cell(F.col(_CELLS), i + 1, t).alias(n) for i, (n, t) in enumerate(fields)], EXTRA_COL)


def _fits(found: str | None, known: T.DataType) -> bool:
    """Whether a column of type ``known`` would still have that type with cells of type ``found`` added."""
    widens = {"INT": ("BIGINT", "DOUBLE"), "BIGINT": ("DOUBLE",), "DATE": ("TIMESTAMP",)}
    return found is None or isinstance(known, T.StringType) or any(_INFERRED[t] == known for t in (found, *widens.get(found, ())))
