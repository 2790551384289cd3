"""Typing the cells of delimited lines, strictly or tolerantly.

A line's cells (see ``sources.lines.cell_values``) are converted to a list
of (name, type) fields by position. The tolerant form pads short rows with
nulls, keeps non-null surplus cells in ``_extra``, nulls cells that do not fit their type and counts them in ``n_mistyped``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.columns import convert_text
from tablestage.functions.parsing import (
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    NUMBER_PATTERN,
    parse_iso_timestamp,
    strip_ws,
)

# Unquoted cell text that stands for null in tab-separated exports.
METER_NULL_TOKENS = ("\\N",)


def typed_cell(cells: Column, pos: int, dtype: T.DataType) -> Column:
    """Cell ``pos`` (1-based) of a cell array converted to ``dtype``; missing or unfit cells are null."""
    raw = F.try_element_at(cells, F.lit(pos))
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_iso_timestamp(strip_ws(raw))
    return convert_text(raw, dtype)


def typed_rows(df: DataFrame, cells: str, fields: list[tuple[str, T.DataType]]) -> list[Column]:
    return [typed_cell(F.col(cells), i + 1, t).alias(n) for i, (n, t) in enumerate(fields)]


def mistyped_count(cells: str, fields: list[tuple[str, T.DataType]]) -> Column:
    """Number of non-null cells among the first ``len(fields)`` that fail their type."""
    total = F.lit(0)
    for i, (_, t) in enumerate(fields):
        raw = F.try_element_at(F.col(cells), F.lit(i + 1))
        bad = raw.isNotNull() & typed_cell(F.col(cells), i + 1, t).isNull()
        total = total + bad.cast("int")
    return total.cast("int")


def surplus_cells(cells: Column, width: Column) -> Column:
    """The non-null cells after the first ``width``, in order."""
    return F.filter(cells, lambda x, i: (i >= width) & x.isNotNull())


def tolerant_select(cells: str, fields: list[tuple[str, T.DataType]], max_extra: int | None = None) -> list[Column]:
    """Typed fields, ``_extra`` (non-null surplus cells: all, or the first ``max_extra``) and ``n_mistyped``."""
    n = len(fields)
    c = F.col(cells)
    extra = surplus_cells(c, F.lit(n))
    if max_extra is not None:
        extra = F.slice(extra, 1, max_extra)
    return [
        *[typed_cell(c, i + 1, t).alias(name) for i, (name, t) in enumerate(fields)],
        extra.alias("_extra"),
        mistyped_count(cells, fields).alias("n_mistyped"),
    ]


#: Candidate types in the order in which they are tried, with the count of cells that do not fit.
TYPE_COUNTS = {"INT": "not_int", "BIGINT": "not_big", "DOUBLE": "not_dbl", "DATE": "not_date", "TIMESTAMP": "not_ts"}


def type_counts(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per group of cells how many there are (``n``, nulls left out) and how many do not fit each candidate type.

    Such counts of several deliveries add up to those of all of them, in any order.
    """
    v = F.col("value")
    # A cast that fails is slow, so whole numbers are cast once, to the wide type, and compared with the narrow one's range.
    whole = F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))
    found = cells.where(v.isNotNull()).select(*by, "value", whole.alias("_whole"))
    is_big = F.col("_whole").isNotNull()
    is_int = is_big & F.col("_whole").between(-(2**31), 2**31 - 1)
    is_dbl = is_big | v.rlike(NUMBER_PATTERN)
    is_date = v.rlike(ISO_DATE_PATTERN) & v.try_cast("date").isNotNull()
    is_ts = (v.rlike(ISO_TIMESTAMP_PATTERN) | v.rlike(ISO_DATE_PATTERN)) & v.try_cast("timestamp_ntz").isNotNull()
    return found.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_int).alias("not_int"),
        F.count_if(~is_big).alias("not_big"),
        F.count_if(~is_dbl).alias("not_dbl"),
        F.count_if(~is_date).alias("not_date"),
        F.count_if(~is_ts).alias("not_ts"),
    )


def counted_type(prefix: str = "") -> Column:
    """The first candidate type that all counted cells fit, else STRING; null where no cell was counted."""
    fits = F.lit("STRING")
    for name, count in reversed(TYPE_COUNTS.items()):
        fits = F.when(F.col(prefix + count) == 0, name).otherwise(fits)
    return F.when(F.col(prefix + "n") > 0, fits)


def infer_column_types(cells: DataFrame) -> DataFrame:
    """Infer a type per (entry_name, position) from non-null cell text, as a CSV loader with inference would.

    ``cells`` has entry_name, position and value.
    """
    return type_counts(cells, ["entry_name", "position"]).select("entry_name", "position", counted_type().alias("data_type"))
