"""Table-wide encoders between typed columns and text.

``encode_dates`` / ``decode_dates`` turn dates and timestamps into ISO-8601
text and back; ``encode_nested`` / ``decode_nested`` do the same for arrays,
maps and structs with JSON. ``to_text`` / ``from_text`` combine them with
number and decimal handling so that any flat or nested row survives a trip
through a text format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_ZONED_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_TEXT = "yyyy-MM-dd"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TS_ZONED_TEXT,
    "timestampNTZFormat": TS_TEXT,
    "dateFormat": DATE_TEXT,
}

NESTED = (T.ArrayType, T.MapType, T.StructType)


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots, spaces or other awkward characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def encode_date_col(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_TEXT)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, TS_TEXT)
    return F.date_format(c, TS_ZONED_TEXT)


def decode_date_col(c: Column, dtype: T.DataType) -> Column:
    return c.try_cast(dtype)


def encode_nested_col(c: Column) -> Column:
    return F.to_json(c, JSON_OPTIONS)


def decode_nested_col(c: Column, dtype: T.DataType) -> Column:
    return F.from_json(c, dtype, JSON_OPTIONS)


def encode_dates(df: DataFrame, suffix: str = "") -> DataFrame:
    """Replace every date and timestamp column by its ISO-8601 text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(encode_date_col(q(f.name), f.dataType).alias(f.name + suffix))
        else:
            cols.append(q(f.name))
    return df.select(cols)


def decode_dates(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of ``encode_dates``: text columns named in ``schema`` as dates become typed again."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        dt = types.get(f.name)
        if dt is not None and isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(decode_date_col(q(f.name), dt).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(cols)


def encode_nested(df: DataFrame, suffix: str = "") -> DataFrame:
    """Replace every array, map and struct column by compact JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NESTED):
            cols.append(encode_nested_col(q(f.name)).alias(f.name + suffix))
        else:
            cols.append(q(f.name))
    return df.select(cols)


def decode_nested(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of ``encode_nested``; invalid JSON becomes null."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        dt = types.get(f.name)
        if dt is not None and isinstance(dt, NESTED):
            cols.append(decode_nested_col(q(f.name), dt).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(cols)


def to_text(df: DataFrame) -> DataFrame:
    """Every column as text: dates ISO-8601, nested values JSON, binary base64, the rest as cast."""
    return df.select(text_columns(df.schema))


def text_columns(schema: T.StructType) -> list[Column]:
    """The columns that ``to_text`` makes of rows in ``schema``."""
    cols = []
    for f in schema.fields:
        c, dt = q(f.name), f.dataType
        if isinstance(dt, T.StringType):
            out = c
        elif isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out = encode_date_col(c, dt)
        elif isinstance(dt, NESTED):
            out = encode_nested_col(c)
        elif isinstance(dt, T.BinaryType):
            out = F.base64(c)
        else:
            out = c.cast("string")
        cols.append(out.alias(f.name))
    return cols


def from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of ``to_text``: all-text columns are turned back into ``schema``'s types."""
    cols = []
    for f in schema.fields:
        c, dt = q(f.name), f.dataType
        if isinstance(dt, T.StringType):
            out = c
        elif isinstance(dt, NESTED):
            out = decode_nested_col(c, dt)
        elif isinstance(dt, T.BinaryType):
            out = F.unbase64(c)
        else:
            out = c.try_cast(dt)
        cols.append(out.alias(f.name))
    return df.select(cols)
