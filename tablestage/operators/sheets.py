"""Sheet sets: many tables stored as one, tagged by a ``sheet_idx`` column.

``stack_sheets`` turns a mapping of differently shaped DataFrames into one
tagged DataFrame (a union by name, no shuffle); ``split_sheets`` turns it
back into one lazy DataFrame per key; ``sheet_keys`` lists the keys.
Only the distinct keys ever reach the driver, never rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import q

SHEET_KEY = "sheet_idx"
NULL_TOKEN = "nan"

_NUMERIC_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType]


def _numeric_rank(dt: T.DataType) -> int | None:
    for i, cls in enumerate(_NUMERIC_RANK):
        if isinstance(dt, cls):
            return i
    return None


def merge_types(types: list[T.DataType]) -> T.DataType:
    """The type a stacked column takes: equal types stay, numbers widen, other conflicts become text."""
    first = types[0]
    if all(t == first for t in types):
        return first
    ranks = [_numeric_rank(t) for t in types]
    if all(r is not None for r in ranks):
        widest = types[ranks.index(max(ranks))]
        if isinstance(widest, T.DecimalType):
            decs = [t for t in types if isinstance(t, T.DecimalType)]
            if len(decs) == len(types):
                scale = max(d.scale for d in decs)
                digits = max(d.precision - d.scale for d in decs)
                return T.DecimalType(min(38, digits + scale), scale)
            return T.DoubleType()
        if isinstance(widest, T.LongType) and any(isinstance(t, T.DecimalType) for t in types):
            return T.DoubleType()
        return widest
    return T.StringType()


def stack_sheets(sheets: Mapping[str, DataFrame], key: str = SHEET_KEY) -> DataFrame:
    """Stack a mapping of DataFrames into one, tagged by mapping key.

    Columns match by name ignoring case and keep the first spelling seen, in
    order of first appearance; conflicting types are reconciled with
    ``merge_types``; a column a sheet lacks is null there; an existing key
    column is replaced; all rows are kept. The key column comes last.
    """
    if not sheets:
        raise ValueError("nothing to stack")
    names: dict[str, str] = {}
    types: dict[str, list[T.DataType]] = {}
    for sheet_key, df in sheets.items():
        if sheet_key is None or str(sheet_key) == "":
            raise ValueError("sheet keys must be non-empty text")
        for f in df.schema.fields:
            low = f.name.lower()
            if low == key.lower():
                continue
            names.setdefault(low, f.name)
            types.setdefault(low, []).append(f.dataType)
    target = {low: merge_types(ts) for low, ts in types.items()}
    parts = []
    for sheet_key, df in sheets.items():
        present = {f.name.lower(): f for f in df.schema.fields if f.name.lower() != key.lower()}
        cols = []
        for low, name in names.items():
            if low in present:
                f = present[low]
                c = q(f.name) if f.dataType == target[low] else q(f.name).cast(target[low])
            else:
                c = F.lit(None).cast(target[low])
            cols.append(c.alias(name))
        cols.append(F.lit(str(sheet_key)).alias(key))
        parts.append(df.select(cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sheet_key_text(df: DataFrame, key: str = SHEET_KEY, null_token: str = NULL_TOKEN) -> Column:
    """The sheet key as exact text; a null key reads as ``null_token``."""
    return F.coalesce(q(key).cast("string"), F.lit(null_token))


def sheet_keys(df: DataFrame, key: str = SHEET_KEY, null_token: str = NULL_TOKEN) -> DataFrame:
    """Distinct sheet keys as text (one column ``sheet_key``), unordered."""
    return df.select(sheet_key_text(df, key, null_token).alias("sheet_key")).distinct()


def split_sheets(df: DataFrame, key: str = SHEET_KEY, null_token: str = NULL_TOKEN) -> dict[str, DataFrame] | DataFrame:
    """One lazy DataFrame per sheet key, each without the key column.

    Only the distinct keys are collected. Input without a key column is
    returned unchanged.
    """
    if key not in df.columns:
        return df
    keys = [r.sheet_key for r in sheet_keys(df, key, null_token).collect()]
    text = sheet_key_text(df, key, null_token)
    return {k: df.where(text == F.lit(k)).drop(key) for k in sorted(keys)}


def stringify_nulls(df: DataFrame, token: str = NULL_TOKEN) -> DataFrame:
    """Replace null in every STRING column by ``token``; other columns keep their nulls and NaN."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(q(f.name), F.lit(token)).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(cols)
