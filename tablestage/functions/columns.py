"""Table-wide column operators: number normalisation, schema conformance, null profiles."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import q
from tablestage.functions.parsing import parse_double, parse_int, parse_iso_date, parse_iso_timestamp

log = logging.getLogger(__name__)


def normalize_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each named text column by its value as a double (see ``parse_double``)."""
    wanted = set(columns)
    return df.select([parse_double(q(c)).alias(c) if c in wanted else q(c) for c in df.columns])


def convert_text(c: Column, target: T.DataType) -> Column:
    """Convert a text cell to ``target``; a cell that does not fit becomes null."""
    if isinstance(target, T.StringType):
        return c
    if isinstance(target, T.IntegerType):
        return parse_int(c, "int")
    if isinstance(target, T.LongType):
        return parse_int(c, "bigint")
    if isinstance(target, (T.ShortType, T.ByteType)):
        return parse_int(c, target.simpleString())
    if isinstance(target, (T.DoubleType, T.FloatType)):
        return parse_double(c).cast(target)
    if isinstance(target, T.DateType):
        return parse_iso_date(F.trim(c))
    if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        return parse_iso_timestamp(F.trim(c)).cast(target)
    if isinstance(target, T.BooleanType):
        low = F.lower(F.trim(c))
        return F.when(low == "true", True).when(low == "false", False)
    return c.try_cast(target)


def conform_column(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(source, T.StringType):
        return convert_text(c, target)
    return c.try_cast(target)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    observation: Observation | None = None,
    discard_column: str | None = None,
) -> DataFrame:
    """Conform ``df`` to ``schema`` in one projection, nulling cells that do not fit and keeping rows.

    A cell is discarded when its input is non-null and its conformed value is
    null. ``observation`` (if given) collects ``<column>_discarded`` counts
    while the rows are produced; ``discard_column`` adds a per-row count.
    """
    src = {f.name: f.dataType for f in df.schema.fields}
    cols, discards = [], {}
    for f in schema.fields:
        if f.name not in src:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        conv = conform_column(q(f.name), src[f.name], f.dataType)
        cols.append(conv.alias(f.name))
        if src[f.name] != f.dataType:
            discards[f.name] = q(f.name).isNotNull() & conv.isNull()
    out_cols = list(cols)
    if discard_column:
        total = F.lit(0)
        for cond in discards.values():
            total = total + cond.cast("int")
        out_cols.append(total.cast("int").alias(discard_column))
    out = df.select(out_cols)
    if observation is not None and discards:
        flags = [f"`{n}__discarded`" for n in discards]
        marked = df.select(out_cols + [cond.alias(f"{n}__discarded") for n, cond in discards.items()])
        out = marked.observe(
            observation,
            *[F.count_if(F.col(fl)).alias(f"{n}_discarded") for n, fl in zip(discards, flags)],
        ).select([q(c) for c in out.columns])
    return out


def warn_discards(observation: Observation) -> dict[str, int]:
    """Log a warning per column with discarded cells; returns the counts (after an action)."""
    counts = {k[: -len("_discarded")]: int(v) for k, v in observation.get.items()}
    for col, n in counts.items():
        if n:
            log.warning("discarded %d cells of column %s that did not fit its type", n, col)
    return counts


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating-point column."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, whether any value is missing, and how many, in one aggregation pass."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(is_missing(q(f.name), f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("n_missing"))
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows)).select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        (F.col("n_missing") > 0).alias("has_null"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
    )
