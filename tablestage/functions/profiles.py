"""Column profiles that grow period by period, without reading earlier rows again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import q
from tablestage.functions.columns import is_missing

#: Sketches with 2^14 registers are off by 0.8 % on average and exact for small counts.
SKETCH_BITS = 14


def _sketched(c: Column, dtype: T.DataType) -> Column:
    """A column in a type that distinct sketches take, different values staying different; they pass over empty text."""
    return c if isinstance(dtype, (T.IntegerType, T.LongType)) else F.concat(F.lit("="), c.cast("string"))


def period_profile(df: DataFrame, period: Column, columns: list[str]) -> DataFrame:
    """``(column_name, period, n_rows, n_missing, sketch)``: per column and period, in one pass; ``sketch`` counts distinct values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    measures = []
    for i, name in enumerate(columns):
        missing = is_missing(q(name), types[name])
        measures.append(F.count_if(missing).alias(f"missing{i}"))
        measures.append(F.hll_sketch_agg(F.when(~missing, _sketched(q(name), types[name])), SKETCH_BITS).alias(f"sketch{i}"))
    found = df.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("n_rows"), *measures)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"missing{i}").alias("n_missing"), F.col(f"sketch{i}").alias("sketch")) for i, c in enumerate(columns)]
    return found.select("period", "n_rows", F.inline(F.array(*rows))).select("column_name", "period", "n_rows", "n_missing", "sketch")


def profile_history(profile: DataFrame) -> DataFrame:
    """The distinct values of each period and of all up to it, from stored period profiles."""
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("column_name").orderBy("period"))
    return profile.select(
        "column_name", "period", "n_rows", "n_missing",
        F.hll_sketch_estimate("sketch").alias("n_distinct"), F.hll_sketch_estimate(so_far).alias("n_distinct_so_far"),
    )
