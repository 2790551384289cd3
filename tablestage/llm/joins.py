"""Joining rows to a table of unique keys when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least this share of all rows is heavy, so there are never more than 1,000 heavy keys.
HEAVY_SHARE = 0.001


def join_by_weight(rows: DataFrame, keyed: DataFrame, on: list[str], weight: str) -> DataFrame:
    """``rows`` with the other columns of ``keyed`` (null where a row's key is not there).

    ``keyed`` holds every key once and in ``weight`` how many of ``rows`` have it; it is read more than once, so pass a stored
    table. Heavy keys are few, whatever the data, and are sent to every task. The rest is joined by a shuffle, in which
    rows with a heavy key are spread evenly, as they have their match. Null keys match nothing.
    """
    total = keyed.agg(F.sum(weight)).first()[0] or 0
    is_heavy = F.col(weight) >= max(1, total * HEAVY_SHARE)
    values = F.struct(*[F.col(c) for c in keyed.columns if c not in (*on, weight)])
    heavy = keyed.where(is_heavy).select(*on, values.alias("_heavy"))
    light = keyed.where(~is_heavy).select(*on, F.lit(0).cast("bigint").alias("_spread"), values.alias("_light"))
    spread = F.when(F.col("_heavy").isNull(), 0).otherwise(F.xxhash64(*rows.columns))
    matched = rows.join(F.broadcast(heavy), on, "left").withColumn("_spread", spread).join(light, [*on, "_spread"], "left")
    found = F.coalesce("_heavy", "_light")
    others = [found[c].alias(c) for c in keyed.columns if c not in (*on, weight)]
    return matched.select(*[F.col(f"`{c}`") for c in rows.columns], *others)
