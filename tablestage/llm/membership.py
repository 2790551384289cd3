"""Clearing rows that cannot match a long list of keys before anything is shuffled.

A blocked Bloom filter of the keys is built by one aggregation: each key's hash selects a block of 256 bits and sets
one bit in each of its eight words. The filter's size is bounded by a parameter, so it can always be broadcast; a
list too long for it makes the filter less selective, never wrong.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Upper bound of a filter: 2^18 blocks of 256 bits are 8 MB.
MAX_BLOCKS = 1 << 18
_KEYS_PER_BLOCK = 16
_WORDS = 8


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    mixed = F.xxhash64(key, F.lit(1))
    return [F.shiftrightunsigned(mixed, 5 * i).bitwiseAND(F.lit(31)).cast("int") for i in range(_WORDS)]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the one column of ``keys``: a row of eight words for each block in use."""
    key = F.col(keys.columns[0])
    bits = keys.select(_block(key, blocks).alias("_filter_block"), *[b.alias(f"b{i}") for i, b in enumerate(_bits(key))])
    one = F.lit(1).cast("bigint")
    words = [F.bit_or(F.call_function("shiftleft", one, F.col(f"b{i}"))).alias(f"_filter_word{i}") for i in range(_WORDS)]
    return bits.groupBy("_filter_block").agg(*words)


def split_by_filter(df: DataFrame, key: str, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` is surely not in the one column of ``keys``, and rows that may be.

    Null keys are never in the list. ``keys`` should hold distinct values; it is read once to size the filter.
    """
    wanted = max(1, keys.count()) / _KEYS_PER_BLOCK
    blocks = min(max_blocks, 1 << max(0, math.ceil(math.log2(wanted))))
    marks = F.broadcast(bloom_filter(keys, blocks))  # at most max_blocks rows
    probed = df.withColumn("_own_block", _block(F.col(key), blocks)).join(marks, F.col("_own_block") == F.col("_filter_block"), "left")
    held = [F.call_function("shiftright", F.col(f"_filter_word{i}"), b).bitwiseAND(F.lit(1)) == 1 for i, b in enumerate(_bits(F.col(key)))]
    possible = F.coalesce(reduce(lambda a, b: a & b, held) & F.col(key).isNotNull(), F.lit(False))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return probed.where(~possible).select(columns), probed.where(possible).select(columns)
