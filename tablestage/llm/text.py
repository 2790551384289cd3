"""Text helpers shared by the operators: tokenisation, hashed shingles and stored intermediates."""

from __future__ import annotations

import ctypes
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.operators import storage

#: Space and the control characters tab to carriage return separate words.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so the result does not depend on a locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text (null counts as empty), lower-cased, in order."""
    return F.filter(F.split(lower_ascii(text_or_empty(text)), WORD_BREAKS), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` refers to it.

    Inside the function of a ``transform`` or ``aggregate``, Spark would otherwise compute it for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(word_list: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces, repeats included.

    A shorter text is one run holding all its words; a text without words has none.
    """

    def hashed(found: Column) -> Column:
        n = F.size(found)
        runs = F.transform(F.sequence(F.lit(1), n - (size - 1)), lambda i: F.xxhash64(F.concat_ws(" ", F.slice(found, i, size))))
        short = F.array(F.xxhash64(F.concat_ws(" ", found)))
        return F.when(n >= size, runs).when(n > 0, short).otherwise(F.array().cast("array<bigint>"))

    return let(word_list, hashed)


def with_others_aside(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *new: str) -> DataFrame:
    """``work(docs)`` with all columns of ``docs``, whatever names ``work`` uses for its own columns.

    ``work`` sees ``doc_id``, ``text`` and one column ``others`` with the rest. Its columns ``new`` are returned as well and
    replace those of the same name.
    """
    own = ("doc_id", "text")
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in own])
    done = work(docs.select(*own, others.alias("others")))
    kept = [F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in docs.columns if c not in new]
    return done.select(*kept, *new)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Used where several later jobs need the same rows: unlike cached blocks, the files outlive executors.
    """
    spark = df.sparkSession
    path = storage.fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows that a Python function works on at once; Spark's own batches may hold many megabytes of text.
BATCH_ROWS = 1000


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches. Afterwards the worker, which Spark keeps for later tasks, frees its memory."""
    try:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                yield batch.slice(start, BATCH_ROWS)
    finally:
        release_memory()


def release_memory() -> None:
    """Give memory that is no longer used back to the system, where the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists one after another, and where each list begins and the last one ends."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
    return values, offsets - offsets[0]
