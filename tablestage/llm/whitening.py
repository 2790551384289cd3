"""Whitening of embeddings: uncorrelated coordinates of equal spread along the main directions of a set of vectors.

Spark sums the centred scatter matrix, whose size depends on the number of dimensions only. That matrix is factored by
Cholesky's method with pivoting, which also finds its rank, and one-sided Jacobi rotations make the columns of the
triangular factor orthogonal. Their squared lengths are the eigenvalues and their directions the components.
Eigenvalues are never taken from a product of the factor with itself, so small ones keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.llm.text import flat, small_batches, stored, table
from tablestage.operators.shipping import ship_package

#: Components returned for every vector.
COMPONENTS = 4
#: Entries are stored in steps of 1/256.
SCALE = 256


@dataclass
class Whitening:
    """What is learned from a set of ``n`` vectors; ``components`` has a unit column for each of the ``eigenvalues``."""

    n: int
    sums: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates, a column for each component."""
        return (vectors - self.mean) @ (self.components / np.sqrt(self.eigenvalues))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` for a symmetric matrix without negative eigenvalues, and as many columns as its rank.

    Each column is built from the largest remaining diagonal entry; what is left below rounding error counts as zero.
    """
    left = np.diag(matrix).copy()
    factor = np.zeros_like(matrix)
    limit = len(matrix) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    for k in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= limit:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(left > -np.inf, column, 0)
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf  # rows already used have nothing left
    return factor


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, in groups of pairs that share no column."""
    ring = np.arange(n + n % 2)
    half = len(ring) // 2
    for _ in range(len(ring) - 1):
        first, second = ring[:half], ring[half:][::-1]
        real = (first < n) & (second < n)
        yield first[real], second[real]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi)."""
    columns, precision = factor.copy(), np.finfo(float).eps * len(factor)
    turned = columns.shape[1] > 1
    while turned:
        turned = False
        for p, q in _pairings(columns.shape[1]):
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skewed = np.abs(ab) > precision * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                ratio = (bb - aa) / np.where(skewed, 2 * ab, 1)
                tangent = np.where(skewed, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cos = 1 / np.hypot(1, tangent)
                columns[:, p], columns[:, q] = cos * (a - tangent * b), cos * (tangent * a + b)
    return columns


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as the rows of one matrix."""
    for batch in small_batches(batches):
        if batch.num_rows:
            values, _ = flat(batch.column(column))
            yield batch, values.reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, column: str, size: int, centre: np.ndarray | None) -> np.ndarray:
    """Column sums of the vectors or, with a ``centre``, the scatter matrix around it: one partial sum a task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, column):
            centred = None if centre is None else matrix - centre
            part = matrix.sum(0, dtype=np.int64) if centred is None else (centred.T @ centred).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    ship_package(vectors.sparkSession)
    kind = "bigint" if centre is None else "double"
    parts = vectors.select(column).mapInArrow(partial, f"place int, value {kind}")
    sums = np.zeros(size, np.int64 if centre is None else float)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():  # one row a dimension, or a pair of them
        sums[row.place] = row.value
    return sums


def fit(vectors: DataFrame, column: str) -> Whitening | None:
    """Learns from the whole-number vectors in ``column``, all of one length; ``None`` if they do not differ at all."""
    n = vectors.count()
    if n == 0:
        return None
    size = vectors.select(F.size(column)).first()[0]
    sums = _summed(vectors, column, size, None)
    covariance = _summed(vectors, column, size * size, sums / n).reshape(size, size) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")
    if not len(order):
        return None
    return Whitening(n, sums, float(np.trace(covariance)), eigenvalues[order], columns[:, order] / np.sqrt(eigenvalues[order]))


def identity_error(model: Whitening, vectors: DataFrame, column: str, components: int) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity matrix, at its worst entry."""
    k = min(components, len(model.eigenvalues))
    places = whitened(model, vectors, column, components).select(*[F.get("whitened", i).alias(f"c{i}") for i in range(k)])
    entries = [F.abs(F.covar_pop(f"c{i}", f"c{j}") - (1 if i == j else 0)) for i in range(k) for j in range(i + 1)]
    return places.agg(F.array_max(F.array(*entries))).first()[0]


def whitened(model: Whitening, vectors: DataFrame, column: str, components: int) -> DataFrame:
    """``vectors`` without ``column``, but with the coordinates ``whitened`` and the distance ``deviation``.

    ``deviation`` is the exact sum of ``(n * x - sum)**2`` over all dimensions, null where it needs more than 64 bits.
    """
    k = min(components, len(model.eigenvalues))
    kept = [f for f in vectors.schema.fields if f.name not in (column, "whitened", "deviation")]
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, column):
            places = np.ascontiguousarray(model.project(matrix)[:, :k])
            lists = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * k, pa.array(places.ravel()))
            # Whole numbers wrap around at 64 bits without harm as long as the final sum fits.
            exact = ((matrix.astype(np.int64) * model.n - model.sums) ** 2).sum(1)
            large = ((matrix * float(model.n) - model.sums) ** 2).sum(1) >= 2.0**63
            arrays = [batch.column(f.name) for f in kept] + [lists, pa.array(exact, mask=large)]
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in schema.fields])

    ship_package(vectors.sparkSession)
    return vectors.select(*[F.col(f"`{f.name}`") for f in kept], column).mapInArrow(run, schema)


def _finite(vector: Column) -> Column:
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def whole_vectors(vectors: DataFrame, column: str, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``column`` in whole steps of ``1 / scale``, in the shortest integer type that holds all entries.

    Left out are vectors that are null or hold nulls or entries that are not finite, and those whose length
    is not the most frequent one (of equally frequent lengths, the greatest).
    """
    usable = vectors.where(_finite(F.col(column)))
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    lengths = usable.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform(steps, F.abs))).alias("most"))
    common = lengths.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return usable.where("false").withColumn(column, steps)
    kind = next(t for t, bits in (("smallint", 15), ("int", 31), ("bigint", 64)) if common.most < 2**bits)
    return usable.where(F.size(column) == common["size"]).withColumn(column, steps.cast(f"array<{kind}>"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Every usable embedding's whitened coordinates, one row a component; equal vectors count once in the fit.

    Components are numbered by falling eigenvalue. Directions in which the vectors do not differ have none, so a table with a
    single distinct vector, or without rows, gives no rows. Repeated rows are all returned.
    """
    vectors = whole_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    distinct = stored(vectors.select("embedding").distinct(), "distinct-vectors")
    model = fit(distinct, "embedding")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(model, distinct, "embedding", components)
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues[:components]])
    placed = whitened(model, vectors, "embedding", components).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
