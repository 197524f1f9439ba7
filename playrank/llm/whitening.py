"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors form a matrix with a row for each of them. Each pass over the rows sums up their Gram
matrix in the tasks; its Cholesky factor makes the columns nearly orthonormal when the rows are solved
against it, and the next pass does so again for the solved rows. A small shift keeps the first matrix
positive definite. The product of the factors is the R of a QR decomposition, found without ever
squaring the matrix's condition number for good: its singular values and vectors are those of all
rows. Only matrices as large as a vector is long reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.stored import stored
from playrank.llm.vectors import matrices, usual_length

#: Passes that make the columns orthonormal.
PASSES = 3
#: Groups in which the tasks' matrices are added up before the driver adds the last ones.
SUMS = 16
#: A component counts only if its deviation is at least this share of the first one's.
LEAST = 1e-9


def summed_gram(rows: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``y.T @ y`` over all vectors, where ``y`` is ``change(x)`` for the rows ``x`` of a slice."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in matrices(batches, "x"):
            y = change(x)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["gram"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for value in batch.column("gram"):
                total += np.frombuffer(value.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["gram"])

    partial = rows.select("x").mapInArrow(gram, "gram binary").repartition(SUMS).mapInArrow(add, "gram binary")
    return sum((np.frombuffer(r["gram"]) for r in partial.collect()), np.zeros(size * size)).reshape(size, size)


def triangular_factor(rows: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The R of a QR decomposition of the centred rows."""
    r = np.eye(size)
    for number in range(PASSES):
        def orthogonal(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            return np.linalg.solve(r.T, centred(x).T).T

        gram = summed_gram(rows, size, orthogonal)
        shifted = gram + 11 * size * np.finfo(float).eps * (np.trace(gram) or 1.0) * np.eye(size)
        try:
            factor = np.linalg.cholesky(gram if number else shifted)
        except np.linalg.LinAlgError:  # the rows don't vary in some direction
            factor = np.linalg.cholesky(shifted)
        r = factor.T @ r
    return r


@dataclass
class Whitening:
    """Mean, components and deviations of ``n`` distinct vectors. ``error`` tells how far the whitened ones'
    covariance is from the identity, at its worst entry."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one per column, by falling deviation
    deviations: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / self.deviations


def fit_whitening(vectors: DataFrame, components: int, vector_column: str = "x") -> Whitening | None:
    """Fit the first ``components`` on each distinct vector once, however often it occurs.

    Takes whole-number vectors without null components. If they differ in length, the most frequent length
    counts (of equally frequent ones the largest). Directions in which the vectors don't vary give no component.
    Returns None without vectors.
    """
    x = F.col(vector_column)
    distinct = stored(vectors.where(x.isNotNull() & (F.size(x) > 0)).select(x.alias("x")).distinct(), "whitening")
    size, n = usual_length(distinct, "x")
    if n == 0:
        return None
    rows = distinct.where(F.size("x") == size)
    sums = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total")).orderBy("at")
    fit = Whitening(n, np.array([r["total"] for r in sums.collect()], float), np.eye(size), np.ones(size), np.ones(size))
    _, values, axes = np.linalg.svd(triangular_factor(rows, size, fit.centred))
    share = values**2 / ((values**2).sum() or 1.0)
    kept = min(components, int((values > LEAST * values[0]).sum())) if n > 1 else 0
    fit.components, fit.deviations, fit.explained = axes[:kept].T, values[:kept] / np.sqrt(n), share[:kept]
    if kept:
        fit.error = float(np.abs(summed_gram(rows, kept, fit.apply) / n - np.eye(kept)).max())
    return fit


def whiten(vectors: DataFrame, fit: Whitening | None, id_column: str = "vec_id", vector_column: str = "x") -> DataFrame:
    """``whitened`` coordinates of every row's vector, and ``deviation``, its squared distance from the mean times n squared.

    ``deviation`` is exact, and null where no 64-bit number holds it. Vectors that are null or not as long as the
    fitted ones are left out. Repeated rows and rows without an id stay as they are.
    """
    size = len(fit.sums) if fit else 0
    rows = vectors.where(F.size(vector_column) == size).select(id_column, F.col(vector_column).alias("x")) if fit else vectors.select(
        id_column, F.col(vector_column).alias("x")).limit(0)
    kind = vectors.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [int(s) for s in fit.sums]
        for part, x in matrices(batches, "x"):
            furthest = fit.n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
            if furthest**2 * size < 1 << 63:
                squares = ((fit.n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
            else:  # whole numbers of any size
                squares = ((fit.n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1).tolist()
            whitened = fit.apply(x)
            yield pa.RecordBatch.from_arrays([
                part.column(id_column), pa.array([s if s < 1 << 63 else None for s in squares], pa.int64()),
                pa.array(list(whitened), pa.list_(pa.float64()))], names=[id_column, "deviation", "whitened"])

    return rows.mapInArrow(run, f"`{id_column}` {kind}, deviation bigint, whitened array<double>")
