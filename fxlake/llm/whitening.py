"""Whitening of embedding vectors: few uncorrelated components of unit variance.

The principal axes of all vectors come from a QR factorisation of the centred
rows, found by shifted CholeskyQR. A pass over the rows adds up their Gram matrix,
whose Cholesky factor R turns them into nearly orthogonal ones (a triangular solve
in each task); the next pass does the same to those. The first factor is
shifted, so that dependent dimensions do no harm. The product of the factors has
the singular values and axes of the rows. Unlike the covariance's own
eigenvectors, these stay accurate when dimensions are nearly dependent.

Tasks send one number per cell of the Gram matrix, so the driver gets dims x dims
numbers however many rows there are. Rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.texts import slices

Change = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: ``rows`` vectors with ``sums`` per dimension.

    ``axes`` holds one column per component, ``variances`` their variances, and
    ``total`` the variance of all dimensions together.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of the vectors, one row each."""
        return np.einsum("ni,ik->nk", vectors - self.sums / self.rows, self.axes / np.sqrt(self.variances))


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete: not NULL, of the usual length, all entries finite.

    The usual length is the one that most complete vectors have, the longer one of equals.
    """
    entry_missing = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    complete = table.where(~entry_missing & (F.size(column) > 0))
    width = (complete.groupBy(F.size(column).alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    return complete.where(F.size(column) == (width.width if width else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Complete vectors of one length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _summed(table: DataFrame, column: str, change: Change) -> np.ndarray:
    """Sum of ``change(vectors)``, an array of any shape, over all rows; flat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in slices(batches, 2000):
            part = change(matrix(batch.column(0))).ravel()
            total = total + part if len(total) else part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = (table.select(column).mapInArrow(run, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    out = np.zeros(cells.num_rows)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """X with X @ upper = rows, for an upper triangular matrix."""
    out = np.empty_like(rows)
    for k in range(upper.shape[1]):
        out[:, k] = (rows[:, k] - np.einsum("ni,i->n", out[:, :k], upper[:k, k])) / upper[k, k]
    return out


def _gram(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ni,nj->ij", rows, rows)


def fit_whitening(table: DataFrame, column: str, components: int = 8, passes: int = 3,
                  prepare: Change = lambda vectors: vectors) -> Whitening | None:
    """Learn the ``components`` strongest principal axes of usable vectors; None without rows.

    ``prepare`` changes a matrix of vectors before anything else. Components
    without variance (beyond rounding) are left out, so there can be fewer.
    """
    first = _summed(table, column, lambda v: np.concatenate(([len(v)], prepare(v).sum(0))))
    if not len(first):
        return None
    rows, sums = int(first[0]), first[1:]
    width, eps = len(sums), np.finfo(float).eps
    factor = np.eye(width)
    for number in range(passes):
        gram = _summed(table, column,
                       lambda v, r=factor: _gram(_solve(prepare(v) - sums / rows, r))).reshape(width, width)
        size = np.trace(gram)
        if not size:
            return Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        shift = size * eps * (11 * (rows + width) if number == 0 else width)
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
    _, values, axes = np.linalg.svd(factor)
    variances = values**2 / rows
    kept = min(components, int((variances > 1e-12 * variances[0]).sum()))
    return Whitening(rows, sums, axes[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(table: DataFrame, column: str, model: Whitening, prepare: Change) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, measured over all rows."""
    count = len(model.variances)
    covariance = _summed(table, column, lambda v: _gram(model.project(prepare(v)))) / model.rows
    return float(np.abs(covariance.reshape(count, count) - np.eye(count)).max()) if count else 0.0


def _fixed_point(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers, in steps of 1/1024 from -100000 steps on."""
    return np.floor(1024 * vectors) + 100_000


RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight whitened components of every complete vector of ``embeddings``.

    One row per vector and component: ``n`` vectors were used; ``deviation`` is the
    squared distance from their mean, times n squared, exact (NULL beyond the range of
    a long); ``explained`` is the component's share of the variance. Vectors
    count in whole steps of 1/1024. Repeated ids and rows stay.
    """
    table = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding")
    model = fit_whitening(table, "embedding", prepare=_fixed_point)
    if model is None:
        return spark.createDataFrame([], RESULT)
    error = identity_error(table, "embedding", model, _fixed_point)
    count, explained = len(model.variances), model.variances / (model.total or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            vectors = _fixed_point(matrix(batch.column(1)))
            apart = model.rows * vectors - model.sums
            fits = np.einsum("ni,ni->n", apart, apart) < 2.0**63 * (1 - 1e-9)
            whole = np.where(fits[:, None], apart, 0).astype(np.int64)
            deviation = pa.array(np.einsum("ni,ni->n", whole, whole), mask=~fits)
            each = np.repeat(np.arange(len(vectors)), count)
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1), len(vectors)), pa.int32()),
                pa.array(np.full(size, model.rows)), deviation.take(pa.array(each)),
                pa.array(model.project(vectors).ravel()),
                pa.array(np.tile(explained, len(vectors))), pa.array(np.full(size, error)),
            ], [field.split()[0] for field in RESULT.split(", ")])

    return table.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, RESULT)
