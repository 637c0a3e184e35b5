"""Whitening of vectors: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.llm.vectors import matrices

#: Sweeps over all pairs of columns; about ten reach double precision.
MOST_SWEEPS = 60

_PARTS = "key long, sums array<double>"


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` learns of `n` vectors.

    `sums` holds the sum of each dimension, exact for integers while it stays
    under 2^53.  The columns of `components` are unit vectors, ordered by
    falling variance; `total_variance` is that of all dimensions together.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and rows of the usable vectors, one pair for each number of dimensions."""
    return matrices(pa.array(np.arange(len(vectors))), vectors)


def _parts(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(list(sums), pa.list_(pa.float64()))], ["key", "sums"])


def _added(parts: DataFrame) -> dict[int, np.ndarray]:
    """The tasks' partial sums, added up per key on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = sums.values.to_numpy()
                total[key] = total[key] + values if key in total else values.copy()
        if total:
            yield _parts(np.array(list(total)), list(total.values()))

    return {r["key"]: np.array(r["sums"]) for r in parts.repartition("key").mapInArrow(add, _PARTS).collect()}


def pivoted_cholesky(square: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = `square`, triangular once its rows are in pivot order.

    Each step takes the largest diagonal entry that is left, and stops when
    what is left is rounding error.  So L has as many columns as `square` has rank.
    """
    size = len(square)
    left = square.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0)
    factor = np.zeros((size, size))
    done = np.zeros(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(done, -np.inf, left)))
        if left[pivot] <= least:
            return factor[:, :k]
        root = np.sqrt(left[pivot])
        column = (square[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / root
        column[done], column[pivot] = 0, root
        factor[:, k] = column
        left -= column**2
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: turn pairs of columns until all are at right angles.

    The result R keeps R @ R.T = `factor` @ `factor`.T.  The pairs of a round
    share no column, so a round is one step over all of them.
    """
    count = factor.shape[1]
    columns = np.hstack([factor, np.zeros((len(factor), count % 2))])
    order = np.arange(columns.shape[1])
    half = len(order) // 2
    small = np.finfo(float).eps * np.sqrt(len(factor)) * 2
    for _ in range(MOST_SWEEPS if half else 0):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[:half], order[: half - 1 : -1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > small * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                a, b, x, y = a[skew], b[skew], x[:, skew], y[:, skew]
                slope = (yy[skew] - xx[skew]) / (2 * xy[skew])
                tangent = np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[:, a] = cosine * (x - tangent * y)
                columns[:, b] = cosine * (y + tangent * x)
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    return columns[:, :count]


def fit_whitening(rows: DataFrame) -> Whitening:
    """Learn the whitening of the column `embedding` over all rows.

    Left out are NULL and empty vectors, and vectors with a NULL or a component
    that isn't finite.  If lengths differ, the commonest one counts (of several,
    the largest).  Repeated rows count each.  Dimensions that never vary, or that
    follow from others, give no component of their own; without rows there is none.

    One pass adds up the dimensions and a second the products of centred values.
    Tasks send one sum and one matrix each; the driver gets the total, whose size
    depends on the number of dimensions alone.  It factors the scatter by
    pivoted Cholesky and turns the factor's columns until they are orthogonal:
    their squared lengths are the scatter's eigenvalues, their directions its
    eigenvectors.  No product of the factor with itself is formed, so small
    eigenvalues keep their accuracy.
    """
    vectors = rows.select("embedding")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _by_length(batch.column(0)):
                found = np.append(matrix.sum(0), len(matrix))
                total[matrix.shape[1]] = total.get(matrix.shape[1], 0) + found
        if total:
            yield _parts(np.array(list(total)), list(total.values()))

    by_length = _added(vectors.mapInArrow(sums, _PARTS))
    if not by_length or not max(s[-1] for s in by_length.values()):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = max(by_length, key=lambda length: (by_length[length][-1], length))
    n, total = int(by_length[size][-1]), by_length[size][:-1]
    mean = total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            for _, matrix in _by_length(batch.column(0)):
                if matrix.shape[1] == size:
                    centred = matrix - mean
                    scatter += centred.T @ centred
        if scatter.any():
            yield _parts(np.arange(size), scatter)

    by_row = _added(vectors.mapInArrow(products, _PARTS))
    scatter = np.array([by_row[i] for i in range(size)]) if by_row else np.zeros((size, size))
    turned = orthogonal_columns(pivoted_cholesky((scatter + scatter.T) / 2))
    lengths = np.linalg.norm(turned, axis=0)
    order = np.argsort(-lengths, kind="stable")
    components = turned[:, order] / lengths[order]
    largest = np.abs(components).argmax(axis=0)
    components *= np.sign(components[largest, np.arange(len(order))])
    return Whitening(n, total, components, lengths[order] ** 2 / n, float(np.trace(scatter)) / n)


def whiten(rows: DataFrame, fitted: Whitening, components: int | None = None) -> DataFrame:
    """The rows with `whitened`, their first `components` components (all if not given).

    Rows whose `embedding` the fit would leave out, or of another length, are
    left out.  All other columns stay; one named `whitened` is replaced.
    """
    axes = (fitted.components / np.sqrt(fitted.variances))[:, :components]
    mean = fitted.mean
    rows = rows.drop("whitened")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _by_length(batch.column("embedding")):
                if matrix.shape[1] == len(mean):
                    found = (matrix - mean) @ axes
                    ends = np.arange(len(at) + 1, dtype=np.int32) * axes.shape[1]
                    lists = pa.ListArray.from_arrays(ends, found.ravel())
                    yield pa.record_batch([*batch.take(pa.array(at)).columns, lists], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(project, rows.limit(0).withColumn("whitened", F.array().cast("array<double>")).schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of `whitened` is from the identity: the largest difference of an entry."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    column = F.col("whitened")
    found = whitened.agg(*(F.covar_pop(column[i], column[j]) for i, j in pairs)).first()
    return max(abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, pairs))
