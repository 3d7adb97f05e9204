"""Whitening of vectors: uncorrelated components of variance 1, strongest first.

The components are the eigenvectors of the vectors' covariance. They are found
by divide and conquer on its spectrum: the covariance less a shift has a polar
decomposition whose orthogonal factor is +1 on the eigenvectors above the shift
and -1 on those below. That gives a projector on either subspace, and each is
divided again until its part of the covariance is diagonal. The polar factor
comes from dynamically weighted Halley steps built on QR factorisations (QDWH),
which need no inverse and at most six steps.

Vectors are laid on a grid of whole numbers. Repeats then compare equal, so that
copies don't weigh more than others, and sums are exact in any order. Only sums
over all vectors reach the driver: a number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.vectors import is_finite, matrix, sum_positions
from revlens.sources import storage

COMPONENTS = 16
STEPS = 64  # grid steps that a component of 1.0 has
ORIGIN = 1_000_000  # where the grid puts 0.0
FLAT = 1e-12  # variances below this share of the largest are rounding errors

# Shifts to try, in standard deviations of the eigenvalues from their mean.
SHIFTS = [0.0, 0.37, -0.37, 0.61, -0.61, 0.13, -0.13, 0.83, -0.83, 0.05, -0.05]


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix."""
    x = a / np.linalg.norm(a)
    low = 1e-16  # lower bound of the singular values of x
    eye = np.eye(len(a))
    while abs(1 - low) > 1e-15:
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
    return x


def eigenvectors(a: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Orthonormal columns that make the symmetric matrix ``a`` diagonal.

    ``scale`` is the size below which, times the precision of doubles, entries count as 0.
    """
    size = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    if size < 2 or np.abs(a - np.diag(np.diag(a))).max() <= 4 * np.finfo(float).eps * scale:
        return np.eye(size)
    mean = np.trace(a) / size
    deviation = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    best, left = None, np.inf
    for shift in SHIFTS:
        sign = polar_factor(a - (mean + shift * deviation) * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if not 0 < above < size:
            continue
        # Two passes, so that an unlucky start doesn't cost precision.
        basis = np.random.default_rng(size).normal(size=(size, above))
        for _ in range(2):
            basis = np.linalg.qr((sign @ basis[:, :above] + basis[:, :above]) / 2, mode="complete")[0]
        divided = basis.T @ a @ basis
        coupling = np.abs(divided[:above, above:]).max()
        if coupling < left:
            best, left = (basis, divided, above), coupling
        if coupling <= 16 * np.finfo(float).eps * scale:
            break
    if best is None:  # eigenvalues that no shift can tell apart
        return np.eye(size)
    basis, divided, above = best
    return np.hstack([basis[:, :above] @ eigenvectors(divided[:above, :above], scale), basis[:, above:] @ eigenvectors(divided[above:, above:], scale)])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int  # distinct vectors
    sums: np.ndarray  # of every dimension, exact
    components: np.ndarray  # a column each, strongest first
    variances: np.ndarray  # of the vectors along each component
    total_variance: float
    identity_error: float = 0.0  # largest absolute entry of the whitened vectors' covariance less the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole steps are taken off before anything is rounded."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distances from the mean, times ``n`` squared: whole numbers."""
        steps, rest = x - self.sums // self.n, (self.sums % self.n).astype(object)
        squares, products = (steps**2).sum(axis=1).tolist(), (steps.astype(object) @ rest).tolist() if len(x) else []
        return [self.n**2 * s - 2 * self.n * p + int((rest**2).sum()) for s, p in zip(squares, products)]


def to_grid(vector: Column) -> Column:
    """Whole numbers for the components of a vector, rounded down; NULL unless all are finite numbers."""
    whole = F.transform(vector.cast("array<double>"), lambda v: F.floor(v * STEPS) + ORIGIN)
    return F.when(is_finite(vector.cast("array<double>")), whole)


def _covariance(vectors: DataFrame, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean products of the dimensions of ``centred(vectors)``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = centred(matrix(batch.column("x"), size))
            total = total + x.T @ x
        if np.ndim(total):
            rows = range(len(total))
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int32()), "values": pa.array([total[i, i:].tolist() for i in rows])})

    found = sum_positions(vectors.mapInArrow(add, "row int, values array<double>"), "row")
    upper = np.zeros((len(found), len(found)))
    for (row,), values in found.items():
        upper[row, row:] = values
    return (upper + np.triu(upper, 1).T) / n


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors on the grid, with its error measured on them.

    Vectors that are NULL or hold NULL or non-finite components don't count, nor
    do those shorter than the longest. Directions in which vectors don't differ
    are no components, so there may be fewer than asked for, and none without vectors.
    """
    storage.ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = embeddings.select(to_grid(F.col(vector)).alias("x")).where("x is not null").distinct().checkpoint()
    size = vectors.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = vectors.where(F.size("x") == size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            total[:size] += matrix(batch.column("x"), size).sum(axis=0)
            total[size] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"values": pa.array([total.tolist()], pa.list_(pa.int64()))})

    *sums, n = sum_positions(vectors.mapInArrow(add, "values array<bigint>"))[()].tolist()
    plain = Whitening(n, np.array(sums), np.eye(size), np.ones(size), 0.0)
    covariance = _covariance(vectors, size, n, plain.centred)
    basis = eigenvectors(covariance)
    variances = (basis * (covariance @ basis)).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > FLAT * max(variances.max(), FLAT)]
    model = Whitening(n, plain.sums, basis[:, order], variances[order], float(np.trace(covariance)))
    if not len(order):
        return model
    return replace(model, identity_error=float(np.abs(_covariance(vectors, size, n, model.whiten) - np.eye(len(order))).max()))


def transform(embeddings: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened vectors: ``key, deviation, whitened``.

    ``deviation`` is the squared distance from the mean in grid steps, times the
    squared number of fitted vectors, which makes it exact. Rows whose vector is
    NULL or holds NULL or non-finite components are dropped; of vectors of
    another length than the model's, both values are NULL. Other columns are left out.
    """
    size = len(model.sums)
    rows = embeddings.select(F.col(key).alias("id"), to_grid(F.col(vector)).alias("x")).where("x is not null")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.diff(batch.column("x").offsets.to_numpy()) == size
            x = matrix(batch.column("x").filter(pa.array(fits)), size)
            deviations, whitened = iter(model.deviations(x)), iter(model.whiten(x).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([Decimal(next(deviations)) if f else None for f in fits], pa.decimal128(38, 0)),
                    pa.array([next(whitened) if f else None for f in fits], pa.list_(pa.float64())),
                ],
                ["id", "deviation", "whitened"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(write, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", key)
