"""Whitening of embeddings: uncorrelated components of variance 1, largest first.

The covariance is summed up in Spark's tasks, centred before anything is multiplied.
Its size is that of one vector squared, so the rest of the fit takes place on the driver:

1. A covariance less a shift has a polar factor whose eigenvalues are 1 above the shift
   and -1 below it.  The dynamically weighted Halley iteration (QDWH) finds it with a few
   QR decompositions and no eigenvalue solver.
2. From it follow the projectors on the two invariant subspaces.  The covariance is split
   by them, and each half is split again until every subspace is a single component.
   Halves that only hold smaller components than were asked for are left alone.

The components then go to every task, which projects its vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor U of a symmetric matrix ``a = U H`` by the QDWH iteration.

    Eigenvalues within rounding of 0 keep a factor that is neither 1 nor -1.
    """
    k = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(20):
        step = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + step)
        p = root + np.sqrt(8 - 4 * step + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(k)]))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * basis[:k] @ basis[k:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        moved = np.linalg.norm(after - x)
        x = after
        if low > 1 - 10 * EPS and moved < 1e-8:
            break
    return x


def _halves(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces above and below the mean eigenvalue, to rounding at ``scale``."""
    k = len(a)
    mean = np.trace(a) / k
    spread = np.linalg.norm(a - mean * np.eye(k)) / np.sqrt(k)
    rng = np.random.default_rng(k)
    for attempt in range(50):  # a shift that meets an eigenvalue is moved a little
        projector = (polar_factor(a - (mean + spread * attempt / 64 * (-1) ** attempt) * np.eye(k)) + np.eye(k)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < k:
            basis = np.linalg.qr(projector @ rng.standard_normal((k, rank)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            upper, lower = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(lower.T @ a @ upper) <= 100 * k * EPS * scale:
                return upper, lower
    raise ArithmeticError("no shift splits the spectrum")


def _within(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A symmetric matrix restricted to a subspace."""
    part = basis.T @ a @ basis
    return (part + part.T) / 2


def leading_components(a: np.ndarray, count: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are equal to rounding share a subspace; any basis of it is returned.
    """
    k = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    mean = np.trace(a) / k
    if k == 1 or np.linalg.norm(a - mean * np.eye(k)) <= k * EPS * scale:
        return np.diag(a)[:count].copy(), np.eye(k)[:, :count]
    upper, lower = _halves(a, scale)
    values, vectors = leading_components(_within(a, upper), min(count, upper.shape[1]), scale)
    vectors = upper @ vectors
    if len(values) < count:
        smaller, below = leading_components(_within(a, lower), count - len(values), scale)
        values, vectors = np.append(values, smaller), np.hstack([vectors, lower @ below])
    return values, vectors


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The covariance, divisor n, of a single column of equally long vectors around about their mean.

    What ``centre`` misses of the mean is made up for.  Every task sends one matrix, and
    Spark adds these up by cell.
    """
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            own = _matrix(batch.column(0), width) - centre
            own = np.hstack([own, np.ones((len(own), 1))])
            total += own.T @ own
        if total[-1, -1]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros((width + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(width + 1, width + 1)
    total /= max(total[-1, -1], 1.0)
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the given ``sums`` per dimension; ``components`` are unit columns, ``variances`` theirs."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def whiten(self, vector: Column) -> Column:
        """A clean vector's place on every component, in standard deviations."""
        mean, projection = self.mean, self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            found = (_matrix(vectors, len(mean)) - mean) @ projection
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

        return whitened(vector)


def clean_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector can be used, the vector as doubles.

    Rows go if the vector is null or empty or holds a null, NaN or infinite entry, and if it
    isn't as long as most of the others are (of equally frequent lengths the smaller one).
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    clean = rows.withColumn(vector, F.col(vector).cast("array<double>")).where((F.size(vector) > 0) & finite)
    width = clean.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return clean.where(F.size(vector) == (width["width"] if width else 0))


def fit(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening:
    """The whitening of clean vectors by their largest components.

    Directions in which nothing varies are no components, so there may be fewer than
    asked for; without rows there are none.  Sums of whole numbers are exact.
    """
    sums = vectors.select(F.posexplode(vector).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("value").alias("n")).orderBy("at").collect()
    n, totals = (sums[0]["n"] if sums else 0), np.array([r["sum"] for r in sums])
    if not n:
        return Whitening(0, totals, np.empty((0, 0)), np.empty(0), 0.0)
    spread = covariance(vectors.select(vector), totals / n)
    variances, columns = leading_components(spread, min(components, len(totals)))
    real = variances > len(totals) * EPS * max(np.trace(spread), 0.0)
    return Whitening(n, totals, columns[:, real], variances[real], float(np.trace(spread)))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of a column of whitened vectors is from the identity: its largest absolute difference."""
    if not components:
        return 0.0
    return float(np.abs(covariance(whitened, np.zeros(components)) - np.eye(components)).max())
