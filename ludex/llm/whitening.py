"""Whitening of embeddings: uncorrelated components of equal variance, by the leading eigenvectors of the covariance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are whole numbers: floor(SCALE * c) + SHIFT. Larger ones than LARGEST count as that.
SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0 ** 62
#: Eigenvalues closer than this share of the largest have their vectors made orthogonal to each other.
CLUSTER = 1e-3
EPS = np.finfo(np.float64).eps


@dataclass
class Whitening:
    """n vectors with sums per dimension; components (a column each) with their variances, and all of the variance."""

    n: int
    sums: np.ndarray  # of Python integers
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """x - sums / n. The whole part goes first, as the rest is then exact."""
        return (vectors - self.sums // self.n).astype(np.float64) - (self.sums % self.n).astype(np.float64) / self.n


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """One row a vector. Entries are Python integers if 64 bits might not hold their squares."""
    scaled = np.clip(np.floor(np.stack(vectors).astype(np.float64) * SCALE), -LARGEST, LARGEST)
    exact = scaled.astype(np.int64)
    return (exact if np.abs(scaled).max() < 2 ** 27 else exact.astype(object)) + SHIFT


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of Q'AQ for a symmetric A, and Q, by Householder reflections."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value: the negative terms of its Sturm sequence."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) ** 2 * EPS + np.finfo(np.float64).tiny
    term, below = diagonal[0] - at, np.zeros(len(at), int)
    for k in range(len(diagonal)):
        if k:
            term = diagonal[k] - at - side[k - 1] ** 2 / np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, each by halving an interval that holds it."""
    reach = np.abs(np.r_[0, side]) + np.abs(np.r_[side, 0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max() * (1 + EPS) + np.finfo(np.float64).tiny)
    wanted = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        lower = count_below(diagonal, side, middle) >= wanted
        low, high = np.where(lower, low, middle), np.where(lower, middle, high)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector for each of the falling eigenvalues, by inverse iteration. Those of close eigenvalues are
    kept orthogonal in every step, as they would else fall into one direction."""
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size, rng, found, first = values[0], np.random.default_rng(0), np.empty((len(diagonal), len(values))), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * size:
            first = j
        near = found[:, first:j]
        shifted = matrix - (value + 4 * EPS * size * (1 + j - first)) * np.eye(len(diagonal))
        v = rng.standard_normal(len(diagonal))
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= near @ (near.T @ v)
        found[:, j] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to k largest eigenvalues of a covariance and their unit vectors. Directions without variance are left out."""
    if not np.trace(covariance) > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    diagonal, side, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(k, len(diagonal)))
    values = values[values > 8 * len(diagonal) * EPS * values[0]]
    return values, q @ eigenvectors(diagonal, side, values)


def _usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def fit_whitening(vectors: DataFrame, column: str, k: int) -> Whitening | None:
    """Learn from all rows, whose vectors must be usable and of one length; None without rows.

    Each task adds up its own vectors. A sum per dimension and then a sum per pair of dimensions come to the
    driver, however many vectors there are.
    """
    vectors = vectors.select(column)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                total = whole_numbers(batch[column]).astype(object).sum(axis=0)
                yield pd.DataFrame({"i": range(len(total)), "n": len(batch), "total": [Decimal(int(x)) for x in total]})

    rows = (vectors.mapInPandas(sums, "i int, n long, total decimal(38,0)").groupBy("i")
            .agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total")).orderBy("i").collect())
    if not rows:
        return None
    fitted = Whitening(rows[0].n, np.array([int(r.total) for r in rows], dtype=object), np.empty(0), np.empty(0), 0.0)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(rows), len(rows)))
        for batch in batches:
            if len(batch):
                y = fitted.centred(whole_numbers(batch[column]))
                total += y.T @ y
        i, j = np.triu_indices(len(rows))
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    covariance = np.zeros((len(rows), len(rows)))
    for r in vectors.mapInPandas(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        covariance[r.i, r.j] = covariance[r.j, r.i] = r.total / fitted.n
    fitted.variances, fitted.components = leading_components(covariance, k)
    fitted.total = float(np.trace(covariance))
    return fitted


def project(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add __white: the components of each vector over their standard deviations (array), and the vector's
    deviation from the mean, the sum of (n * x - sums)^2, exactly (null from 10^38 on)."""
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("white array<double>, deviation decimal(38,0)")
    def white(batch: pd.Series) -> pd.DataFrame:
        f = shared.value
        x = whole_numbers(batch)
        # n * x - sums = n * y - rest with small y, so that 64 bits mostly hold the sums over a vector.
        y, rest = x - (f.sums // f.n).astype(x.dtype), (f.sums % f.n).astype(np.int64)
        largest = int(np.abs(y).max())
        if largest * max(largest, f.n) * y.shape[1] >= 2 ** 63:
            y = y.astype(object)
        squares, crossed, constant = (y * y).sum(axis=1).tolist(), (y * rest).sum(axis=1).tolist(), sum(int(r) ** 2 for r in rest)
        deviations = [f.n * (f.n * a - 2 * b) + constant for a, b in zip(squares, crossed)]
        return pd.DataFrame({"white": list(f.centred(x) @ f.components / np.sqrt(f.variances)),
                             "deviation": [Decimal(d) if d < 10 ** 38 else None for d in deviations]})

    return vectors.withColumn("__white", white(column))


def identity_error(projected: DataFrame, k: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at the worst entry."""
    white = F.col("__white.white")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = projected.agg(*[F.covar_pop(white[i], white[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_vectors(embeddings: DataFrame, k: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do those of another
    length than most have. Repeated rows count and are returned as often as they occur. Components without
    variance are left out; equal vectors so give no rows. deviation is null if 64 bits don't hold it.
    """
    usable = embeddings.select("vec_id", F.col("embedding").alias("__vector")).filter(_usable(F.col("__vector")))
    size = usable.groupBy(F.size("__vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = usable.filter(F.size("__vector") == (size.size if size else 0))
    fitted = fit_whitening(vectors, "__vector", k)
    components = len(fitted.variances) if fitted else 0
    if not components:
        return embeddings.sparkSession.createDataFrame([], REPORT)
    projected = project(vectors, "__vector", fitted)
    error = identity_error(projected, components)
    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances])
    return (projected.select("vec_id", F.expr("try_cast(__white.deviation as long)").alias("deviation"),
                             F.posexplode("__white.white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


REPORT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
