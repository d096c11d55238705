"""Whitens embeddings: uncorrelated components of unit variance, the strongest first.

The covariance is summed up by Spark over all distinct vectors.  Its leading
eigenvectors are then found on the driver, whose matrix is as wide as a vector:
Householder reflections make it tridiagonal, counting sign changes (Sturm)
brackets the largest eigenvalues by bisection, and inverse iteration finds
their vectors, kept orthogonal within clusters of close eigenvalues.  All
vectors are projected on them inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.vector_arrays import integer_matrices, scaled_vectors
from cardwright.session import stored
from cardwright.sources.tables import read_table

COMPONENTS = 4
SCALE = 256.0
LARGEST = 1 << 31
EPSILON = np.finfo(np.float64).eps
# Eigenvalues this close, relative to the matrix, form a cluster.
CLUSTER = 1e-3
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflections) of a symmetric matrix, by Householder reflections."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.sqrt(v @ v)
        v[0] += length if v[0] >= 0 else -length
        norm = v @ v
        if norm > 0:
            v /= np.sqrt(norm)
            block = a[k + 1 :, k + 1 :]
            p = block @ v
            w = p - (v @ p) * v
            block -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = a[k, k + 1] = -length if a[k + 1, k] >= 0 else length
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def _size(diagonal: np.ndarray, off: np.ndarray) -> float:
    """Largest absolute entry of a tridiagonal matrix, 1 if all are 0."""
    return max(float(np.abs(diagonal).max()), float(np.abs(off).max(initial=0))) or 1.0


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound (Sturm count)."""
    least = EPSILON * _size(diagonal, off)
    counts, pivot = np.zeros(len(bounds), np.int64), np.ones(len(bounds))
    for d, squared in zip(diagonal, np.append(0.0, off * off)):
        pivot = d - bounds - squared / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        counts += pivot < 0
    return counts


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues, falling, by bisection down to the last bit."""
    around = np.append(np.abs(off), 0.0) + np.append(0.0, np.abs(off))
    low, high = (np.full(count, v) for v in ((diagonal - around).min(), (diagonal + around).max()))
    wanted = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; zero pivots become ``least``."""
    n = len(diagonal)
    d, upper, second, y = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n, right.tolist()
    for i, below in enumerate(off.tolist()):
        following = d[i + 1], upper[i + 1]
        if abs(below) > abs(d[i]):
            factor = d[i] / below
            d[i], (d[i + 1], upper[i + 1]) = below, (upper[i] - factor * following[0], -factor * following[1])
            upper[i], second[i] = following
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
        else:
            factor = below / (d[i] if d[i] else least)
            d[i + 1] -= factor * upper[i]
            y[i + 1] -= factor * y[i]
    for i in range(n - 1, -1, -1):
        rest = y[i] - (upper[i] * y[i + 1] if i + 1 < n else 0.0) - (second[i] * y[i + 2] if i + 2 < n else 0.0)
        y[i] = rest / (d[i] if abs(d[i]) > least else least)
    return np.array(y)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, off, reflections = tridiagonal(matrix)
    count = min(count, len(matrix))
    values = leading_eigenvalues(diagonal, off, count)
    size = _size(diagonal, off)
    vectors, random = np.zeros((len(matrix), count)), np.random.default_rng(5)
    for i, value in enumerate(values):
        close = [j for j in range(i) if abs(values[j] - value) <= CLUSTER * size]
        # Equal eigenvalues are set apart a little, so that their iterations differ.
        shift = value - len(close) * 4 * EPSILON * size
        v = random.standard_normal(len(matrix))
        for _ in range(INVERSE_STEPS):
            v = _solve(diagonal - shift, off, v / np.sqrt(v @ v), EPSILON * size)
            v /= np.abs(v).max()
            for _ in range(2):
                v -= vectors[:, close] @ (vectors[:, close].T @ v)
        vectors[:, i] = v / np.sqrt(v @ v)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values, vectors * signs


@dataclass
class Fit:
    """What whitening needs to know about all vectors of one length."""

    n: int
    sums: list[int]
    values: np.ndarray | None = None
    projection: np.ndarray | None = None
    trace: float = 0.0
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.projection

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of (n * x - sums)**2.  Overflow wraps around, so every result that fits 64 bits is exact."""
        whole = lambda v: np.array(v & ((1 << 64) - 1), np.uint64).astype(np.int64)
        apart = x * whole(self.n) - np.array([whole(s) for s in self.sums], np.int64)
        return (apart * apart).sum(axis=1)


def _product_sums(distinct: DataFrame, features: dict[int, Callable[[np.ndarray], np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length, the sum over all vectors of the products of every two features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in integer_matrices(batch):
                values = features[size](x)
                totals[size] = totals.get(size, 0) + values.T @ values
        for size, total in totals.items():
            first, second = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), size, np.int32)), pa.array(first), pa.array(second), pa.array(total[first, second])],
                ["size", "first", "second", "total"])

    rows = distinct.mapInArrow(run, "size int, first bigint, second bigint, total double").groupBy("size", "first", "second").agg(
        F.sum("total").alias("total")).toArrow().to_pandas()
    out = {}
    for size, cells in rows.groupby("size"):
        total = np.zeros((cells["first"].max() + 1,) * 2)
        total[cells["first"], cells["second"]] = total[cells["second"], cells["first"]] = cells["total"]
        out[int(size)] = total
    return out


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors (at place -1) and sum of every component, by length."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, _, x in integer_matrices(batch):
            totals[size] = totals.get(size, 0) + np.append(len(x), x.sum(axis=0))
    for size, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(total), size, np.int32)), pa.array(np.arange(-1, size)), pa.array(total)], ["size", "place", "total"])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """The whitening of every vector length, from packed vectors that each occur once."""
    sums = distinct.mapInArrow(_component_sums, "size int, place bigint, total bigint").groupBy("size", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("size", "place").collect()
    fits: dict[int, Fit] = {}
    for row in sums:
        if row["place"] < 0:
            fits[row["size"]] = Fit(int(row["total"]), [])
        else:
            fits[row["size"]].sums.append(int(row["total"]))
    fits = {size: fit for size, fit in fits.items() if size}
    distinct = distinct.where("size > 0")
    for size, products in _product_sums(distinct, {size: fit.centred for size, fit in fits.items()}).items():
        fit, covariance = fits[size], products / fits[size].n
        fit.trace = float(np.trace(covariance))
        fit.values, vectors = leading_eigenvectors(covariance, components)
        fit.values = np.where(fit.values > size * EPSILON * fit.trace, fit.values, 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            fit.projection = np.where(fit.values > 0, vectors / np.sqrt(fit.values), np.nan)
    with_one = lambda fit: lambda x: np.column_stack([np.ones(len(x)), fit.whitened(x)[:, fit.values > 0]])
    for size, products in _product_sums(distinct, {size: with_one(fit) for size, fit in fits.items()}).items():
        means = products[0, 1:] / fits[size].n
        covariance = products[1:, 1:] / fits[size].n - np.outer(means, means)
        if len(covariance):
            fits[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fits


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: float = SCALE) -> DataFrame:
    """The leading whitened components of every vector, one row each.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components are scaled and
    rounded down to integers x; each distinct x counts once in the fit, however
    many rows hold it.  Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (sum of (n * x - sum)**2
    over the components of x), ``whitened``, ``explained`` (share of the total
    variance) and ``identity_error`` (how far the covariance of the whitened
    components is from the identity, at most).

    Null vectors and those with a null, NaN or infinite component are left out.
    Vectors of different lengths are fitted apart.  A component without variance
    has null in ``whitened``, and without any variance ``explained`` and
    ``identity_error`` are null too.  Vectors shorter than ``components`` have
    fewer rows, empty ones none.  Rows with null or repeated ids are kept.
    """
    fits = fit_whitening(stored(scaled_vectors(vectors, scale, LARGEST).distinct()), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in integer_matrices(batch):
                if not size:
                    continue
                fit = fits[size]
                k = len(fit.values)
                each = lambda values: pa.array(np.repeat(values, k))
                explained = fit.values / fit.trace if fit.trace > 0 else np.full(k, np.nan)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(rows, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    each(np.full(len(rows), fit.n)), each(fit.deviation(x)),
                    pa.array(fit.whitened(x).reshape(-1), from_pandas=True),
                    pa.array(np.tile(explained, len(rows)), from_pandas=True),
                    pa.array([fit.identity_error] * (k * len(rows)), pa.float64()),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return scaled_vectors(vectors, scale, LARGEST, "vec_id").mapInArrow(
        project, f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))
