"""Whitened embeddings: vectors on the leading principal components of all of them, each with variance one.

Spark sums up the vectors, then the products of the centred vectors, so that a large common offset costs no precision.
The covariance, whose size only depends on the number of dimensions, is taken apart on the driver: Householder
reflections make it tridiagonal, bisection with Sturm counts finds the leading eigenvalues, and inverse iteration their
vectors, made orthogonal again where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components that are kept at most.
COMPONENTS = 32
#: Components with a smaller part of the largest variance than this are rounding errors.
LEAST_VARIANCE = 1e-12
#: Eigenvalues closer than this part of the matrix norm share a cluster.
_CLUSTER = 1e-3


class Sums(NamedTuple):
    """Number of vectors and their sum in each dimension, exact for whole numbers."""

    n: int
    total: list

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` minus the mean, of which the whole part goes first and exactly."""
        whole = [t // self.n for t in self.total]
        return vectors - np.array(whole, float) - np.array([(t - w * self.n) / self.n for t, w in zip(self.total, whole, strict=True)])


class Whitening(NamedTuple):
    """Sums, total variance, and the eigenvalues and unit eigenvectors (columns) by falling eigenvalue."""

    sums: Sums
    variance: float
    values: np.ndarray
    components: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    entries = vector.cast("array<double>")
    return F.coalesce(F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed_up(df: DataFrame, vector_col: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, float]:
    """Sum of ``part(vectors)``, an array, over all vectors, by place."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(b.column(0))) for b in batches if len(b))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["part"])

    each = df.select(vector_col).mapInArrow(parts, f"part array<{kind}>").select(F.posexplode("part"))
    return {r["pos"]: r["total"] for r in each.groupBy("pos").agg(F.sum("col").alias("total")).collect()}  # a row per place


def sum_up(df: DataFrame, vector_col: str) -> Sums:
    """Sums of a column of vectors with equally many entries."""
    kind = df.schema[vector_col].dataType.elementType
    whole = kind.typeName() in ("byte", "short", "integer", "long")
    found = _summed_up(df, vector_col, lambda x: np.append(x.sum(axis=0), len(x)), "bigint" if whole else "double")
    total = [found[i] for i in range(len(found))] or [0]
    return Sums(int(total[-1]), total[:-1])


def covariance(df: DataFrame, vector_col: str, sums: Sums) -> np.ndarray:
    """Covariance of all vectors, with their number as divisor."""

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = sums.centred(vectors)
        return (centred.T @ centred).ravel()

    size, found = len(sums.total), _summed_up(df, vector_col, products, "double")
    matrix = np.array([found[i] for i in range(size * size)]).reshape(size, size) / sums.n
    return (matrix + matrix.T) / 2


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = 2 * rest @ v
        w = p - (v @ p) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of a tridiagonal matrix lie below each ``x``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, q = np.zeros(len(x), int), np.ones(len(x))
    for d, e in zip(diagonal, np.append(0.0, beside), strict=True):
        q = d - x - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, by bisection."""
    n, around = len(diagonal), np.append(np.abs(beside), 0.0) + np.append(0.0, np.abs(beside))
    low, high = np.full(k, np.min(diagonal - around)), np.full(k, np.max(diagonal + around))
    place = n - 1 - np.arange(k)
    for _ in range(128):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, beside, middle) <= place
        if np.all((middle == low) | (middle == high)):
            break
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of ``(T - value) x = right`` for each value and column, by elimination with row exchanges."""
    n, least = len(diagonal), np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0)) or 1.0)
    upper, x = np.zeros((3, n, len(values))), right.copy()
    now = np.stack([diagonal[0] - values, np.full(len(values), beside[0] if n > 1 else 0.0), np.zeros(len(values))])
    for i in range(n - 1):
        below = np.stack([np.full(len(values), beside[i]), diagonal[i + 1] - values, np.full(len(values), beside[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(now[0])
        pivot, other = np.where(swap, below, now), np.where(swap, now, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        pivot[0] = np.where(np.abs(pivot[0]) < least, least, pivot[0])
        factor = other[0] / pivot[0]
        x[i + 1] -= factor * x[i]
        upper[:, i] = pivot
        now = np.stack([other[1] - factor * pivot[1], other[2] - factor * pivot[2], np.zeros(len(values))])
    now[0] = np.where(np.abs(now[0]) < least, least, now[0])
    upper[:, n - 1] = now
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                x[i] -= upper[step, i] * x[i + step]
        x[i] /= upper[0, i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    diagonal, beside, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    norm = max(np.abs(values).max(initial=0.0), np.abs(diagonal).max())
    clusters = np.split(np.arange(k), np.flatnonzero(-np.diff(values) > _CLUSTER * norm) + 1)
    vectors = np.random.default_rng(0).normal(size=(len(matrix), k))
    for _ in range(4):
        vectors = _solve(diagonal, beside, values, vectors)
        vectors /= np.linalg.norm(vectors, axis=0)
        for cluster in clusters:
            for i in cluster[1:]:
                for _ in range(2):  # once is not enough for nearly parallel vectors
                    earlier = vectors[:, cluster[0] : i]
                    vectors[:, i] -= earlier @ (earlier.T @ vectors[:, i])
                    vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for at, v in reversed(list(enumerate(reflections, 1))):
        vectors[at:] -= 2 * np.outer(v, v @ vectors[at:])
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def learn(df: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Whitening of a column of :func:`usable` vectors with equally many entries.

    It has fewer components if the vectors vary in fewer directions, and none without vectors or if all are equal.
    """
    sums = sum_up(df, vector_col)
    if not sums.n:
        return Whitening(sums, 0.0, np.zeros(0), np.zeros((0, 0)))
    matrix = covariance(df, vector_col, sums)
    values, vectors = leading_components(matrix, components)
    real = values > LEAST_VARIANCE * max(values.max(), 0.0)
    return Whitening(sums, float(np.trace(matrix)), values[real], vectors[:, real])


def whitened(vector: str | Column, model: Whitening) -> Column:
    """Each vector's place on the components of ``model``, an array of doubles by falling variance."""
    scaled = model.components / np.sqrt(model.values)  # at most dimensions x components numbers

    def project(vectors: pa.Array) -> pa.Array:
        found = model.sums.centred(_rows(vectors)) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * scaled.shape[1], pa.int32()), pa.array(found.ravel()))

    return F.arrow_udf(project, "array<double>")(vector)


def squared_deviation(vector: str | Column, sums: Sums) -> Column:
    """Sum over all dimensions of ``(n * x - total) ** 2`` for vectors of whole numbers; null if it exceeds a long."""
    total = np.array(sums.total, np.int64)

    def measure(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.int64())
        x = _rows(vectors)
        about = ((x.astype(float) * sums.n - total) ** 2).sum(axis=1)
        exact = ((x * np.int64(sums.n) - total) ** 2).sum(axis=1)  # right modulo 2**64, thus right if it fits
        return pa.array(exact, mask=about >= 2.0**63)

    return F.arrow_udf(measure, "long")(vector)
