"""Whitening of vectors: projection on their leading principal components,
each scaled to variance one."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

EPS = np.finfo(float).eps
#: Vectors worked on at a time.
BLOCK = 1024


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix.

    Returns the diagonal, the entries beside it, and the unit vectors of the
    reflections (one per row, the first applied first).
    """
    a, n = a.copy(), len(a)
    mirrors = np.zeros((max(0, n - 2), n))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.sqrt(v @ v)
        if not np.abs(v[1:]).max() > EPS * EPS * size:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.sqrt(v @ v)
        mirrors[k, k + 1 :] = v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def above(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each of ``at``: the signs of a Sturm sequence."""
    tiny = EPS * EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + 1e-300
    q, count = diagonal[0] - at, np.zeros(len(at), np.int64)
    for i in range(len(diagonal)):
        if i:
            q = diagonal[i] - at - beside[i - 1] ** 2 / np.where(np.abs(q) < tiny, -tiny, q)
        count += q > 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, by bisection of all at once."""
    around = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = np.arange(1, k + 1)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        more = above(diagonal, beside, middle) >= rank
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, b: np.ndarray, tiny: float) -> np.ndarray:
    """``(T - shift) x = b`` by elimination with row exchanges."""
    n, x = len(diagonal), b.copy()
    u, v, w = diagonal - shift, np.append(beside, 0.0), np.zeros(n)
    for i in range(n - 1):
        below = beside[i]
        if abs(below) > abs(u[i]):
            u[i], v[i], w[i], u[i + 1], v[i + 1], factor = below, u[i + 1], v[i + 1], v[i], 0.0, u[i] / below
            x[i], x[i + 1] = x[i + 1], x[i]
            u[i + 1] -= factor * v[i]
            v[i + 1] -= factor * w[i]
        else:
            factor = below / (u[i] if abs(u[i]) > tiny else tiny)
            u[i + 1] -= factor * v[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        rest = x[i] - (v[i] * x[i + 1] if i + 1 < n else 0) - (w[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = rest / (u[i] if abs(u[i]) > tiny else tiny)
    return x


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors (rows).

    Each vector comes from inverse iteration; those of close eigenvalues are
    kept at right angles to each other.
    """
    scale = np.abs(a).max(initial=0) or 1.0
    diagonal, beside, mirrors = tridiagonal(a / scale)
    values = leading_values(diagonal, beside, k)
    size = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0) or 1.0
    vectors, rng, first = np.zeros((k, len(a))), np.random.default_rng(1), 0
    for i in range(k):
        if i and values[i - 1] - values[i] > 1e-3 * size:
            first = i
        # Equal eigenvalues are solved a little apart, or they would give one vector.
        shift, x = values[i] - (i - first) * 4 * EPS * size, rng.standard_normal(len(a))
        for _ in range(4):
            x = _solve(diagonal, beside, shift, x / np.abs(x).max(), EPS * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
            x /= np.sqrt(x @ x)
        vectors[i] = x
    for mirror in mirrors[::-1]:
        vectors -= 2 * np.outer(vectors @ mirror, mirror)
    return values * scale, vectors


@dataclass
class Whitening:
    """Fitted on ``n`` vectors of one length with sums ``total``."""

    n: int
    total: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    #: Largest difference between an entry of the whitened vectors' covariance and the identity.
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(vectors), -1)


def _by_width(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Some vectors at a time, all of one length, with their rows."""
    for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
        widths = np.diff(batch.column("v").offsets.to_numpy())
        for width in np.unique(widths).tolist():
            rows = batch if (widths == width).all() else batch.take(pa.array(np.flatnonzero(widths == width)))
            yield width, _matrix(rows.column("v"), kind), rows


def _added(rows: DataFrame, part, kind: type, spark_kind: str) -> dict[int, np.ndarray]:
    """Sums over all vectors of what ``part`` (width, vectors) returns, by width.

    Each task sends one row per entry, and Spark adds them up. What arrives
    here grows with the vectors' length, not with their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for width, x, _ in _by_width(batches, kind):
            some = part(width, x)
            sums[width] = sums[width] + some if width in sums else some
        for width, some in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), width, np.int32)), pa.array(np.arange(len(some))), pa.array(some)], ["width", "at", "x"])

    found = rows.mapInArrow(run, f"width int, at long, x {spark_kind}").groupBy("width", "at").agg(F.sum("x").alias("x"))
    found = found.orderBy("width", "at").toPandas()
    return {int(width): some["x"].to_numpy() for width, some in found.groupby("width")}


def fit_whitening(rows: DataFrame, components: int, kind: type) -> dict[int, Whitening]:
    """Whitening of the vectors ``v``, for each vector length."""
    spark_kind = "long" if kind is np.int64 else "double"
    counted = _added(rows, lambda width, x: np.append(x.sum(0), len(x)).astype(kind), kind, spark_kind)
    sums = {width: (int(s[-1]), s[:-1]) for width, s in counted.items() if width}

    def products(width: int, x: np.ndarray) -> np.ndarray:
        n, total = sums.get(width, (1, np.zeros(0)))
        centred = x - total / n
        return (centred.T @ centred)[np.triu_indices(width)]

    fitted = {}
    for width, upper in _added(rows, products, kind, "double").items():
        n, total = sums[width]
        covariance = np.zeros((width, width))
        covariance[np.triu_indices(width)] = upper / n
        covariance += np.triu(covariance, 1).T
        values, vectors = leading_components(covariance, min(components, width))
        # Directions without spread, up to rounding, can't be scaled to one.
        kept = values > width * EPS * max(values.max(), (np.abs(total / n).max() * EPS) ** 2)
        fitted[width] = Whitening(n, total, covariance.trace(), values[kept], vectors[kept])

    def whitened_products(width: int, x: np.ndarray) -> np.ndarray:
        w = fitted[width].apply(x) if width else np.zeros((len(x), 0))
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    for width, found in _added(rows, whitened_products, kind, "double").items():
        fit = fitted[width]
        k = len(fit.values)
        mean, products_ = found[:k] / fit.n, found[k:].reshape(k, k) / fit.n
        fit.identity_error = float(np.abs(products_ - np.outer(mean, mean) - np.eye(k)).max(initial=0))
    return fitted


def whiten(df: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten all vectors by what is fitted on all of them.

    One row per sound vector: the id column, ``n`` (vectors fitted on),
    ``deviation`` (squared distance from the mean, times n squared),
    ``whitened`` and ``explained`` (an entry for each component: the vector's
    coordinate, and the component's share of the total variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from
    the identity, as the largest difference of an entry).

    Vectors of whole numbers are added up exactly, so ``deviation`` is exact
    too, and null where a long can't hold it. Null vectors and those with null
    or non-finite entries are dropped. Each vector length is fitted by itself.
    Directions in which the vectors don't differ are no components, so equal
    vectors have none. Null ids and repeated rows stay, other columns are
    ignored.
    """
    floating = isinstance(df.schema[vector_col].dataType, ArrayType) and isinstance(df.schema[vector_col].dataType.elementType, (FloatType, DoubleType))
    kind, spark_kind = (np.float64, "double") if floating else (np.int64, "long")
    v = F.col(vector_col).cast(f"array<{spark_kind}>")
    finite = (lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) if floating else (lambda x: x.isNotNull())
    rows = df.where(F.forall(v, finite)).select(F.col(id_col).alias("id"), v.alias("v"))
    shared = df.sparkSession.sparkContext.broadcast(fit_whitening(rows, components, kind))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, x, part in _by_width(batches, kind):
            if width:
                fit = shared.value[width]
                apart = fit.n * x - fit.total
                fits = ((fit.n * x.astype(float) - fit.total) ** 2).sum(1) < 2.0**63
                arrays = [
                    pa.array(np.full(len(x), fit.n)),
                    pa.array((apart * apart).sum(1), mask=~fits if kind is np.int64 else None),
                    pa.array(list(fit.apply(x)), pa.list_(pa.float64())),
                    pa.array([fit.values / (fit.trace or 1)] * len(x), pa.list_(pa.float64())),
                    pa.array(np.full(len(x), fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays([part.column("id"), *arrays], ["id", "n", "deviation", "whitened", "explained", "identity_error"])

    out = rows.mapInArrow(run, f"id {id_type}, n long, deviation {spark_kind}, whitened array<double>, explained array<double>, identity_error double")
    return out.withColumnRenamed("id", id_col)


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1."""
    id_col, n, deviation, *_, error = (F.col(f"`{c}`") for c in whitened.columns)
    rows = whitened.select(id_col, n, deviation, error, F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return rows.select(id_col, (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
