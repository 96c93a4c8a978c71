"""Whitening of embeddings along the main components of their covariance.

The covariance of all distinct vectors is summed up by Spark; it is as wide as
one vector.  Its eigenvectors come from spectral divide and conquer: the polar
factor of the covariance less a shift is +1 on the components above the shift
and -1 on those below, so it yields a projector on each side.  Each side is then
split in the same way until single components are left.  The polar factor comes
from Halley's iteration with dynamic weights (QDWH), which needs only QR steps.

Vectors are rounded to whole steps first, so copies that differ by noise below
one step count once and the sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.runtime import scratch_path

#: Steps in one unit of an entry.
STEPS = 256
EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its matrix sign."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:  # the shift is an eigenvalue
        low = EPS
    low = min(max(low, EPS), 1.0)
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a_ = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (a_ - 1) ** 2 / 4
        c = a_ + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a_ - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(low * (a_ + b * square) / (1 + c * square), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(4 * EPS) and 1 - low < 10 * EPS:
            break
    return x


def main_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns."""
    noise = len(a) * EPS * np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray, wanted: int) -> Iterator[tuple[float, np.ndarray]]:
        size, diagonal = len(part), np.diag(part)
        spread = np.linalg.norm(part - np.diag(diagonal))
        low, high = diagonal.min() - spread - noise, diagonal.max() + spread + noise
        shift = float(np.median(diagonal)) if size > 2 else diagonal.mean()
        while spread > noise and high - low > noise:
            above = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
            n = round(float(np.trace(above)))
            if 0 < n < size:
                start = np.random.default_rng(0).standard_normal((size, n))
                both, _ = np.linalg.qr(above @ np.linalg.qr(above @ start)[0], mode="complete")
                for side, own in ((both[:, :n], wanted), (both[:, n:], wanted - n)):
                    if own > 0:
                        inner = side.T @ part @ side
                        yield from split((inner + inner.T) / 2, basis @ side, own)
                return
            low, high = (low, shift) if n == 0 else (shift, high)
            shift = (low + high) / 2
        # nothing is left beside the diagonal, or the eigenvalues are equal
        yield from ((float(diagonal[k]), basis[:, k]) for k in range(size))

    found = sorted(split(a, np.eye(len(a)), most), key=lambda p: -p[0])[:most]
    return np.array([e for e, _ in found]), np.column_stack([v for _, v in found]) if found else np.empty((len(a), 0))


class Whitening(NamedTuple):
    """Moments of the distinct vectors, and the components: ``values`` are the
    eigenvalues, ``vectors`` the eigenvectors as columns, ``error`` the largest
    entry by which the covariance of the whitened vectors misses the identity."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.vectors / np.sqrt(self.values)


def whole_steps(vector: Column) -> Column:
    """A vector in whole steps; null when an entry is null or not finite."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def summed(vectors: DataFrame, rows_of: object, width: int) -> np.ndarray:
    """Sum over all vectors of a function from the matrix of a batch to a matrix
    of ``width`` columns.  Spark adds up the parts of the tasks, entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = rows_of(matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total.astype(float)))], ["row", "entries"])

    parts = vectors.mapInArrow(run, "row bigint, entries array<double>").select("row", F.posexplode("entries").alias("column", "entry"))
    entries = parts.groupBy("row", "column").agg(F.sum("entry").alias("entry")).toPandas()
    total = np.zeros((int(entries["row"].max()) + 1 if len(entries) else 0, width))
    total[entries["row"], entries["column"]] = entries["entry"]
    return total


def fit_whitening(steps: DataFrame, components: int) -> Whitening:
    """Fit on the distinct vectors of the only column of ``steps``, which all
    have one length.  Components without variance are left out."""
    spark, path = steps.sparkSession, scratch_path(steps.sparkSession, "distinct-vectors")
    steps.distinct().write.parquet(path)
    distinct = spark.read.schema(steps.schema).parquet(path)
    name = steps.columns[0]
    totals = distinct.select(F.posexplode(name).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("place").collect()
    n, sums = (totals[0]["n"] if totals else 0), np.array([r["sum"] for r in totals], np.int64)
    if n == 0:
        return Whitening(0, sums, 0.0, np.empty(0), np.empty((len(sums), 0)), 0.0)
    mean = sums / n
    covariance = summed(distinct, lambda x: (x - mean).T @ (x - mean), len(sums)) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = main_components(covariance, components)
    real = values > len(sums) * EPS * max(values.max(initial=0), 0)
    fitted = Whitening(n, sums, float(np.trace(covariance)), values[real], vectors[:, real], 0.0)
    if not real.any():
        return fitted
    white = summed(distinct, lambda x: fitted.apply(x).T @ fitted.apply(x), int(real.sum())) / n
    return fitted._replace(error=float(np.abs(white - np.eye(len(white))).max()))


def whitened_embeddings(table: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the main components, in standard deviations.

    Returns one row per vector and component: ``id_col, component, n, deviation,
    whitened, explained, identity_error``.  ``n`` vectors are distinct;
    ``deviation`` is the exact squared distance from their mean times n squared,
    null where it exceeds a long.  ``explained`` is the component's share of all
    variance.  Vectors that are null or empty, hold a null or a value that is
    not finite, or are not of the commonest length (the longest of equally
    common ones) are left out.  Repeated rows and ids count by row.
    """
    rows = table.select(id_col, whole_steps(F.col(vector_col)).alias("steps")).filter("size(steps) > 0")
    lengths = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("steps") == (lengths["length"] if lengths else 0))
    shared = table.sparkSession.sparkContext.broadcast(fit_whitening(rows.select("steps"), components))
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        most = len(fitted.values)
        for batch in batches:
            if not batch.num_rows or not most:
                continue
            x, n = matrix(batch.column(1)), batch.num_rows
            far = fitted.n * x - fitted.sums  # sums of squares wrap around, and back if they fit a long
            deviation = pa.array((far * far).sum(axis=1), mask=((fitted.n * x.astype(float) - fitted.sums) ** 2).sum(axis=1) >= 2.0**63)
            each = pa.array(np.repeat(np.arange(n), most))
            columns = [np.tile(np.arange(1, most + 1, dtype=np.int32), n), np.full(n * most, fitted.n), fitted.apply(x).ravel(), np.tile(fitted.values / fitted.trace, n), np.full(n * most, fitted.error)]
            component, count, white, explained, error = map(pa.array, columns)
            yield pa.record_batch([batch.column(0).take(each), component, count, deviation.take(each), white, explained, error], names)

    id_type = table.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
