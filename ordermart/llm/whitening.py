"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are rounded to multiples of 1/256, and each distinct one counts once, so
that copies don't bend the axes. Spark sums up their centred covariance. Its size
depends on the length of a vector only, so its leading eigenvectors are found on
the driver: Householder reflections make the matrix tridiagonal, Sturm counts
bracket its largest eigenvalues, and inverse iteration gives their vectors, those
of close eigenvalues being made orthogonal to each other. All vectors are then
projected on these components in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.storage import work_path

STEPS = 256
# Entries beyond this size count as non-finite, so that sums of them stay exact.
LARGEST = 1 << 31
ROUNDING = np.finfo(float).eps


def rounded(vector: str = "embedding") -> Column:
    """floor(256 * c) of every entry c; null if the vector or an entry is null, non-finite or too large."""
    steps = F.transform(vector, lambda c: c.cast("double") * STEPS)
    usable = F.forall(steps, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(steps, lambda c: F.floor(c)))


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def moments(vectors: DataFrame) -> tuple[int, list[int] | list[float], np.ndarray]:
    """Number, sums and centred covariance (divisor: the number) of equally long vectors, the only column.

    Sums of integers are exact.
    """
    name = vectors.columns[0]
    whole = "bigint" in vectors.dtypes[0][1]
    # A sum is bounded by the vectors' length; tasks add up their rows before anything is shuffled.
    vectors = vectors.coalesce(4 * vectors.sparkSession.sparkContext.defaultParallelism)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                count += batch.num_rows
                total = total + _matrix(batch.column(0), np.int64 if whole else np.float64).sum(axis=0)
        if count:
            yield pa.record_batch({"at": np.arange(-1, len(total), dtype=np.int64), "total": np.append(count, total)})

    added = vectors.mapInArrow(add, f"at long, total {'long' if whole else 'double'}")
    exact = F.col("total").cast("decimal(38,0)") if whole else F.col("total")
    count, *sums = [r.total for r in added.groupBy("at").agg(F.sum(exact).alias("total")).orderBy("at").collect()] or [0]
    count, sums = int(count), [int(s) if whole else s for s in sums]
    centre = np.array([s / count for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(centre), len(centre)))
        for batch in batches:
            away = _matrix(batch.column(0), np.float64).reshape(batch.num_rows, len(centre)) - centre
            products += away.T @ away
        yield pa.record_batch([pa.array(np.arange(len(centre))), pa.array(list(products), pa.list_(pa.float64()))], ["at", "row"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = sum(_matrix(batch.column("row"), np.float64).sum(axis=0) for batch in batches)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([row], pa.list_(pa.float64()))], ["at", "row"])

    covariance = np.zeros((len(centre), len(centre)))
    if count:
        shape = "at long, row array<double>"
        for r in vectors.select(name).mapInArrow(multiply, shape).groupBy("at").applyInArrow(merge, shape).collect():
            covariance[r["at"]] = np.array(r.row) / count
    return count, sums, (covariance + covariance.T) / 2


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q of the tridiagonal matrix Q.T @ matrix @ Q, by Householder reflections."""
    matrix, size = matrix.copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = matrix[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            matrix[k + 1 :] -= 2 * np.outer(mirror, mirror @ matrix[k + 1 :])
            matrix[:, k + 1 :] -= 2 * np.outer(matrix[:, k + 1 :] @ mirror, mirror)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(matrix).copy(), np.diag(matrix, 1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection of Sturm counts."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    least = max(np.abs([*low, *high]).max(), np.finfo(float).tiny / ROUNDING) * ROUNDING**2
    nth = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, np.append(0, beside**2)):
            pivot = entry - middle - square / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below < nth, middle, low), np.where(below < nth, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves a nearly singular tridiagonal system by elimination with row exchanges."""
    size = len(diagonal)
    rows = [[d, b, 0.0] for d, b in zip(diagonal, np.append(beside, 0.0))]
    right = right.copy()
    for i in range(size - 1):
        under = [beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < size else 0.0]
        if abs(under[0]) > abs(rows[i][0]):
            rows[i], under = under, rows[i]
            right[i], right[i + 1] = right[i + 1], right[i]
        times = under[0] / (rows[i][0] or least)
        rows[i + 1] = [under[1] - times * rows[i][1], under[2] - times * rows[i][2], 0.0]
        right[i + 1] -= times * right[i]
    for i in range(size - 1, -1, -1):
        after = sum(c * x for c, x in zip(rows[i][1:], right[i + 1 : i + 3]))
        right[i] = (right[i] - after) / (rows[i][0] or least)
    return right


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Fewer than ``count`` if the vectors vary in fewer directions.
    """
    diagonal, beside, q = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(count, len(matrix))) if len(matrix) else np.zeros(0)
    values = values[values > len(matrix) * ROUNDING * max(np.trace(matrix), 0)]
    norm = values.max(initial=0)
    vectors: list[np.ndarray] = []
    draw = np.random.default_rng(5)
    for i, value in enumerate(values):
        # Vectors of eigenvalues this close to each other would otherwise fall together.
        cluster = [v for v, other in zip(vectors, values) if other - value <= 1e-3 * norm]
        vector = draw.standard_normal(len(matrix))
        for _ in range(5):
            vector = _solve(diagonal - value, beside, vector / np.linalg.norm(vector), ROUNDING * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in cluster:
                    vector -= (vector @ other) * other
        vectors.append(vector / np.linalg.norm(vector))
    return values, np.array(vectors).reshape(len(vectors), len(matrix)) @ q.T


@dataclass
class Whitener:
    """What the fit list says of a vector: exact number and sums, and components with their eigenvalues."""

    count: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        away = vectors - np.array([s / self.count for s in self.sums])
        return away @ self.components.T / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact sums over dimensions of (count * x - sum) ** 2."""
        far = self.count * max(int(np.abs(vectors).max(initial=0)), 1) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * far**2 < 1 << 63 else object
        return (((vectors.astype(kind) * self.count - np.array(self.sums, kind)) ** 2).sum(axis=1)).tolist()


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Projects embeddings on the directions in which they vary most, each scaled to variance 1.

    Returns, for each usable row of ``embeddings`` (vec_id, embedding) and each
    component from 1 on: vec_id, component, n (distinct rounded vectors), deviation
    (sum over dimensions of (n * x - sum of x) ** 2, exact), whitened, explained
    (the component's share of all variance) and identity_error (how far the
    covariance of the results is from the identity matrix).

    Rows are left out if their vector is null or empty, holds null, non-finite or
    huge entries (see LARGEST), or has another length than most vectors (the
    greater one if two are equally frequent). Vectors that vary in fewer
    directions have fewer components, and equal ones none. Rows that repeat a
    vec_id are returned each; other columns are ignored.
    """
    spark = embeddings.sparkSession
    run = work_path(spark, "whitening")
    rows = embeddings.select("vec_id", rounded().alias("x")).where("x IS NOT NULL")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (lengths["size"] if lengths else 0))
    rows.select("x").distinct().write.parquet(f"{run}/distinct")
    distinct = spark.read.parquet(f"{run}/distinct")

    count, sums, covariance = moments(distinct)
    values, directions = leading_components(covariance, components)
    shared = spark.sparkContext.broadcast(Whitener(count, sums, values, directions))
    share = values / np.trace(covariance) if len(values) else values

    def project(vectors: pa.Array) -> pa.Array:
        found = shared.value.whiten(_matrix(vectors, np.float64)) if len(vectors) else []
        return pa.array(list(found), pa.list_(pa.float64()))

    def deviate(vectors: pa.Array) -> pa.Array:
        found = shared.value.deviations(_matrix(vectors, np.int64)) if len(vectors) else []
        return pa.array(found, pa.decimal128(38, 0))

    error = 0.0
    if len(values):
        _, _, left = moments(distinct.select(F.arrow_udf(project, "array<double>")("x").alias("w")))
        error = float(np.abs(left - np.eye(len(values))).max())
    projected = rows.select(
        "vec_id",
        F.arrow_udf(deviate, "decimal(38,0)")("x").alias("deviation"),
        F.posexplode(F.arrow_udf(project, "array<double>")("x")).alias("place", "whitened"),
    )
    explained = F.element_at(F.array(*map(F.lit, map(float, share))).cast("array<double>"), F.col("place") + 1)
    return projected.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        (explained if len(values) else F.lit(0.0)).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
