"""Whitening of embedding vectors: decorrelated components of unit variance.

Vectors are put on a grid of 1/256 first, so sums over them are exact whatever the order,
and each distinct vector counts once, so copies don't tilt the components. The centred
scatter matrix is summed up in the tasks. Its triangular factor comes from a Cholesky
decomposition that takes the largest remaining variance first and ends where none is left,
so dependent dimensions do no harm. One-sided Jacobi rotations then make the columns of
the factor orthogonal: their squared norms are the eigenvalues of the scatter, their
directions the components. The scatter itself is never decomposed, which keeps small
eigenvalues precise.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom.llm.work import shared_folder

GRID = 256
#: Vectors are handled in blocks of about this many numbers, which bounds the memory.
BLOCK_NUMBERS = 1_000_000


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to a positive semidefinite matrix, one column for each unit of
    its rank. Up to the order of its rows L is lower triangular."""
    rest, columns = matrix.astype(float).copy(), []
    floor = np.finfo(float).eps * len(matrix) * np.diag(rest).max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.diag(rest).argmax())
        if rest[pivot, pivot] <= floor:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), -1)


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of n columns in rounds in which no column stands twice."""
    ring = list(range(n + n % 2))
    for _ in range(len(ring) - 1):
        pairs = [(min(p), max(p)) for p in zip(ring[:len(ring) // 2], ring[::-1]) if max(p) < n]
        yield np.array([p for p, _ in pairs], int), np.array([q for _, q in pairs], int)
        ring = [ring[0], ring[-1], *ring[1:-1]]


def components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix from the largest on, without those that are 0, and
    their unit eigenvectors as columns; the largest entry of each is positive."""
    factor = cholesky(scatter)
    for _ in range(60):
        turned = 0.0
        for p, q in _pairings(factor.shape[1]):
            a, b = factor[:, p], factor[:, q]
            alpha, beta, gamma = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            off = np.abs(gamma) / np.sqrt(alpha * beta)
            turned = max(turned, off.max(initial=0))
            zeta = (beta - alpha) / (2 * np.where(gamma == 0, 1, gamma))
            tangent = np.where(gamma == 0, 0, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)))
            cosine = 1 / np.hypot(1, tangent)
            factor[:, p], factor[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
        if turned < 1e-15 * max(1, len(scatter)):
            break
    values = (factor * factor).sum(0)
    order = np.argsort(-values, kind="stable")
    vectors = factor[:, order] / np.sqrt(values[order])
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))]) if len(order) else 1
    return values[order], vectors * signs


def _grid(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has finite numbers only, and these vectors on the grid. All
    vectors of the column have `dim` entries."""
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
    finite = np.isfinite(numbers).all(1)
    return np.flatnonzero(finite), np.clip(np.floor(numbers[finite] * GRID), -2.0 ** 62, 2.0 ** 62).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    step = max(1, BLOCK_NUMBERS // max(1, dim))
    for batch in batches:
        for begin in range(0, len(batch), step):
            yield batch.slice(begin, step)


def _points(column: pa.Array, dim: int) -> np.ndarray:
    """Vectors on the grid, stored as bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, dim)


def _total(points: DataFrame, dim: int, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of vectors of `part`, a matrix with `width` columns. Tasks sum
    up their blocks, then each row of the matrix is summed up over the tasks."""
    values = pa.list_(pa.int64() if kind == "long" else pa.float64())

    def batch_of(rows, sums):
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(sums, values)], ["row", "value"])

    def parts(batches):
        total = None
        for block in _blocks(batches, dim):
            found = part(_points(block["point"], dim))
            total = found if total is None else total + found
        if total is not None:
            yield batch_of(range(len(total)), list(total))

    def add(batches):
        total = {}
        for batch in batches:
            for row, value in zip(batch["row"].to_pylist(), batch["value"].flatten().to_numpy().reshape(-1, width)):
                total[row] = total.get(row, 0) + value
        if total:
            yield batch_of(list(total), list(total.values()))

    schema = f"row int, value array<{kind}>"
    rows = points.mapInArrow(parts, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["row"])]).reshape(-1, width)


def _limbs(points: np.ndarray) -> np.ndarray:
    """Column sums in three parts of 21 bits, which no number of vectors under 2^42 overflows."""
    return np.array([(points >> 42).sum(0), (points >> 21 & 0x1FFFFF).sum(0), (points & 0x1FFFFF).sum(0)])


def whiten(vectors: DataFrame, most: int = 4, vector: str = "embedding") -> DataFrame:
    """Project vectors on their first `most` components, scaled to unit variance.

    `vectors` has a column vec_id and an array column named by `vector`; other columns are
    ignored. Rows are left out whose array is null or empty, holds a null, an infinity or a
    NaN, or is of another length than most arrays. For each other row, repeated ones too,
    and each component with a variance above 0 there is one row: vec_id, component (from 1,
    by falling variance), n (distinct vectors on the grid), deviation (the squared distance
    to the mean on the grid, times n squared; null beyond 62 bits), whitened, explained
    (the component's share of the variance) and identity_error (how far the covariance of
    the whitened distinct vectors is from the identity, at most). An empty table, or one
    whose vectors are all alike, gives no rows."""
    spark = vectors.sparkSession
    named = vectors.select("vec_id", F.col(vector).alias("vector"))
    common = (named.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dim")).count()
              .orderBy(F.desc("count"), "dim").first())
    dim = common["dim"] if common else 1
    usable = named.where(F.size("vector") == dim)

    def to_grid(batches):
        for block in _blocks(batches, dim):
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in _grid(block["vector"], dim)[1].astype("<i8")], pa.binary())], ["point"])

    folder = f"{shared_folder(spark)}/distinct-vectors-{uuid.uuid4().hex}"
    usable.select("vector").mapInArrow(to_grid, "point binary").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n = distinct.count()
    out = named.select("vec_id").schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                       ("explained", "double"), ("identity_error", "double")):
        out = out.add(name, kind)
    if n < 2:
        return spark.createDataFrame([], out)

    high, middle, low = _total(distinct, dim, dim, _limbs, "long").tolist()
    sums = [(h << 42) + (m << 21) + x for h, m, x in zip(high, middle, low)]
    mean = np.array([s / n for s in sums])
    scatter = _total(distinct, dim, dim, lambda x: (x - mean).T @ (x - mean))
    values, axes = components(scatter)
    count = min(most, len(values))
    scaled, explained = axes[:, :count] / np.sqrt(values[:count] / n), values[:count] / np.trace(scatter)
    covariance = _total(distinct, dim, count, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
    error = float(np.abs(covariance - np.eye(count)).max())
    # Differences of numbers of 64 bits are right even where the numbers themselves have overflown.
    shift = np.array([s % 2 ** 64 for s in sums], np.uint64).astype(np.int64)

    def project(batches):
        for block in _blocks(batches, dim):
            rows, points = _grid(block["vector"], dim)
            centred = points - mean
            fits = ((n * centred) ** 2).sum(1) < 2.0 ** 62
            deviation = ((n * points - shift) ** 2).sum(1)
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays([
                block["vec_id"].take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                pa.array(np.full(len(each), n), pa.int64()), pa.array(deviation[each], pa.int64(), mask=~fits[each]),
                pa.array((centred @ scaled).ravel()), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), error))], out.names)

    return usable.mapInArrow(project, out)
