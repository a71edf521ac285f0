"""Embeddings whitened along their strongest directions of variance.

Vectors are rounded down to a fixed grid, so equal ones can be counted once and
every sum over them is exact whatever the order of the tasks. Spark adds up the
covariance; what reaches the driver is one matrix of the vectors' dimension.

Its largest eigenvalues are found by contour integration. A circle in the
complex plane encloses just them. Integrating the solutions of shifted linear
systems along it projects a random block onto their eigenvectors, and a
Rayleigh-Ritz step on that small block separates them. How many eigenvalues the
circle holds is known beforehand from the inertia of the shifted matrix, so the
projection is repeated until none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import keep

GRID = 256
COMPONENTS = 4
NODES = 8
SUMMING_TASKS = 16
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        if length:
            v[0] -= length
            v /= np.linalg.norm(v)
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues of a tridiagonal matrix above `shift`: positive pivots of the shifted matrix."""
    found, pivot = 0, 1.0
    for value, square in zip((diagonal - shift).tolist(), np.append(0.0, beside**2).tolist(), strict=True):
        pivot = value - square / pivot
        if abs(pivot) < 1e-290:
            pivot = -1e-290
        found += pivot > 0
    return found


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues above rounding level, falling, and their unit eigenvectors as columns.

    Of equal eigenvalues at the end of the list, any are taken. The matrix is
    symmetric without negative eigenvalues.
    """
    size = len(matrix)
    scale = np.trace(matrix) if size else 0.0
    if not scale > 0:
        return np.zeros(0), np.zeros((size, 0))
    a = matrix / scale
    reduced = tridiagonal(a)

    def place(number: int) -> float:
        """The eigenvalue of this rank, or 0 beyond the last one."""
        low, high = 0.0, 1.0 + size * EPS
        while high - low > EPS:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*reduced, middle) >= number else (low, middle)
        return low

    wanted = min(count, count_above(*reduced, 16 * size * EPS))
    last = place(wanted)
    inside = count_above(*reduced, last - 64 * size * EPS)
    cut = (place(inside) + place(inside + 1)) / 2
    first = place(1)
    radius = (first - cut) * 0.55
    centre = cut + radius
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    random = np.random.default_rng(0)
    width = min(size, 2 * inside + 8)
    block = random.standard_normal((size, width))
    error, stalled, values, vectors = np.inf, 0, None, None
    while error > EPS and stalled < 50 and not (stalled > 2 and error < 1e-12):
        projected = sum(
            w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - a, block)).real
            for turn, w in zip(turns, weights, strict=True))
        basis, _ = np.linalg.qr(projected)
        ritz, small = np.linalg.eigh(basis.T @ a @ basis)
        block = basis @ small
        held = ritz > cut
        now = abs(a @ block[:, held] - block[:, held] * ritz[held]).max() if held.sum() == inside else np.inf
        stalled += 1
        if now < error:
            stalled = 0 if now < error / 2 else stalled
            error, values, vectors = now, ritz[held], block[:, held]
    if error > 1e-12:
        raise ArithmeticError(f"the contour holds {inside} eigenvalues, but not all were found")
    order = np.argsort(-values)[:wanted]
    vectors = vectors[:, order]
    signs = np.sign(vectors[abs(vectors).argmax(axis=0), np.arange(wanted)])
    return values[order] * scale, vectors * signs


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """Sum of `measure` (an array for each batch of vectors) over all of them; None without vectors.

    Each task adds up its own batches, a few tasks add those, and the driver
    adds the few arrays that are left.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_rows(batch.column("x"))).astype(kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column("part"):
                part = np.frombuffer(part.as_py(), kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = vectors.mapInArrow(own, "part binary").repartition(SUMMING_TASKS).mapInArrow(added, "part binary").collect()
    return sum(np.frombuffer(r.part, kind) for r in parts) if parts else None


def covariance(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums per dimension and covariance (divisor: the number) of integer vectors `x`.

    Vectors are moved next to their mean before anything is multiplied. Products
    of integers below 2**53 in all are exact, and so is the correction for the
    rest of the mean, so constant dimensions have a variance of exactly 0.
    """
    sums = _total(vectors, lambda x: np.append(len(x), x.sum(axis=0)), np.int64)
    n, sums = int(sums[0]), sums[1:]
    near = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return (y.T @ y).ravel()

    whole = np.vectorize(int, otypes=[object])
    left = whole(sums) - n * whole(near)
    squares = whole(_total(vectors, products, np.float64)).reshape(size, size)
    return n, sums, ((n * squares - np.outer(left, left)) / n**2).astype(float)


def whiten(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Each vector's coordinates along the `components` strongest directions, scaled to variance 1.

    `vectors` has vec_id and embedding (an array of numbers); other columns are
    ignored. Entries are multiplied by `grid` and rounded down. Mean and
    covariance count each distinct vector once. Rows whose vector is null, empty
    or holds a null or non-finite entry are left out, and so are vectors of
    another length than most distinct ones (the shorter length, if tied).
    Repeated rows each have their own result.

    One row for each vector and component, numbered from 1 by falling variance:
    vec_id, component, n (distinct vectors), deviation (squared distance of n
    times the vector from the sum of all; null from 2**63 on), whitened,
    explained (share of the whole variance) and identity_error (largest
    difference between the covariance of the whitened vectors, measured over all
    of them, and the identity). Directions without variance are left out, so
    equal vectors, a single one, or an empty table give no rows.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    vectors = vectors.where(F.size("embedding") > 0).where(usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(F.lit(float(grid)) * c.cast("double")).cast("long")).alias("x"))
    distinct = keep(vectors.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    distinct, vectors = (v.where(F.size("x") == size) for v in (distinct, vectors))

    n, sums, spread = covariance(distinct, size)
    values, directions = largest_eigenpairs(spread, components)
    found = len(values)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)

    def coordinates(x: np.ndarray) -> np.ndarray:
        return ((n * x - sums) / n) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        w = coordinates(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    total = _total(distinct, moments, np.float64) / n
    again = total[found:].reshape(found, found) - np.outer(total[:found], total[:found])
    error = float(abs(again - np.eye(found)).max())
    explained = values / np.trace(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _rows(batch.column("x"))
            far = n * x - sums
            too_far = ((n * x.astype(float) - sums) ** 2).sum(axis=1) >= 2.0**63
            rows = len(x) * found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(rows, n)),
                    pa.array(np.repeat((far**2).sum(axis=1), found), mask=np.repeat(too_far, found)),
                    pa.array(coordinates(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(rows, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions of all."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
