"""Whitening of vectors: uncorrelated components of unit variance.

Tasks reduce their centred rows to small triangles by blockwise QR, and
triangles are stacked and reduced again until one is left. Only that triangle,
as wide as the vectors, reaches the driver. Householder reflections make it
bidiagonal, differential qd steps with shifts find its singular values, and
twisted factorisations give the directions. The covariance matrix, whose
rounding errors would blur small components, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.vector_search import matrix
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

# Triangles that one task stacks and reduces.
FAN_IN = 16
EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the vectors it was fitted on, components by falling variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors along each component, in standard deviations."""
        return (vectors - self.sums / max(1, self.count)) @ self.directions / np.sqrt(self.variances)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of a square matrix after reflections, with the unit normals of those from the right."""
    a, size, right = a.copy(), len(a), []

    def reflect(column: np.ndarray) -> np.ndarray:
        normal = column.copy()
        normal[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(normal)
        return normal / length if length else normal

    for i in range(size):
        normal = reflect(a[i:, i])
        a[i:, i:] -= 2 * np.outer(normal, normal @ a[i:, i:])
        if i + 1 < size:
            normal = reflect(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ normal, normal)
            right.append(normal)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step; None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(max(d + off, TINY))
        ratio = q[i + 1] / new_q[i]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values of a bidiagonal matrix with squared diagonals ``q`` and ``e``."""
    found, work = [], [(list(q), list(e), 0.0)]
    while work:
        q, e, moved = work.pop()
        while len(q) > 1:
            small = [i for i, off in enumerate(e) if off <= EPS**2 * (moved + min(q[i], q[i + 1])) or off < TINY]
            if small:
                cut = small[-1]
                work.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[-1] > q[0]:
                q, e = q[::-1], e[::-1]
            # The smaller root of the last two rows lies close above the smallest value.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            shift = max(0.0, (a + c) / 2 - np.hypot((a - c) / 2, np.sqrt(b)))
            for tried in (shift * (1 - 4 * EPS), shift * 0.9, shift / 4, 0.0):
                if step := qd_step(q, e, tried):
                    (q, e), moved = step, moved + tried
                    break
        found.append(moved + q[0])
    return sorted(found, reverse=True)


def twisted_vector(diagonal: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of a tridiagonal matrix, solved from both ends towards the row that fits worst."""
    size, floor = len(diagonal), EPS * max(np.abs(diagonal).max(), TINY)
    down, up = diagonal - value, diagonal - value

    def pivot(x: float) -> float:
        return x if abs(x) > floor * EPS else floor * EPS

    for i in range(1, size):
        down[i] -= off[i - 1] ** 2 / pivot(down[i - 1])
        up[-1 - i] -= off[-i] ** 2 / pivot(up[-i])
    twist = int(np.abs(down + up - (diagonal - value)).argmin())
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in range(twist, 0, -1):
        vector[i - 1] = -off[i - 1] / pivot(down[i - 1]) * vector[i]
    for i in range(twist, size - 1):
        vector[i + 1] = -off[i] / pivot(up[i + 1]) * vector[i]
    return vector / np.linalg.norm(vector)


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right singular vectors as columns.

    Values that are zero up to rounding are left out.
    """
    size = len(triangle)
    diagonal, upper, right = bidiagonal(triangle)
    squares, off = diagonal**2 + np.r_[0.0, upper**2], diagonal[:-1] * upper
    values = np.array(squared_singular_values((diagonal**2).tolist(), (upper**2).tolist())[:count])
    values = values[values > max(TINY, (EPS * size) ** 2 * values[0])]
    vectors = np.zeros((0, size))
    for value in values:
        vector = twisted_vector(squares, off, value)
        vector -= (vectors @ vector) @ vectors
        if np.linalg.norm(vector) < 0.5:
            vector = _further_vector(squares, off, value, vectors)
        vectors = np.vstack([vectors, vector / np.linalg.norm(vector)])
    for i, normal in reversed(list(enumerate(right))):
        vectors[:, i + 1:] -= 2 * np.outer(vectors[:, i + 1:] @ normal, normal)
    return values, vectors.T


def _further_vector(diagonal: np.ndarray, off: np.ndarray, value: float, found: np.ndarray) -> np.ndarray:
    """An eigenvector for a value that repeats, at right angles to those found before, by inverse iteration."""
    beside = np.diag(diagonal - value * (1 + 4 * EPS)) + np.diag(off, 1) + np.diag(off, -1)
    vector = np.random.default_rng(len(found)).standard_normal(len(diagonal))
    for _ in range(4):
        vector -= (found @ vector) @ found
        vector = np.linalg.solve(beside, vector / np.linalg.norm(vector))
    vector -= (found @ vector) @ found
    return vector / np.linalg.norm(vector)


def _sums(distinct: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their sum; whole numbers are summed exactly."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(width)
        for batch in batches:
            count += batch.num_rows
            total += matrix(batch.column(0), width).sum(0)
        yield pa.record_batch([pa.array([[count, *total]], pa.list_(pa.float64()))], ["sums"])

    rows = distinct.select("vector").mapInArrow(summed, "sums array<double>").select(F.posexplode("sums"))
    found = [r[1] for r in rows.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()] or [0.0] * (width + 1)
    return int(found[0]), np.array(found[1:])


def _triangle(distinct: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""
    width = len(mean)

    def reduced(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, matrix(batch.column(0), width) - centre]), mode="r")
        if len(r):
            yield pa.record_batch([pa.array(list(r), pa.list_(pa.float64()))], ["vector"])

    schema = "vector array<double>"
    rows = publish(distinct.select("vector").mapInArrow(lambda batches: reduced(batches, mean), schema),
                   f"{new_workspace(distinct.sparkSession, 'whitening')}/triangles")
    tasks = -(-rows.count() // (width * FAN_IN))
    while tasks > 1:
        rows = rows.repartition(tasks).mapInArrow(lambda batches: reduced(batches, 0.0), schema)
        tasks = -(-tasks // FAN_IN)
    last = rows.repartition(1).mapInArrow(lambda batches: reduced(batches, 0.0), schema).toArrow()["vector"]
    r = np.zeros((width, width))
    r[:len(last)] = matrix(last, width)
    return r


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Learn up to ``components`` components from every row of ``distinct``, whose ``vector`` holds finite numbers.

    Short vectors count as filled up with zeros. Components without variance
    are left out. None if there is nothing to learn from.
    """
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    count, sums = _sums(distinct, width)
    triangle = _triangle(distinct, sums / count)
    values, directions = principal_directions(triangle, components)
    return Whitening(count, sums, directions, values / count, float((triangle**2).sum() / count))


def whitened(vector: Column, model: Whitening) -> Column:
    """Values of each component; ``vector`` is an array of finite numbers."""

    @F.arrow_udf("array<double>")
    def applied(vectors: pa.Array) -> pa.Array:
        return pa.array(list(model.apply(matrix(vectors, len(model.sums)))), pa.list_(pa.float64()))

    return applied(vector)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    values = distinct.select(whitened(F.col("vector"), model).alias("w"))
    size = len(model.variances)
    products = [F.avg(F.col("w")[i] * F.col("w")[j]) - float(i == j) for i in range(size) for j in range(i + 1)]
    return max(map(abs, values.agg(*products).first())) if products else 0.0
