"""Whiten embeddings: project them on their principal components and scale each to unit variance.

The covariance matrix is never formed, since that would square the rounding errors.
Blocks of centred rows are reduced by QR factorisations to one triangular factor, which
Householder reflections make bidiagonal. The singular values follow by the differential
quotient-difference algorithm with shifts (dqds) and the directions by twisted
factorisations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import SavedTable

#: Triangular factors that one task joins.
FAN_IN = 32
#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-24
#: Entries of a block that is reduced at once.
_BLOCK = 1 << 20
_VECTOR = pa.list_(pa.float64())
_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV for a square A, and V, by Householder reflections."""
    left, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def reflector(column: np.ndarray) -> np.ndarray:
        vector = column.copy()
        vector[0] += np.copysign(np.linalg.norm(vector), vector[0])
        length = np.linalg.norm(vector)
        return vector / length if length else vector

    for k in range(size):
        across = reflector(left[k:, k])
        left[k:, k:] -= 2 * np.outer(across, across @ left[k:, k:])
        if k + 2 < size:
            along = reflector(left[k, k + 1 :])
            left[k:, k + 1 :] -= 2 * np.outer(left[k:, k + 1 :] @ along, along)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ along, along)
    return np.diag(left).copy(), np.diag(left, 1).copy(), right


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, largest first, of a bidiagonal matrix with squared entries q and e.

    Every step takes a shift off all values. It is the lower bound of the smallest one
    that the diagonal of the inverse gives, so no value ever becomes negative.
    """
    q, e, found = list(map(float, q)), list(map(float, e)), []
    # Blocks between negligible entries are solved one by one, each with its total shift.
    blocks = [(q, e, 0.0)]
    while blocks:
        q, e, taken = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (taken + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            below, inverse = q[0], 1 / max(q[0], _TINY)
            for k in range(len(e)):
                below *= q[k + 1] / (below + e[k])
                inverse += 1 / max(below, _TINY)
            shift = (1 - 8 * _EPS * len(q)) / inverse
            while (following := _dqds(q, e, shift)) is None:
                shift *= 0.5
            if taken + shift == taken:
                # Nothing is left to take off: the smallest value is the total shift.
                following = _dqds(q, e, 0.0)
                shift = 0.0
            q, e = following
            taken += shift
        found.append(taken + q[0])
    return np.sort(found)[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform; None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, between in enumerate(e):
        if d < 0:
            return None
        new_q.append(max(d + between, _TINY))
        ratio = q[k + 1] / new_q[-1]
        new_e.append(between * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an eigenvalue, where B has the diagonal a and the superdiagonal b.

    Factorisations of B'B - value from the top and from the bottom are joined where
    together they come closest to being singular.
    """
    size = len(a)
    q, e, off = a * a, b * b, a[:-1] * b
    down, up = np.full(size, -value), np.empty(size)
    falling, rising = np.empty(size - 1), np.empty(size - 1)
    for k in range(size - 1):
        pivot = down[k] + q[k] or -_TINY
        falling[k] = off[k] / pivot
        down[k + 1] = down[k] * e[k] / pivot - value
    up[-1] = q[-1] - value
    for k in range(size - 2, -1, -1):
        pivot = up[k + 1] + e[k] or -_TINY
        rising[k] = off[k] / pivot
        up[k] = up[k + 1] * q[k] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        vector[k] = -falling[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -rising[k] * vector[k]
    return vector / np.linalg.norm(vector)


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` largest squared singular values of a square matrix, their right vectors (columns) and the sum of all.

    Values that are only rounding errors are left out.
    """
    a, b, right = bidiagonal(factor)
    scale = max(np.abs(a).max(initial=0.0), np.abs(b).max(initial=0.0))
    if not scale:
        return np.empty(0), np.empty((len(factor), 0)), 0.0
    a, b = a / scale, b / scale
    # Far below rounding: keeps pivots from vanishing where directions have no variance.
    a[np.abs(a) < 1e-40] = 1e-40
    values = squared_singular_values(a * a, b * b)
    largest = values[: min(count, int((values > NO_VARIANCE * values[0]).sum()))]
    edges = [0, *(np.flatnonzero(np.abs(b) <= _EPS * 1e-3) + 1).tolist(), len(a)]
    vectors = np.zeros((len(a), len(largest)))
    used: list[int] = []
    for i, value in enumerate(largest):
        best = np.inf
        for start, stop in zip(edges, edges[1:]):
            inner, between = a[start:stop], b[start : stop - 1]
            part = _twisted(inner, between, value)
            candidate = np.zeros(len(a))
            candidate[start:stop] = part
            # Vectors of nearly equal values share a plane: take what the earlier ones leave of it.
            for j in used:
                if largest[j] - value <= 1e-3 * value:
                    candidate -= (vectors[:, j] @ candidate) * vectors[:, j]
            length = np.linalg.norm(candidate)
            if length < 1e-6:
                continue
            candidate /= length
            image = a * candidate
            image[:-1] += b * candidate[1:]
            back = a * image
            back[1:] += b * image[:-1]
            error = np.linalg.norm(back - value * candidate)
            if error < best:
                best, vectors[:, i] = error, candidate
        used.append(i)
    return largest * scale**2, right @ vectors, float(values.sum()) * scale**2


def on_grid(vectors: DataFrame, steps: int = 64, zero: int = 1_000_000, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with every entry rounded down to a whole number of 1/``steps`` and moved by ``zero``.

    Sums of whole numbers do not depend on the order in which rows are added. Rows
    without a vector are left out, as are those with a null entry or one that is not
    finite or exceeds 2**34.
    """

    def moved(entry: Column) -> Column:
        entry = entry.cast("double")
        whole = F.floor(entry * steps) + F.lit(zero).cast("bigint")
        return F.when(F.abs(entry) <= 2.0**34, whole)

    placed = vectors.withColumn(vector_col, F.transform(vector_col, moved))
    return placed.where(F.forall(vector_col, lambda entry: entry.isNotNull()))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per vector; all have the same length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Centre:
    """The mean of ``n`` vectors of whole numbers, held as their exact sums."""

    n: int
    sums: list[int]

    def subtract(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors minus the mean, whose whole part is taken off before anything is rounded."""
        whole = np.array([total // self.n for total in self.sums], np.int64)
        return (vectors - whole) - np.array([total % self.n / self.n for total in self.sums])

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over all entries of (n * entry - sum)**2 for each vector; None beyond 64 bits."""
        moved = vectors - np.array([total // self.n for total in self.sums], np.int64)
        largest = (int(np.abs(moved).max(initial=0)) + 1) * self.n
        exact = np.int64 if largest**2 * len(self.sums) < 2**63 else object
        rest = np.array([total % self.n for total in self.sums], exact)
        totals = ((moved.astype(exact) * self.n - rest) ** 2).sum(axis=1).tolist()
        return [total if total < 2**63 else None for total in totals]


@dataclass
class Whitening:
    """Projection on principal components, each scaled to unit variance."""

    centre: Centre
    variances: np.ndarray
    directions: np.ndarray
    #: Share of all variance that each component holds.
    explained: list[float]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre.subtract(vectors) @ self.directions / np.sqrt(self.variances)


def _triangular(blocks: Iterable[np.ndarray]) -> np.ndarray | None:
    """Triangular factor of the rows of all blocks, reduced one block after the other."""
    factor = None
    for block in blocks:
        factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), "r")
    return factor


def _factor_table(task: int, factor: np.ndarray) -> pa.Table:
    return pa.table({"task": pa.array([task], pa.int64()), "factor": pa.array([factor.ravel()], _VECTOR)})


def _joined_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Square triangular factor of all centred vectors: one factor per task, then ``FAN_IN`` of them at a time."""
    schema, size = "task bigint, factor array<double>", len(centre.sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_matrix(batch.column(0)) for batch in batches if len(batch))
        height = max(size, _BLOCK // size)
        slices = (matrix[at : at + height] for matrix in rows for at in range(0, len(matrix), height))
        factor = _triangular(map(centre.subtract, slices))
        if factor is not None:
            yield from _factor_table(TaskContext.get().partitionId(), factor).to_batches()

    def join(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        return _factor_table(key[0].as_py(), _triangular(_unpacked(parts["factor"].to_pylist(), size)))

    factors = SavedTable(vectors.mapInArrow(reduce, schema), "factors")
    while factors.rows.count() > FAN_IN:
        grouped = factors.rows.groupBy(F.floor(F.col("task") / FAN_IN).alias("task"))
        joined = SavedTable(grouped.applyInArrow(join, schema), "factors")
        factors.remove()
        factors = joined
    factor = _triangular(_unpacked([row["factor"] for row in factors.rows.orderBy("task").collect()], size))
    factors.remove()
    return np.vstack([factor, np.zeros((size - len(factor), size))])


def _unpacked(factors: list[list[float]], size: int) -> Iterator[np.ndarray]:
    return (np.array(factor).reshape(-1, size) for factor in factors)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    count = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count + 1))
        for batch in batches:
            whitened = model.apply(_matrix(batch.column(0)))
            total += whitened.T @ np.column_stack([whitened, np.ones(len(whitened))])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], _VECTOR)], ["products"])

    partial = vectors.mapInArrow(products, "products array<double>").select(F.posexplode("products"))
    sums = partial.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    total = np.array([row["total"] for row in sums]).reshape(count, count + 1) / model.centre.n
    covariance = total[:, :count] - np.outer(total[:, count], total[:, count])
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(
    vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Whitened coordinates of vectors of whole numbers, such as ``on_grid`` makes.

    The model is fitted on every distinct vector once, so that copies do not tilt it.
    Returns one row per vector and component: the id column, component (from 1, by falling
    variance), n (distinct vectors), deviation (exact sum over the entries of
    (n * entry - sum)**2; null beyond 64 bits), whitened, explained (share of the total
    variance) and identity_error (one value: how far the whitened covariance is from the
    identity).

    Repeated rows and rows without an id are kept; other columns are left out, as are
    vectors without the most frequent length (of equally frequent ones the greatest).
    Directions in which the vectors do not differ are no components: with fewer than two
    distinct vectors, nothing is returned.
    """
    rows = vectors.select(F.col(id_col), F.col(vector_col).alias("vector")).where(F.size("vector") > 0)
    fitted = SavedTable(rows.select("vector").distinct(), "distinct-vectors")
    size = F.size("vector")
    usual = fitted.rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        centre, width = Centre(0, []), 0
    else:
        width = usual["size"]
        entries = fitted.rows.where(size == width).select(F.posexplode("vector"))
        sums = entries.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos")
        centre = Centre(usual["count"], [int(row["total"]) for row in sums.collect()])
    model = Whitening(centre, np.empty(0), np.empty((width, 0)), [])
    error = 0.0
    if centre.n > 1:
        distinct = fitted.rows.where(size == width)
        squares, directions, total = principal_directions(_joined_factor(distinct, centre), components)
        model = Whitening(centre, squares / centre.n, directions, (squares / total).tolist())
        error = _identity_error(distinct, model)
    fitted.remove()

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def projected(column: pa.Array) -> pa.Array:
        matrix = _matrix(column)
        whitened = pa.array(list(model.apply(matrix)), _VECTOR)
        return pa.StructArray.from_arrays(
            [pa.array(centre.deviations(matrix), pa.int64()), whitened], ["deviation", "whitened"]
        )

    if not model.explained:
        rows, width = rows.limit(0), 0
    placed = rows.where(size == width).select(id_col, projected("vector").alias("found"))
    component = F.col("pos") + 1
    return placed.select(id_col, "found.deviation", F.posexplode("found.whitened")).select(
        id_col,
        component.alias("component"),
        F.lit(centre.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.element_at(F.array(*map(F.lit, model.explained or [0.0])), component).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
