"""Whitening of embeddings: their main directions, each scaled to a variance of one.

The directions are the eigenvectors of the covariance matrix V with the largest
eigenvalues. V itself is never made. A pass over the vectors multiplies it by a
few columns: every task centres its vectors X and adds up Xᵀ(XQ). A Chebyshev
polynomial of V, built up by such passes, damps all directions whose eigenvalue
lies in the unwanted part of the spectrum. What is left is made orthogonal (QR),
and a small eigenproblem on it (Rayleigh-Ritz) gives the directions. This goes on
until V changes each of them only by a factor, to nearly the precision of a double.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.work_tables import saved

#: Vectors are rounded down to such parts of one. Sums over them are then exact.
STEPS_PER_ONE = 64
#: Columns beside the wanted ones, which let the last of those converge, and passes of a filter.
SPARE_COLUMNS, DEGREE = 16, 10
#: Largest change of direction, relative to the largest eigenvalue, and filters after which the result is taken as it is.
CERTIFIED, MOST_FILTERS = 1e-13, 60
#: Groups in which the results of tasks are added up before they reach the driver.
_GROUPS = 16

_BLOCKS = "dim int, n int, bits int, ids array<long>, steps binary"
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole steps of the vectors without missing or endless entries, side by side for each length."""
    for batch in batches:
        lists = batch.column(1)
        size = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        unusable = np.append(0, np.cumsum(~np.isfinite(values)))
        whole = (unusable[ends] == unusable[ends - size]) & (size > 0)
        out = []
        for dim in np.unique(size[whole]).tolist():
            rows = np.flatnonzero(whole & (size == dim))
            steps = np.floor(STEPS_PER_ONE * values[(ends - dim)[rows][:, None] + np.arange(dim)])
            small = np.abs(steps).max() < 2**31
            out.append((dim, len(rows), 32 if small else 64, batch.column(0).take(pa.array(rows)).to_pylist(),
                        steps.astype(np.int32 if small else np.float64).tobytes()))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] * 3 + [pa.list_(pa.int64()), pa.binary()])],
                                  names=["dim", "n", "bits", "ids", "steps"])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and steps of each block of vectors."""
    dims, bits, ids, steps = (batch.column(name) for name in ("dim", "bits", "ids", "steps"))
    for k in range(batch.num_rows):
        kind = np.int32 if bits[k].as_py() == 32 else np.float64
        yield ids[k].values, np.frombuffer(steps[k].as_buffer(), kind).reshape(-1, dims[k].as_py())


def _added_up(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors. Its size must not grow with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(steps) for batch in batches for _, steps in _matrices(batch)), start=np.zeros(1))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def add(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(raw.as_py()) for raw in rows.column("total")]
        return pa.table({"total": pa.array([sum(p if len(p) > 1 else 0 * p for p in parts).tobytes()], pa.binary())})

    sums = (blocks.select("dim", "bits", "ids", "steps").mapInArrow(run, "total binary")
            .groupBy((F.spark_partition_id() % _GROUPS).alias("group")).applyInArrow(add, "total binary").collect())
    return sum(np.frombuffer(r.total) for r in sums)


class Covariance:
    """The covariance matrix of blocks of vectors, known by its products."""

    def __init__(self, blocks: DataFrame, n: int, dim: int):
        self.blocks, self.n, self.dim = blocks, n, dim
        self.sums = _added_up(blocks, lambda steps: steps.sum(axis=0, dtype=float))
        self.mean = self.sums / n
        self.trace = 0.0

    def times(self, columns: np.ndarray) -> np.ndarray:
        """V times some columns, by one pass over the vectors."""
        mean = self.mean

        def part(steps: np.ndarray) -> np.ndarray:
            centred = steps - mean
            return np.append(centred.T @ (centred @ columns), np.square(centred).sum())

        total = _added_up(self.blocks, part) / self.n
        self.trace = total[-1]
        return total[:-1].reshape(columns.shape)


def _least_eigenvalue(v: Covariance, rng: np.random.Generator, passes: int = DEGREE) -> float:
    """A number that is hardly above the smallest eigenvalue, by Lanczos steps from a random start."""
    basis, product, diagonal, beside = [], rng.normal(size=v.dim), [], []
    for _ in range(min(passes, v.dim)):
        length = np.linalg.norm(product)
        if basis and length < 1e-9 * abs(diagonal[0]):
            return max(np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))[0], 0.0)
        if basis:
            beside.append(length)
        basis.append(product / length)
        product = v.times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ product)
        for _ in range(2):
            product = product - np.array(basis).T @ (np.array(basis) @ product)
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
    return max(values[0] - abs(np.linalg.norm(product) * vectors[-1, 0]), 0.0)


def _filtered(v: Covariance, columns: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Columns times a Chebyshev polynomial of V that is small from low to high and grows beyond, scaled to 1 at top."""
    middle, half = (high + low) / 2, (high - low) / 2
    scale = first = half / (top - middle)
    before, now = columns, (product - middle * columns) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (v.times(now) - middle * now) - scale * following * before
        scale = following
    return now


def main_directions(v: Covariance, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of V, falling, and their unit eigenvectors as columns."""
    rng, size = np.random.default_rng(11), min(v.dim, count + SPARE_COLUMNS)
    low = _least_eigenvalue(v, rng) if size < v.dim else 0.0
    columns, last = rng.normal(size=(v.dim, size)), np.inf
    for _ in range(MOST_FILTERS):
        columns = np.linalg.qr(columns)[0]
        product = v.times(columns)
        small = columns.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        change = np.linalg.norm(product - columns * values, axis=0)[:count].max()
        # Once rounding is all that is left, more passes don't help.
        if size == v.dim or change <= CERTIFIED * values[0] or last / 2 < change < 100 * CERTIFIED * values[0]:
            break
        last = change
        high = max(values[-1], low + 1e-3 * (values[0] - low))
        columns = _filtered(v, columns, product, low, high, values[0])
    return values[:count], columns[:, :count]


def _deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance of each vector from the mean, times n², exact; None where it is too large for 64 bits."""
    if (np.square(n * steps.astype(float) - sums).sum(axis=1) < 2**62).all():
        return np.square(n * steps.astype(np.int64) - sums.astype(np.int64)).sum(axis=1).tolist()
    totals = [int(s) for s in sums]
    exact = (sum((n * int(x) - s) ** 2 for x, s in zip(row, totals)) for row in steps)
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """The whitened components of each vector, one row for each vector and component.

    ``vectors`` needs vec_id (an integer) and embedding (an array of numbers);
    other columns are ignored. A vector that is NULL or has entries that are
    NULL or not finite is dropped, as is one that is not of the most frequent
    length (the greater of two as frequent). Entries are rounded down to whole
    steps of 1/STEPS_PER_ONE, in which all figures are given. Repeated rows count
    and come back each time.

    Component 1 has the largest variance. There are at most ``count``, and none
    in a direction in which the vectors don't vary, so equal vectors have none.
    n is the number of vectors, deviation the squared distance from the mean
    times n² (NULL if it does not fit a long), explained the component's share
    of the variance, and identity_error the largest difference between the
    covariance of the components and the identity matrix, measured by a pass.
    """
    spark = vectors.sparkSession
    blocks = saved(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_pack, _BLOCKS))
    most = blocks.groupBy("dim").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dim")).first()
    if most is None:
        return spark.createDataFrame([], _WHITENED)
    n, blocks = most.n, blocks.where(F.col("dim") == most.dim)
    v = Covariance(blocks, n, most.dim)
    values, columns = main_directions(v, count)
    varied = values > 1e-12 * max(v.trace, 1e-300)
    values, columns = values[varied], columns[:, varied]
    if not len(values):
        return spark.createDataFrame([], _WHITENED)
    scaled = columns / np.sqrt(values)
    error = float(np.abs(scaled.T @ v.times(scaled) - np.eye(len(values))).max())
    explained, mean, sums = values / v.trace, v.mean, v.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            for ids, steps in _matrices(batch):
                rows = len(steps)
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.record_batch([
                    ids.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                    pa.array(_deviations(steps, n, sums), pa.int64()).take(each), pa.array(((steps - mean) @ scaled).reshape(-1)),
                    pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))], names=[c.split()[0] for c in _WHITENED.split(", ")])

    return blocks.select("dim", "bits", "ids", "steps").mapInArrow(run, _WHITENED)
