"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance, found by subspace
iteration.  A Chebyshev polynomial of the covariance, one pass over the
vectors a degree, damps the directions that are not wanted; the rest is made
orthonormal and solved as a small eigenproblem, until the residuals certify
it.  The covariance itself is never formed: a pass sums ``X'(XQ)`` over
centred rows, so what tasks return is as small as ``Q``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored

# Rows of a stored block; with 64 dimensions it takes two megabytes.
BLOCK_ROWS = 4096
# Directions carried along besides the wanted ones, so that the last of these converge as well.
GUARD = 16
DEGREE = 8
# Residual of a component, as a share of the largest eigenvalue, at which it counts as exact.
EXACT = 1e-13
# What must be reached where rounding keeps residuals above that.
CERTIFIED = 1e-9
MOST_ROUNDS = 60
# Components with a smaller share of the largest variance are rounding noise and can't be scaled to one.
NO_VARIANCE = 1e-10


@dataclass(frozen=True)
class Basis:
    """Leading components of ``n`` vectors: ``axes`` has one unit column for each of the ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def scaled(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Blocks ``(keys, x)`` of the rows ``(key, x)``, written to shared storage.

    ``x`` holds whole numbers.  Vectors must have one length: those of other
    lengths than the most frequent one (the longest, if several are) are left out.
    """
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = vectors.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["key"])
                yield pa.record_batch({"keys": keys, "x": pa.array([part["x"].flatten().to_numpy().tobytes()], pa.binary())})

    alike = vectors.select("key", "x").where(F.size("x") == (lengths["length"] if lengths else 0))
    return stored(alike.mapInArrow(run, f"keys array<{kind}>, x binary"), "vector-blocks")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for keys, x in zip(batch["keys"], batch["x"], strict=True):
        yield keys.values, np.frombuffer(x.as_py(), np.int64).reshape(len(keys.values), -1)


def _total(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``of(x)`` over all blocks, added up within tasks and then within groups of tasks."""

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.record_batch({"kind": [total.dtype.str], "shape": [list(total.shape)], "sum": [total.tobytes()]})

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in batch.to_pylist():
            yield np.frombuffer(row["sum"], row["kind"]).reshape(row["shape"])

    schema = "kind string, shape array<bigint>, sum binary"
    tasks = blocks.mapInArrow(lambda batches: added(of(x) for b in batches for _, x in _rows(b)), schema)
    groups = tasks.repartition(8).mapInArrow(lambda batches: added(a for b in batches for a in read(b)), schema)
    sums = [a for row in groups.collect() for a in read(pa.RecordBatch.from_pylist([row.asDict()]))]
    return sum(sums[1:], sums[0]) if sums else None


def leading_components(blocks: DataFrame, count: int, seed: int = 7) -> Basis | None:
    """The ``count`` components of largest variance, by falling variance; None without vectors.

    There are fewer if the vectors vary in fewer directions.
    """
    sums = _total(blocks, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if sums is None:
        return None
    n, sums = int(sums[0]), sums[1:]
    mean, size = sums / n, len(sums)
    trace = float(_total(blocks, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _total(blocks, product) / n

    width = min(size, count + GUARD)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    before = np.inf
    for _ in range(MOST_ROUNDS):
        product = covariance_times(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        worst = np.linalg.norm(product - q * values, axis=0)[:count].max(initial=0) / max(values.max(initial=0), 1e-300)
        if worst <= EXACT or worst <= CERTIFIED and worst > before / 2:
            kept = values[:count] > NO_VARIANCE * values.max(initial=0)
            return Basis(n, sums, q[:, :count][:, kept], values[:count][kept], trace)
        before = worst
        q = np.linalg.qr(_damped(covariance_times, q, product, *_unwanted(values, trace, size)))[0]
    raise ArithmeticError(f"components are exact to {before:.1e} only after {MOST_ROUNDS} rounds")


def _unwanted(values: np.ndarray, trace: float, size: int) -> tuple[float, float]:
    """The range of variances to damp: below the block's smallest, and as far below their mean as that is above."""
    high = values[-1]
    mean = (trace - values.sum()) / max(1, size - len(values))
    return max(0.0, min(2 * mean - high, 0.99 * high)), high


def _damped(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, product: np.ndarray, low: float, high: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that is small between ``low`` and ``high``, times ``q``."""
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-300)
    last, now = q, (product - centre * q) / half
    for _ in range(DEGREE - 1):
        last, now = now, 2 * (times(now) - centre * now) / half - last
        scale = np.abs(now).max()
        last, now = last / scale, now / scale
    return now


def identity_error(blocks: DataFrame, basis: Basis) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    mean, scaled = basis.sums / basis.n, basis.scaled

    def squares(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    return float(np.abs(_total(blocks, squares) / basis.n - np.eye(scaled.shape[1])).max(initial=0))


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """The whitened coordinates of all rows ``(key, x)``, one row for each component.

    ``x`` holds whole numbers.  Returns ``key``, ``component`` from 1, ``n``
    (number of vectors), ``deviation`` (sum of ``(n*x - sum)^2``, null where
    that exceeds 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error``.  Repeated rows count each.  An empty
    table, and one whose vectors are all equal, gives no rows; neither does a
    direction without variance.
    """
    schema = (
        f"key {vectors.schema['key'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    blocks = pack_vectors(vectors)
    basis = leading_components(blocks, count)
    if basis is None or not len(basis.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, scaled, explained = basis.n, basis.sums, basis.scaled, basis.variances / basis.trace
    error, k = identity_error(blocks, basis), len(basis.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, x in _rows(batch):
                rows = len(x)
                far = np.square(n * x.astype(float) - sums).sum(axis=1) >= 2.0**63
                yield pa.record_batch({
                    "key": keys.take(pa.array(np.repeat(np.arange(rows), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                    "n": np.full(rows * k, n),
                    "deviation": pa.array(np.repeat(np.square(n * x - sums).sum(axis=1), k), mask=np.repeat(far, k)),
                    "whitened": ((x - sums / n) @ scaled).ravel(),
                    "explained": np.tile(explained, rows),
                    "identity_error": np.full(rows * k, error),
                })

    return blocks.mapInArrow(run, schema)
