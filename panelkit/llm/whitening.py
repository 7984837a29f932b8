"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X that never leaves the executors. Each pass
sums the small matrix QᵀQ over all tasks, factors it as RᵀR and goes on with Q R⁻¹, by triangular
solves within the tasks. The first pass factors a slightly shifted matrix, which works however
close to dependent the dimensions are; two more make Q orthogonal to rounding. X is then Q times
the product of all R, and the singular values and vectors of that small product are those of X.

Entries are taken as whole numbers, ``floor(scale * entry)``, so that sums are exact; adding a
constant to all entries would change no result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.vectors import matrix, usable

COMPONENTS = 8
SCALE = 1024
PASSES = 3
# Scaled entries beyond this are taken as this.
LARGEST = 1 << 40


class Centre(NamedTuple):
    """Mean of the scaled vectors as whole part and remainder: sum = whole * count + rest."""

    count: int
    whole: np.ndarray
    rest: np.ndarray


def scaled(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    return np.clip(np.floor(matrix(vectors) * scale), -LARGEST, LARGEST).astype(np.int64)


def fold(df: DataFrame, add: Callable[[np.ndarray | None, pa.Array], np.ndarray]) -> np.ndarray | None:
    """Sums arrays over all rows: ``add`` takes a task's sum so far and a batch of vectors.

    Sums are combined on the executors first; as many reach the driver as the square root of the tasks.
    """

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = add(total, batch.column(0))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                x = pickle.loads(x.as_py())
                total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["total"])

    tasks = df.mapInArrow(one, "total binary")
    groups = math.isqrt(df.rdd.getNumPartitions()) + 1
    total = None
    for r in tasks.repartition(groups).mapInArrow(merge, "total binary").toLocalIterator():
        x = pickle.loads(bytes(r["total"]))
        total = x if total is None else total + x
    return total


def centre(vectors: DataFrame, scale: float) -> Centre:
    def add(total: np.ndarray | None, batch: pa.Array) -> np.ndarray:
        x = scaled(batch, scale)
        # Python's integers: exact for any number of rows.
        found = np.append(x.sum(axis=0), len(x)).astype(object)
        return found if total is None else total + found

    total = fold(vectors, add)
    count = int(total[-1])
    return Centre(count, (total[:-1] // count).astype(np.int64), (total[:-1] % count).astype(np.int64))


def centred(vectors: pa.Array, mean: Centre, scale: float) -> np.ndarray:
    return (scaled(vectors, scale) - mean.whole) - mean.rest / mean.count


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor of ``gram``, with the smallest shift of its diagonal, from ``shift`` up, that allows one."""
    size = np.trace(gram) or 1.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps)


def factors(vectors: DataFrame, mean: Centre, scale: float) -> np.ndarray:
    """R of the centred vectors' QR decomposition."""
    done: list[np.ndarray] = []

    def add(total: np.ndarray | None, batch: pa.Array) -> np.ndarray:
        q = centred(batch, mean, scale)
        for r in done:
            q = np.linalg.solve(r.T, q.T).T
        gram = q.T @ q
        return gram if total is None else total + gram

    whole = np.eye(len(mean.whole))
    for i in range(PASSES):
        gram = fold(vectors, add)
        if not gram.any():
            return gram
        r = cholesky(gram, 0.0 if i else 11 * len(gram) * np.finfo(float).eps)
        done.append(r)
        whole = r @ whole
    return whole


def deviations(x: np.ndarray, mean: Centre) -> pa.Array:
    """Sum over dimensions of (count * x - sum) squared, exactly; null where it passes 64 bits."""
    n, x, rest = mean.count, x - mean.whole, mean.rest
    largest = max(1, int(np.abs(x).max())) + 1
    if len(rest) * (n * largest) ** 2 < 1 << 62:
        return pa.array(((n * x - rest) ** 2).sum(axis=1))
    if len(rest) * largest * max(n, largest) >= 1 << 62:
        x, rest = x.astype(object), rest.astype(object)
    squares, mixed, constant = (x * x).sum(axis=1), (x * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
    exact = (n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, mixed))
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def whiten(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, scale: float = SCALE
) -> DataFrame:
    """One row per usable vector and leading component, numbered from 1 by falling variance.

    Columns: key, component, n (usable vectors), deviation (squared distance from the mean times
    n squared, a whole number; null past 64 bits), whitened (the centred vector along the
    component, in standard deviations), explained (the component's share of all variance) and
    identity_error (how far the covariance of ``whitened`` is from the identity at most, measured
    over all rows). Components without variance get zeros. Vectors that are null or empty, hold
    null or non-finite entries, or are not as long as most get no rows; without usable vectors the
    result is empty. Repeated keys keep their rows, a null key stays null.
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable("vector"))
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    key_type = df.schema[key].dataType.simpleString()
    kinds = [key_type, "int", "long", "long", "double", "double", "double"]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, kinds))
    if not lengths:
        return df.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["dims"])
    vectors = rows.select("vector")

    mean = centre(vectors, scale)
    _, sizes, axes = np.linalg.svd(factors(vectors, mean, scale))
    variance = sizes**2 / mean.count
    top = min(components, len(sizes))
    real = sizes[:top] > 1e-12 * max(sizes[0], 1e-300)
    axes = axes[:top] * np.where(real, 1 / np.sqrt(np.where(real, variance[:top], 1.0)), 0.0)[:, None]
    explained = variance[:top] / (variance.sum() or 1.0)

    def moments(total: np.ndarray | None, batch: pa.Array) -> np.ndarray:
        w = centred(batch, mean, scale) @ axes.T
        found = np.vstack([w.T @ w, w.sum(axis=0)])
        return found if total is None else total + found

    found = fold(vectors, moments) / mean.count
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    error = float(np.abs(covariance - np.diag(real.astype(float))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            each = pa.array(np.repeat(np.arange(n), top))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, top + 1, dtype=np.int32), n)),
                pa.array(np.full(n * top, mean.count)),
                deviations(scaled(batch.column(1), scale), mean).take(each),
                pa.array((centred(batch.column(1), mean, scale) @ axes.T).ravel()),
                pa.array(np.tile(explained, n)),
                pa.array(np.full(n * top, error)),
            ], names)

    return rows.mapInArrow(project, schema)
