"""Vectors rotated and scaled so that their components are uncorrelated.

Equal vectors are grouped first.  The mean and the covariance come from the
distinct vectors, each weighted by how often it occurs (or by one), and every
distinct vector is whitened once; joining back gives each row its result.
Tasks add up their own part of the sums, so what reaches Spark's driver is one
number for each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from clickweave.llm.common import stored
from clickweave.llm.vectors import matrix

COMPONENTS = 8
#: A vector that more than one in so many rows share is joined by broadcast.  There
#: are fewer such vectors than this number, whatever the size of the table.
SHARE = 500


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance of the vectors of one length."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """``axes`` turns a centred vector into whitened components, by falling
    variance; ``explained`` is each one's share of the total variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def _summed(vectors: DataFrame, column: str, cells, kind: str) -> dict[int, np.ndarray]:
    """By vector length, the sums over all rows of ``cells(matrix, weights)``, a
    flat array of ``kind`` per task."""
    numbers = np.int64 if isinstance(vectors.schema[column].dataType.elementType, LongType) else float

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for rows, some in matrix(batch.column(0), numbers):
                totals[some.shape[1]] = totals.get(some.shape[1], 0) + cells(some, weights[rows])
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), size), pa.int32()), pa.array(np.arange(len(total)), pa.int32()), pa.array(total)],
                names=["size", "cell", "total"])

    parts = vectors.select(column, "weight").mapInArrow(run, f"size int, cell int, total {kind}")
    found: dict[int, list] = {}
    for size, _, total in sorted(parts.groupBy("size", "cell").agg(F.sum("total")).collect()):
        found.setdefault(size, []).append(total)
    return {size: np.array(totals) for size, totals in found.items()}


def moments(vectors: DataFrame, column: str) -> dict[int, Moments]:
    """Weighted moments by vector length; vectors are centred before they are
    multiplied, so a large mean costs no digits.  ``vectors`` is read twice."""
    def weighted(some: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(weights @ some, weights.sum())

    sums = _summed(vectors, column, weighted, vectors.schema[column].dataType.elementType.simpleString())
    means = {size: s[:-1] / s[-1] for size, s in sums.items()}

    def products(some: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = some - means[some.shape[1]]
        return ((centred * weights[:, None]).T @ centred).ravel()

    return {size: Moments(int(sums[size][-1]), sums[size][:-1], c.reshape(size, size) / sums[size][-1])
            for size, c in _summed(vectors, column, products, "double").items()}


def whitening_of(m: Moments, components: int) -> Whitening:
    """The leading axes.  Directions without variance have none."""
    values, axes = np.linalg.eigh(m.covariance)
    values, axes = values[::-1], axes[:, ::-1]
    some = (values > len(values) * np.finfo(float).eps * values[0]) & (np.arange(len(values)) < components)
    return Whitening(m.n, m.sums, axes[:, some] / np.sqrt(values[some]), values[some] / np.trace(m.covariance))


def deviations(some: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The exact sum over dimensions of (n * x - sum)**2 for whole numbers."""
    apart = n * some - sums
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
        return (apart * apart).sum(axis=1).tolist()
    return (apart.astype(object) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, by_count: bool = True) -> DataFrame:
    """``key``, ``n``, ``whitened``, ``explained``, ``deviation`` and
    ``identity_error`` of every row whose vector takes part.

    Null and empty vectors and those with null or non-finite components do not
    take part.  ``whitened`` holds up to ``components`` values by falling
    variance, fewer where the vectors span fewer dimensions; ``explained`` the
    matching shares of the variance.  ``deviation`` is n squared times the
    squared distance from the mean, exact for vectors of whole numbers and null for
    others.  ``identity_error`` is the largest difference between the covariance
    of the whitened vectors and the identity.  Repeated rows each give a row,
    and count as often, or once if not ``by_count``.  Vectors of different
    lengths are fitted apart.
    """
    whole = isinstance(vectors.schema[vector].dataType.elementType, (ByteType, ShortType, IntegerType, LongType))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.lit(True) if whole else ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>" if whole else "array<double>").alias("vector"))
            .where((F.size("vector") > 0) & F.coalesce(fine, F.lit(False))))
    groups = rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(groups.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long")), "distinct_vectors")
    fits = {size: whitening_of(m, components) for size, m in moments(distinct, "vector").items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of, some in matrix(batch.column(0), np.int64 if whole else float):
                fit = fits[some.shape[1]]
                white = (some - fit.sums / fit.n) @ fit.axes
                ends = np.arange(len(some) + 1, dtype=np.int32) * white.shape[1]
                apart = deviations(some, fit.n, fit.sums) if whole else [None] * len(some)
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(pa.array(of)) for column in batch.columns), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                     pa.array([a if a is None else str(a) for a in apart], pa.string())],
                    names=["vector", "copies", "weight", "whitened", "deviation"])

    schema = "vector array<{0}>, copies long, weight long, whitened array<double>, deviation string".format("long" if whole else "double")
    white = stored(distinct.mapInArrow(run, schema), "whitened_vectors")
    errors = {}
    for size, fit in fits.items():
        kept = fit.axes.shape[1]
        if kept:
            covariance = moments(white.where(F.size("vector") == size), "whitened")[kept].covariance
            errors[size] = float(np.abs(covariance - np.eye(kept)).max())
    per_size = rows.sparkSession.createDataFrame(
        [(size, fit.n, fit.explained.tolist(), errors.get(size)) for size, fit in fits.items()],
        "size int, n long, explained array<double>, identity_error double")

    results = white.select("vector", "copies", "whitened", F.col("deviation").cast("decimal(38,0)").alias("deviation"))
    common = F.col("copies") * SHARE > sum(fit.n for fit in fits.values()) if by_count else F.col("copies") > 1 << 62
    hot = F.broadcast(results.where(common))
    joined = rows.join(hot, "vector").unionByName(
        rows.join(F.broadcast(results.where(common).select("vector")), "vector", "left_anti").join(results.where(~common), "vector"))
    return joined.join(per_size, F.size("vector") == F.col("size")).select(
        F.col("key").alias(key), "n", "whitened", "explained", "deviation", "identity_error")


def whitened_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each vector and component, numbered from 1 by falling
    variance.  A deviation beyond the range of a long is null."""
    white = whiten(vectors, key, vector)
    return white.select(
        key, "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
        F.posexplode("whitened").alias("at", "whitened"),
    ).select(key, (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")
