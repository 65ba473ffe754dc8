"""Exact nearest vectors by inner product, through a quantised scan.

Every vector is stored twice: as cells, one byte per component, and exactly.
A first scan reads only the cells.  They bound each inner product from below
and above, and the k-th highest lower bound is a score that the k-th result
reaches at least.  A second scan computes exact scores, in the order of the
upper bounds, and ends for a query where no bound reaches its k-th score.

Queries are taken in blocks of bounded size that are sent to all tasks; every
block is searched against all vectors.  Vectors with extremely large components
have no cells: they are scored exactly with every query, and as queries with
every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.common import stored
from clickweave.sources.tables import read_table

K = 5
#: Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256
#: About how many queries, and bytes of them, are searched at once.
BLOCK_QUERIES, BLOCK_BYTES = 8_000, 32_000_000
#: Vectors and queries compared at once within a task.
ROWS, COLUMNS = 4_096, 512
#: Magnitude from which on whole components get no cells, so that bounds are exact.
LARGEST = 1 << 24
#: Magnitude from which on whole components do not fit their type.
TOO_LARGE = 1 << 62


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``exact`` (whole components), ``cells`` and ``width`` of every
    vector that takes part.

    Null vectors, empty ones and vectors with null or non-finite components do
    not take part, nor do rows without a key.  The cell width follows from the
    range of all components; vectors with a component of ``LARGEST`` or more have
    no cells.  Components beyond the range of a long are an error.
    """
    def whole(x):
        scaled = x.cast("double") * SCALE
        return F.when(F.abs(scaled) < TOO_LARGE, F.floor(scaled)).otherwise(F.raise_error(F.lit("a vector's component is too large to score")).cast("long"))

    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    part = (vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.coalesce(fine, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.transform(vector, whole).cast("array<long>").alias("exact")))
    part = stored(part, "whole_vectors")
    top = F.greatest(F.abs(F.array_max("exact")), F.abs(F.array_min("exact")))
    most = part.agg(F.max(F.when(top < LARGEST, top))).first()[0] or 0
    width = most // 127 + 1
    cells = F.when(top < LARGEST, F.transform("exact", lambda x: F.floor(x / width).cast("tinyint")))
    return stored(part.select("id", "exact", cells.alias("cells"), F.lit(width).cast("long").alias("width")), "vector_index")


def matrix(column: pa.Array, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of a list column by length: their places and a matrix of them."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), ROWS):
            some = rows[at:at + ROWS]
            yield some, flat[starts[some, None] + np.arange(size)].astype(kind, copy=False)


class _Queries:
    """A block of queries of equal length, and bounds of their scores."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray, width: int):
        self.ids, self.exact, self.width = ids, exact, width
        self.high = (width - 1) * np.maximum(exact, 0).sum(axis=1)
        self.low = (width - 1) * np.minimum(exact, 0).sum(axis=1)

    def lowest(self, cells: np.ndarray, ids: np.ndarray, some: slice) -> np.ndarray:
        """Lower bounds, queries by rows; a query's own row has none.  A
        component in cell c lies from c * width to width - 1 above that."""
        bound = self.width * (self.exact[some].astype(float) @ cells.T.astype(float)) + self.low[some, None]
        bound[self.ids[some, None] == ids[None, :]] = -np.inf
        return bound


def nearest(index: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest inner
    products of each query with vectors of other ids, ties to the smaller id.

    Vectors are compared with queries of their own length.  ``queries`` are rows
    of an index; a query with fewer than ``k`` candidates gets all of them.
    """
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    size = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("exact")) * 8, F.lit(0))).first()
    blocks = max(size[0] // BLOCK_QUERIES, size[1] // BLOCK_BYTES) + 1
    small, large = index.where("cells IS NOT NULL"), index.where("cells IS NULL")
    any_large = not large.isEmpty()
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "exact", "width", "cells").dropDuplicates(["id"])
        known = rows.where("cells IS NOT NULL").drop("cells").toArrow()
        if known.num_rows:
            found.append(nearest_of_block(small, known.combine_chunks(), k))
        if any_large:
            beyond = rows.where("cells IS NULL").drop("cells").toArrow()
            found += [exact_scores(of, q.combine_chunks(), k) for of, q in ((large, known), (index, beyond)) if q.num_rows]
    if not found:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_scores(index: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    """The ``k`` best vectors of each batch for each query, without bounds.
    Products that might not fit a long are taken with unlimited numbers, and a
    score that does not fit is an error."""
    ids = rows["id"].to_numpy()
    by_size = {m.shape[1]: (ids[of], m) for of, m in merged(rows["exact"].combine_chunks())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # ties go to the smaller id
            own = batch.column(0).to_numpy()
            for of, vectors in matrix(batch.column(1), np.int64):
                query_ids, queries = by_size.get(vectors.shape[1], (ids[:0], vectors[:0]))
                safe = float(np.abs(vectors).max()) * float(np.abs(queries).max(initial=0)) * vectors.shape[1] < TOO_LARGE
                kind = np.int64 if safe else object
                for i, query in zip(query_ids.tolist(), queries.astype(kind), strict=True):
                    others = of[own[of] != i]
                    got = vectors[own[of] != i].astype(kind) @ query
                    best = np.argsort(-got, kind="stable")[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), i)), pa.array(own[others[best]]), pa.array(got[best].tolist(), pa.int64())],
                        names=["query_id", "vec_id", "score"])

    return index.select("id", "exact").mapInArrow(run, "query_id long, vec_id long, score long")


def nearest_of_block(index: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    ids, width = rows["id"].to_numpy(), rows["width"][0].as_py()
    exact = rows["exact"].combine_chunks()
    by_size = {len(exact[int(of[0])]): _Queries(ids[of], m, width) for of, m in merged(exact)}

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k highest lower bounds of each query in this part."""
        best = {size: np.full((len(q.ids), k), -np.inf) for size, q in by_size.items()}
        for batch in batches:
            own = batch.column(0).to_numpy()
            for of, cells in matrix(batch.column(1), float):
                if (q := by_size.get(cells.shape[1])) is not None:
                    top = best[cells.shape[1]]
                    for at in range(0, len(q.ids), COLUMNS):
                        some = slice(at, at + COLUMNS)
                        both = np.concatenate((top[some], q.lowest(cells, own[of], some)), axis=1)
                        top[some] = -np.partition(-both, k - 1, axis=1)[:, :k]
        for size, top in best.items():
            some = np.isfinite(top)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(by_size[size].ids, some.sum(axis=1))), pa.array(top[some].astype(np.int64))], names=["query_id", "bound"])

    highest = Window.partitionBy("query_id").orderBy(F.desc("bound"))
    sure = (index.select("id", "cells").mapInArrow(bounds, "query_id long, bound long")
            .withColumn("rank", F.row_number().over(highest)).where(F.col("rank") == k).select("query_id", "bound").toArrow())
    reached = dict(zip(sure["query_id"].to_pylist(), sure["bound"].to_pylist(), strict=True))  # one number per query of the block
    least = {size: np.array([reached.get(i, -np.inf) for i in q.ids.tolist()], float) for size, q in by_size.items()}

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact scores where the upper bound reaches what is sure."""
        sure = {size: bound.copy() for size, bound in least.items()}
        for batch in batches:
            own, out = batch.column(0).to_numpy(), []
            vectors = dict_of(matrix(batch.column(2), np.int64))
            for n, (of, cells) in enumerate(matrix(batch.column(1), float)):
                if (q := by_size.get(cells.shape[1])) is None:
                    continue
                for at in range(0, len(q.ids), COLUMNS):
                    some = slice(at, at + COLUMNS)
                    upper = q.lowest(cells, own[of], some) + (q.high - q.low)[some, None]
                    for i in np.flatnonzero((upper >= sure[cells.shape[1]][some, None]).any(axis=1)):
                        out.append(visit(q, at + i, upper[i], own[of], vectors[n], sure[cells.shape[1]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(o[c] for o in out)])) for c in range(3)],
                                             names=["query_id", "vec_id", "score"])

    def visit(q: _Queries, i: int, upper: np.ndarray, own: np.ndarray, exact: np.ndarray, sure: np.ndarray) -> tuple:
        """Read exact vectors by falling upper bound until the bounds are below
        the k-th score found."""
        order = np.flatnonzero((upper >= sure[i]) & np.isfinite(upper))
        order = order[np.argsort(-upper[order], kind="stable")]
        ids, got = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), 64):
            some = order[at:at + 64]
            if upper[some[0]] < sure[i]:
                break
            ids, got = np.append(ids, own[some]), np.append(got, exact[some] @ q.exact[i])
            if len(got) >= k:
                sure[i] = max(sure[i], np.partition(got, -k)[-k])
        kept = np.lexsort((ids, -got))[:k]
        kept = kept[got[kept] >= sure[i]]
        return np.full(len(kept), q.ids[i]), ids[kept], got[kept]

    return index.select("id", "cells", "exact").mapInArrow(scores, "query_id long, vec_id long, score long")


def dict_of(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    return {n: m for n, (_, m) in enumerate(pairs)}


def merged(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``matrix``, with one matrix for each length."""
    by_size: dict[int, list] = {}
    for of, m in matrix(column, np.int64):
        by_size.setdefault(m.shape[1], []).append((of, m))
    for some in by_size.values():
        yield np.concatenate([of for of, _ in some]), np.concatenate([m for _, m in some])


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id."""
    index = build_index(read_table(spark, root, "embeddings"))
    return nearest(index, index.where(F.col("id") % every == 0))
