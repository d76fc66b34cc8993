"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

The two halves of a vector are quantised separately, so few centroids span many cells: one per pair of centroids. A
query visits the cells in the order of its summed distance to the two centroids, taken from a heap, until they hold
the wanted share of all vectors. The vectors in these cells are then ranked by their exact inner product.

The codebooks and the share to visit are fitted on a bounded sample; every vector is indexed. Vectors and queries
travel in blocks, and each block of queries meets each block of vectors once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.llm.samples import bounded_sample
from prospectlens.session import materialize

#: Vectors and queries that travel together.
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 16_384, 1024
#: Inner products that differ by less may be ties that only the order of additions parted.
ROUNDING = 1e-9


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: the number of its pair of nearest centroids."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visited(self, query: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """Which cells a query visits: nearest pairs of centroids first, until they hold ``least`` vectors."""
        half = self.first.shape[1]
        near, far = -(self.first @ query[:half]), -(self.second @ query[half:])
        by_near, by_far = np.argsort(near), np.argsort(far)
        near, far = near[by_near].tolist(), far[by_far].tolist()
        seen, found, heap = np.zeros(len(sizes), dtype=bool), 0, [(near[0] + far[0], 0, 0)]
        while heap and found < least:
            _, i, j = heapq.heappop(heap)
            cell = by_near[i] * len(far) + by_far[j]
            seen[cell] = True
            found += sizes[cell]
            if j + 1 < len(far):
                heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        return seen


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _codebook(points: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """Centroids by k-means; a half without components, as vectors of length 1 have, needs only one."""
    if not points.shape[1]:
        return points[:1]
    centroids = points[chance.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(12):
        nearest = _nearest(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, minlength=len(centroids)) for column in points.T], axis=1)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def fit_index(sample: np.ndarray, centroids: int = 32, neighbours: int = 20, recall: float = 0.95) -> MultiIndex:
    """Fit codebooks, and find the share of vectors to visit that reaches ``recall`` on the sample itself."""
    chance, half = np.random.default_rng(7), sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], centroids, chance), _codebook(sample[:, half:], centroids, chance), 1.0)
    queries = chance.choice(len(sample), min(300, len(sample)), replace=False)
    if len(sample) <= neighbours + 1:
        return index
    exact = sample[queries] @ sample.T
    exact[np.arange(len(queries)), queries] = -np.inf
    best = np.argpartition(-exact, neighbours, axis=1)[:, :neighbours]
    cells = index.cells(sample)
    first, second = np.divmod(cells, len(index.second))
    estimate = (sample[queries, :half] @ index.first.T)[:, first] + (sample[queries, half:] @ index.second.T)[:, second]
    place = np.sort(-estimate, axis=1)
    needed = [np.searchsorted(row, -e[b], side="right") for row, e, b in zip(place, estimate, best, strict=True)]
    index.share = float(min(1.0, np.quantile(np.concatenate(needed), recall) / len(sample)))
    return index


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Gather ids and vectors into blocks of at most ``size`` rows of a partition."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, n = [], [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, min(size, batch.num_rows - begin))
                if n + part.num_rows > size:
                    yield _block(ids, vectors)
                    ids, vectors, n = [], [], 0
                ids.append(part.column(0).to_numpy().astype("<i8"))
                vectors.append(part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8"))
                n += part.num_rows
        if n:
            yield _block(ids, vectors)

    def _block(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        columns = [[np.concatenate(ids).tobytes()], [np.concatenate(vectors).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, "binary") for c in columns], ["ids", "vectors"])

    return rows.mapInArrow(gather, "ids binary, vectors binary")


def _vectors(block: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(block, "<f8").reshape(-1, dimensions)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: not null, not zero, and all components finite."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, size: int = 20_000, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    The index is fitted on at most ``size`` vectors. Rows with the query's own id are left out, ties go to the smaller
    id, and vectors that are null, zero, not finite or of another length than most take no part. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact inner product in double precision).
    """
    rows, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = lengths["n"]
    rows, asked = (r.where(F.size("vector") == dimensions) for r in (rows, asked))
    sample = np.array([r["vector"] for r in bounded_sample(rows, size, "id").select("vector").toLocalIterator()])
    index = fit_index(sample, neighbours=k)

    stored = materialize(_blocks(rows, VECTORS_IN_BLOCK), "vector-blocks")
    n_cells = len(index.first) * len(index.second)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(n_cells, dtype="i8")
        for batch in batches:
            for block in batch.column(0).to_pylist():
                sizes += np.bincount(index.cells(_vectors(block, dimensions)), minlength=n_cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_cells)), pa.array(sizes)], ["cell", "n"])

    by_cell = stored.select("vectors").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    sizes = np.zeros(n_cells, dtype="i8")
    for row in by_cell.collect():
        sizes[row["cell"]] = row["n"]
    least = max(math.ceil(index.share * sizes.sum()), 10 * k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cells = np.stack([index.visited(q, sizes, least) for q in _vectors(block, dimensions)])
                yield pa.RecordBatch.from_pydict({"ids": [ids], "vectors": [block], "cells": [np.packbits(cells, axis=1).tobytes()]})

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _rank_blocks(row)

    def _rank_blocks(row: dict) -> Iterator[pa.RecordBatch]:
        ids, points = np.frombuffer(row["ids"], "<i8"), _vectors(row["vectors"], dimensions)
        query_ids, asked_for = np.frombuffer(row["query_ids"], "<i8"), _vectors(row["query_vectors"], dimensions)
        visited = np.unpackbits(np.frombuffer(row["query_cells"], "u1").reshape(len(query_ids), -1), axis=1, count=n_cells)
        in_cell = index.cells(points)
        out = []
        for begin in range(0, len(query_ids), 64):
            scores = asked_for[begin : begin + 64] @ points.T
            scores[visited[begin : begin + 64][:, in_cell] == 0] = -np.inf
            scores[query_ids[begin : begin + 64, None] == ids] = -np.inf
            for query, score in enumerate(scores, begin):
                edge = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                near = np.flatnonzero((score >= edge - ROUNDING) & (score > -np.inf))
                exact = (points[near] * asked_for[query]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(best), query_ids[query]), ids[near][best], exact[best]))
        if out:
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    routed = materialize(_blocks(asked, QUERIES_IN_BLOCK).mapInArrow(route, "ids binary, vectors binary, cells binary"), "query-blocks")
    n_groups = max(1, stored.count())
    numbered = stored.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(n_groups)))
    spread = routed.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
        F.col("cells").alias("query_cells"),
    )
    found = numbered.join(spread, "group").drop("group").mapInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
