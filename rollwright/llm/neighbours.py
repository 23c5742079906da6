"""Exact nearest neighbours by inner product: an int8 block matrix join with error bounds.

Blocks of queries and blocks of candidates are brought together by key, one
pair a task, and meet tile by tile. A tile multiplies vectors rounded to 8 bits; the rounding errors'
lengths bound how far each product can be off. Candidates whose upper bound
reaches the k-th best lower bound are computed again in double precision, and a
heap per query merges the tiles of a pair. A last window merges the pairs.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

BLOCK_QUERIES, BLOCK_CANDIDATES = 8_192, 65_536
TILE_QUERIES, TILE_CANDIDATES = 512, 2048


class Rounded:
    """Vectors as int8 values times a scale, with the lengths that bound the rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.scale = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny) / 127
        self.whole = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.length = np.sqrt((near ** 2).sum(axis=1))
        self.error = np.sqrt(((vectors - near) ** 2).sum(axis=1)) * (1 + 1e-9)

    def tile(self, start: int, stop: int) -> Rounded:
        part = object.__new__(Rounded)
        for name in ("exact", "scale", "whole", "length", "error"):
            setattr(part, name, getattr(self, name)[start:stop])
        return part


def bounds(q: Rounded, c: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every inner product of two tiles."""
    # Products of int8 values are whole numbers that single precision holds exactly up to a thousand dimensions.
    kind = np.float32 if q.whole.shape[1] <= 1024 else np.float64
    near = (q.whole.astype(kind) @ c.whole.astype(kind).T) * q.scale[:, None] * c.scale
    off = np.outer(q.error, c.length + c.error) + np.outer(q.length, c.error)
    off += 1e-12 * np.outer(q.length + q.error, c.length + c.error)
    return near - off, near + off


def usable(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (double precision) of the rows that take part, by number of components."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, v in zip(table.column("id").to_pylist(), table.column("v").to_pandas(), strict=True):
        if i is not None and v is not None and len(v):
            vector = np.asarray(v, float)
            if np.isfinite(vector).all() and vector.any():
                found.setdefault(len(vector), []).append((i, vector))
    return {width: (np.array([i for i, _ in rows], np.int64), np.stack([v for _, v in rows])) for width, rows in found.items()}


def by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their ids, exact copies once."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if (ids[1:] == ids[:-1]).any():
        kept = list({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), vectors, strict=True))}.values())
        ids, vectors = ids[kept], vectors[kept]
    return ids, vectors


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            block_queries: int = BLOCK_QUERIES, block_candidates: int = BLOCK_CANDIDATES) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the given vectors in double precision; ties go to the smaller
    id. A query with fewer candidates gets all of them. Ids or vectors that are
    null, and vectors that are empty, zero or hold a null or non-finite
    component, take no part; of several rows with one id, each vector counts as
    a candidate, and the best one is reported. Vectors only meet vectors with as many components.
    """
    def read(df: DataFrame) -> DataFrame:
        # Copies of a row would all fall into one block.
        return df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).distinct()

    def blocks(df: DataFrame, rows: int, least: int = 1) -> int:
        return max(least, -(-df.count() // rows))

    # Every block of queries meets every block of candidates in a task of its own; both are dealt by hash.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    across, down = blocks(queries, block_queries), blocks(candidates, block_candidates, cores)
    # Little data is much work here, so small blocks must not be merged into one task.
    tasks = min(across * down, 32 * cores)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return read(df).select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int").alias(own),
                               F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).repartition(tasks, "across", "down")

    def best_of(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        rows = usable(held)
        for width, (query_ids, vectors) in usable(asked).items():
            if width in rows:
                found += _search(query_ids, Rounded(vectors), *by_id(*rows[width]), k)
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    asked = dealt(queries, "across", across, "down", down).groupBy("across", "down")
    held = dealt(candidates, "down", down, "across", across).groupBy("across", "down")
    found = asked.cogroup(held).applyInArrow(best_of, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(query_ids: np.ndarray, queries: Rounded, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Query, candidate and score of the best candidates of a block, tile by tile."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), TILE_CANDIDATES):
        own, tile = ids[at:at + TILE_CANDIDATES], Rounded(vectors[at:at + TILE_CANDIDATES])
        for start in range(0, len(query_ids), TILE_QUERIES):
            _merge(heaps, start, query_ids, queries.tile(start, start + TILE_QUERIES), own, tile, k)
    return [(query, -minus, score) for query, heap in zip(query_ids.tolist(), heaps, strict=True) for score, minus in heap]


def _merge(heaps, start, query_ids, queries: Rounded, ids: np.ndarray, tile: Rounded, k: int) -> None:
    """Offer a tile's candidates to the heaps of its queries, smallest score (then largest id) on top.

    The tile's rows are in the order of their ids. An id counts once, with its best row, in the cut-off and in a heap.
    """
    low, high = bounds(queries, tile)
    own = query_ids[start:start + len(low)]
    held = np.array([heaps[start + i][0][0] if len(heaps[start + i]) == k else -np.inf for i in range(len(low))])
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    if len(first) >= k:
        best = low if len(first) == len(ids) else np.maximum.reduceat(low, first, axis=1)
        at = np.minimum(np.searchsorted(ids[first], own), len(first) - 1)
        itself = np.flatnonzero(ids[first][at] == own)
        best[itself, at[itself]] = -np.inf
        held = np.maximum(held, np.partition(best, -k, axis=1)[:, -k])
    q, c = np.nonzero(high >= held[:, None])
    other = ids[c] != own[q]
    q, c = q[other], c[other]
    scores = np.concatenate([(queries.exact[q[i:i + 65536]] * tile.exact[c[i:i + 65536]]).sum(axis=1)
                             for i in range(0, len(q), 65536)] or [np.zeros(0)])
    for i, score, vec in zip(q.tolist(), scores.tolist(), ids[c].tolist(), strict=True):
        heap, entry = heaps[start + i], (score, -vec)
        if len(heap) == k and entry <= heap[0]:
            continue
        same = next((at for at, (_, minus) in enumerate(heap) if minus == -vec), None)
        if same is not None:
            if entry > heap[same]:
                heap[same] = entry
                heapq.heapify(heap)
        elif len(heap) < k:
            heapq.heappush(heap, entry)
        else:
            heapq.heapreplace(heap, entry)


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
