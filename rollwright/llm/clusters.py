"""Vectors grouped around centroids, in whole numbers and therefore equal on every run.

Every vector is written once with an approximation: each component falls into
one of sixteen cells, two components a byte. For each round, tables tell how near to and how
far from every centroid a cell can lie, and their sums bound a vector's
distances. Where one centroid's farthest is nearer than all others' nearest, the vector is settled;
only elsewhere is the vector itself compared. Sums of each centroid's vectors are merged by Spark, so the
driver holds centroids only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.session import work_path

CENTROIDS, ROUNDS, SEED = 16, 3, 1
DIMENSIONS, SCALE = 64, 64
CELLS = 16
SAMPLE_ROWS = 1024
LARGEST_COMPONENT = 1 << 26
TILE_ROWS = 8192


def usable(vector: Column, dimensions: int, scale: int) -> Column:
    """Whether a vector has all its components, each a finite number whose square leaves room for sums."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST_COMPONENT / scale), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & good, F.lit(False))


class Approximation:
    """Cells of each component and, for given centroids, tables of least and greatest squared distances."""

    def __init__(self, sample: np.ndarray):
        # Fifteen marks a component, at equal shares of a sample; the outer cells have no end.
        self.marks = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="nearest").astype(np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Two cells a byte; an odd last component stands alone."""
        found = np.stack([np.searchsorted(m, v, side="right") for m, v in zip(self.marks.T, vectors.T, strict=True)], axis=1)
        if found.shape[1] % 2:
            found = np.hstack([found, np.zeros((len(found), 1), found.dtype)])
        return (found[:, ::2] * CELLS + found[:, 1::2]).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest share of the squared distance by byte, its value and centroid."""
        ends = np.full((1, self.marks.shape[1]), 2 * LARGEST_COMPONENT)
        low, high = np.vstack([-ends, self.marks]), np.vstack([self.marks - 1, ends])
        to_low, to_high = low[:, :, None] - centroids.T, centroids.T - high[:, :, None]
        least = np.maximum(0, np.maximum(to_low, to_high)) ** 2
        most = np.maximum(np.abs(to_low), np.abs(to_high)) ** 2

        def pairs(one: np.ndarray) -> np.ndarray:
            if one.shape[1] % 2:
                one = np.concatenate([one, np.zeros_like(one[:, :1])], axis=1)
            both = one[:, None, ::2] + one[None, :, 1::2]
            return both.reshape(CELLS * CELLS, *both.shape[2:]).transpose(1, 0, 2)

        return pairs(least), pairs(most)


def nearest_centroids(vectors: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray],
                      centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; of equally near ones the first."""
    least, most = (sum(table[i][cells[:, i]] for i in range(cells.shape[1])) for table in tables)
    possible = least <= most.min(axis=1)[:, None]
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    chosen = possible.argmax(axis=1)
    row, centroid = np.nonzero(possible[open_rows])
    distance = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((vectors[open_rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
    chosen[open_rows] = distance.argmin(axis=1)
    return chosen


def tiles(batches: Iterator[pa.RecordBatch], width: int, centroids: np.ndarray,
          approximation: Approximation) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the approximated table with their vectors, nearest centroids and squared distances."""
    tables = approximation.tables(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, TILE_ROWS):
            tile = batch.slice(at, TILE_ROWS)
            vectors = np.frombuffer(b"".join(tile.column("vector").to_pylist()), np.int32).reshape(-1, width).astype(np.int64)
            cells = np.frombuffer(b"".join(tile.column("cells").to_pylist()), np.uint8).reshape(len(vectors), -1)
            chosen = nearest_centroids(vectors, cells, tables, centroids)
            yield tile, vectors, chosen, ((vectors - centroids[chosen]) ** 2).sum(axis=1)


class Clustering:
    """Centroids fitted to a table of vectors, with the sum of squared distances of each (``inertia``)."""

    def __init__(self, table: DataFrame, approximation: Approximation, centroids: np.ndarray, rounds: int):
        self.table, self.approximation, self.centroids = table, approximation, centroids
        for _ in range(rounds):
            sums, counts, _ = self._totals()
            held = counts > 0
            self.centroids = self.centroids.copy()
            self.centroids[held] = sums[held] // counts[held, None]
        self.inertia = self._totals()[2]

    def _totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum, number and squared distances of each centroid's vectors."""
        count, width = self.centroids.shape
        shared = self.table.sparkSession.sparkContext.broadcast((self.centroids, self.approximation))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, approximation = shared.value
            totals = np.zeros((count, width + 2), np.int64)
            for _, vectors, chosen, distance in tiles(batches, width, centroids, approximation):
                order = np.argsort(chosen, kind="stable")
                groups, first = np.unique(chosen[order], return_index=True)
                values = np.hstack([vectors, np.ones((len(vectors), 1), np.int64), distance[:, None]])
                totals[groups] += np.add.reduceat(values[order], first, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["cell", "total"])

        merged = np.zeros(count * (width + 2), np.int64)
        for cell, total in self.table.mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
            merged[cell] = total
        merged = merged.reshape(count, width + 2)
        return merged[:, :width], merged[:, width], merged[:, width + 1]

    def assign(self) -> DataFrame:
        """``cluster`` and squared ``distance`` of every vector, beside its key."""
        width = self.centroids.shape[1]
        shared = self.table.sparkSession.sparkContext.broadcast((self.centroids, self.approximation))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, _, chosen, distance in tiles(batches, width, *shared.value):
                yield pa.RecordBatch.from_arrays([tile.column("key"), pa.array(chosen, pa.int32()), pa.array(distance)],
                                                 names=["key", "cluster", "distance"])

        key = self.table.schema["key"].dataType.simpleString()
        return self.table.mapInArrow(run, f"key {key}, cluster int, distance bigint")


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", centroids: int = CENTROIDS, rounds: int = ROUNDS,
            dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> Clustering | None:
    """Fit ``centroids`` to the vectors: ``rounds`` times, each becomes the rounded-down mean of the vectors nearest to it.

    Components count as ``floor(scale * x)``. Vectors that are null, have another
    number of components or hold a null, non-finite or huge one (over a million) take no part. The first centroids are
    the vectors whose ``seed:key`` has the smallest SHA-256; with fewer vectors
    there are fewer centroids, without any the result is None. Repeated rows count each time; further columns are not read.
    A centroid without vectors stays where it is, and equally near ones give way to the first.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = (vectors.filter(usable(F.col(f"`{vector}`"), dimensions, scale))
            .select(F.col(f"`{key}`").alias("key"), whole.alias("vector")))
    # Marks of the cells come from a sample of bounded size. They decide how many vectors are settled early, never where.
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    sample = np.array([r.vector for r in kept.orderBy(named, "vector").limit(max(SAMPLE_ROWS, centroids)).collect()], np.int64)
    if not len(sample):
        return None
    approximation = Approximation(sample)
    shared = spark.sparkContext.broadcast(approximation)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            packed = [pa.array([row.tobytes() for row in rows], pa.binary())
                      for rows in (np.ascontiguousarray(values, np.int32), shared.value.cells(values))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *packed], names=["key", "vector", "cells"])

    folder = work_path(spark, "vectors", fresh=True)
    kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, vector binary, cells binary").write.parquet(folder)
    return Clustering(spark.read.parquet(folder), approximation, sample[:centroids], rounds)


def run_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, with how close its cluster and all clusters are, and a digest of its centroid."""
    fitted = cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint,"
                                         " centroid_sha256 string")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in fitted.centroids.tolist()]
    at = F.col("cluster") + 1
    return fitted.assign().select(
        F.col("key").alias("vec_id"), "cluster", "distance", F.element_at(F.lit(fitted.inertia.tolist()), at).cast("bigint").alias("cluster_inertia"),
        F.lit(int(fitted.inertia.sum())).cast("bigint").alias("inertia"), F.element_at(F.lit(digests), at).alias("centroid_sha256"))
