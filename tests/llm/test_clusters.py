"""Centroid clusters against a plain computation over all vectors and centroids."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwright.llm import clusters

NAN, INF = float("nan"), float("inf")


def plain(rows, count, rounds, scale, dimensions):
    """Keys, clusters, distances and centroids in Python's whole numbers."""
    kept = [(k, [math.floor(scale * x) for x in v]) for k, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, chosen, strict=True) if c == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((k, nearest(v)[1], nearest(v)[0]) for k, v in kept), centroids


@pytest.mark.parametrize("dimensions", [1, 5, 8])
def test_clusters_equal_the_plain_computation(spark, dimensions):
    drawn = np.random.default_rng(dimensions).normal(0, 1, (300, dimensions)) + np.arange(300)[:, None] % 3
    rows = [(i, v.tolist()) for i, v in enumerate(drawn)]
    zero = [0.0] * dimensions
    rows += [(300, None), (301, []), (302, [*zero, 1.0]), (303, [NAN, *zero[1:]]), (304, [INF, *zero[1:]]), (305, [None, *zero[1:]]),
             (306, zero), (306, zero), (306, [9.5] * dimensions)] + [(7, rows[7][1])] * 40 + [(400, [1000.25] * dimensions)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    # Columns called like the result's are not read.
    fitted = clusters.cluster(vectors.withColumns({"key": F.lit("old"), "cluster": F.lit("old")}), centroids=6, rounds=3,
                              dimensions=dimensions, scale=8)
    wanted, centroids = plain(rows, 6, 3, 8, dimensions)
    assert sorted(map(tuple, fitted.assign().collect())) == wanted
    assert fitted.centroids.tolist() == centroids
    assert fitted.inertia.tolist() == [sum(d for _, c, d in wanted if c == i) for i in range(6)]


def test_fewer_vectors_than_centroids_and_none(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r)[1:] for r in clusters.cluster(two, dimensions=2).assign().collect()] == [(0, 0), (0, 0)]
    assert clusters.cluster(two, dimensions=3) is None


def test_registered_columns(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "embedding").collect()
    wanted, centroids = plain(rows, 16, 3, 64, 64)
    got = sorted(map(tuple, clusters.run_clusters(spark, f"{data_dir}/odd").collect()))
    assert [g[:3] for g in got] == wanted
    for _, cluster, _, own, inertia, digest in got:
        assert own == sum(d for _, c, d in wanted if c == cluster) and inertia == sum(d for _, _, d in wanted)
        assert digest == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
