"""Centroid clusters against all distances in plain integers."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from forum_warehouse.llm.clustering import Bisectors, centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster int"

def _nearest(vector, centroids):
    distances = [sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids]
    return distances.index(min(distances)), min(distances)


def _brute(vectors, k, rounds):
    kept = [(i, [math.floor(16 * x) for x in v]) for i, v in vectors if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(_nearest(v, centroids)[0], []).append(v)
        for c, own in groups.items():
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, *_nearest(v, centroids)) for i, v in kept), centroids


def _clusters(spark, vectors, k=4, rounds=3):
    df = spark.createDataFrame([(i, v, "x", 9) for i, v in vectors], SCHEMA).repartition(3)
    first = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found = centroid_clusters(df, k=k, rounds=rounds, dims=3, scale=16, first=first)
    return sorted(map(tuple, found.assigned.collect())), found.centroids


def test_clusters_match_all_distances(spark):
    rnd = np.random.default_rng(5)
    # Quarters on a coarse grid, so many vectors are as near to two centroids.
    vectors = [(i, [float(x) / 4 for x in rnd.integers(-6, 6, 3)]) for i in range(300)]
    vectors += [(400, None), (401, [1.0]), (402, [1.0, None, 2.0]), (403, [1.0, math.nan, 2.0]), (404, [math.inf, 0.0, 0.0]), vectors[0], vectors[0]]
    assert _clusters(spark, vectors) == _brute(vectors, 4, 3)


def test_a_tie_goes_to_the_smaller_number():
    planes = Bisectors([[2, 0], [0, 0], [2, 0], [1, 5]])
    assert planes.nearest(np.array([[1, 0], [2, 0], [0, 0], [1, 9]])).tolist() == [0, 0, 1, 3]


def test_fewer_vectors_than_centroids_and_none(spark):
    vectors = [(1, [1.0, 2.0, 3.0]), (2, [4.0, 2.0, 3.0])]
    assert _clusters(spark, vectors) == _brute(vectors, 4, 3)
    assert _clusters(spark, [(1, None)]) == ([], [])
