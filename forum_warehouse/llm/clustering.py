"""Centroid clustering of integer vectors, the nearest centroid found by a tournament of bisectors.

The points as near to centroid a as to centroid b form a plane.  Its integer normal and threshold are
computed once per pair and round; on which side of it a vector lies takes one inner product.
So k centroids need k - 1 sign tests: the winner so far meets the next one, and the loser is out.
A vector on the plane goes to the smaller number.  All arithmetic is exact, so the result is the same
however the vectors are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.session import IterationStore

# Larger components would let a squared distance exceed 64 bits.
LARGEST_COMPONENT = 1 << 24


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        squares = (self.centroids**2).sum(axis=1)
        # For a < b, a vector x is nearer to b only if x * normals[a, b] > thresholds[a, b].
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller of equally near ones."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[numbers]) ** 2).sum(axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def _cluster_sums(centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        k, dims = bisectors.centroids.shape
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = _vectors(batch)
            nearest = bisectors.nearest(vectors)
            np.add.at(sums, nearest, vectors)
            counts += np.bincount(nearest, minlength=k)
        places = [np.repeat(np.arange(k), dims), np.tile(np.arange(dims), k), sums.ravel(), np.repeat(counts, dims)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in places], ["cluster", "dim", "total", "n"])

    return run


def _assigned(centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        for batch in batches:
            vectors = _vectors(batch)
            nearest = bisectors.nearest(vectors)
            found = [batch["id"], pa.array(nearest.astype(np.int32)), pa.array(bisectors.distances(vectors, nearest))]
            yield pa.RecordBatch.from_arrays(found, ["vec_id", "cluster", "distance"])

    return run


def integer_vectors(vectors: DataFrame, dims: int, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """``id`` and ``vector``: the vectors of ``dims`` finite components, each as ``floor(scale * x)``."""
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    too_large = F.raise_error(F.concat(F.lit(f"a component beyond {LARGEST_COMPONENT} after scaling, in vector "), F.col(vec_id).cast("string")))

    def whole(v: Column) -> Column:
        scaled = F.lit(float(scale)) * v.cast("double")
        return F.when(F.abs(scaled) < LARGEST_COMPONENT, F.floor(scaled).cast("int")).otherwise(too_large.cast("int"))

    return vectors.where((F.size(x) == dims) & finite).select(F.col(vec_id).alias("id"), F.transform(x, whole).alias("vector"))


@dataclass(frozen=True)
class Clusters:
    """``assigned`` has a row per vector (``vec_id``, ``cluster``, squared ``distance``); ``centroids`` the final ones."""

    assigned: DataFrame
    centroids: list[list[int]]


def centroid_clusters(
    vectors: DataFrame,
    k: int,
    rounds: int,
    dims: int,
    scale: int,
    first: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> Clusters:
    """Vectors grouped around ``k`` centroids by squared Euclidean distance.

    Components become ``floor(scale * x)``.  The first centroids are the vectors with the smallest values of
    ``first``, an expression on the column ``id``, numbered in that order; of equal values the smaller vector
    comes first.  Each round assigns every vector, then moves each centroid that has vectors to the
    exact ``floor(sum / count)`` of their components.  ``k`` times ``dims`` numbers pass through the driver per round.

    Null vectors, those of another length and those with null or non-finite components take no part.
    Repeated rows count each.  With fewer than ``k`` vectors there are fewer centroids; an empty table
    gives an empty result.  Components beyond 2^24 after scaling stop the run with an error.
    """
    spark = vectors.sparkSession
    store = IterationStore(spark, "centroid-clusters")
    clean = store.pin(integer_vectors(vectors, dims, scale, vec_id, embedding))
    start = clean.select(first.alias("first"), "vector").orderBy(F.col("first").asc_nulls_last(), "vector").limit(k)
    centroids = [list(row.vector) for row in start.collect()]
    for _ in range(rounds if centroids else 0):
        sums = clean.select("vector").mapInArrow(_cluster_sums(centroids), "cluster long, dim long, total long, n long")
        sums = sums.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        for row in sums.where(F.col("n") > 0).collect():
            centroids[row.cluster][row.dim] = int(row.total) // row.n
    id_type = clean.schema["id"].dataType.simpleString()
    columns = f"vec_id {id_type}, cluster int, distance long"
    if centroids:
        assigned = clean.mapInArrow(_assigned(centroids), columns).checkpoint(eager=True)
    else:
        assigned = spark.createDataFrame([], columns)
    store.close()
    return Clusters(assigned, centroids)
