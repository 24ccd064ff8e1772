"""Exact top-k inner-product search by Fagin's threshold algorithm.

Vectors are packed into blocks of bounded size.  A block keeps, for every dimension, its
vectors in order of that component.  A query walks all these lists from its better end at
once, scores each vector it meets in full, and stops in a block as soon as the bound on
everything not yet met, the sum of the current list entries weighted by the query, is below
its k-th best score.  Blocks of queries meet blocks of vectors, and each query's best of all
blocks are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.session import IterationStore

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
FIRST_DEPTH = 8


class SortedLists:
    """A block of vectors with its per-dimension lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors with another id, ties to the smaller id."""
        count, dims = len(self.ids), np.flatnonzero(query)
        weights = query[dims]
        seen = self.ids == query_id
        places = np.zeros(0, dtype=np.int64)
        scores = np.zeros(0, dtype=self.vectors.dtype)
        begin, end = 0, FIRST_DEPTH
        while True:
            end = min(end, count)
            rows = np.arange(begin, end)[:, None]
            rows = np.where(weights > 0, count - 1 - rows, rows)
            met = np.zeros(count, dtype=bool)
            met[self.lists[rows, dims]] = True
            if end == count or 3 * np.count_nonzero(seen | met) >= count:
                # Most are met: scoring the others costs less than walking on.
                met[:], end = True, count
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            places = np.concatenate([places, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            if end == count:
                break
            last = self.lists[rows[-1], dims]
            if len(scores) == k and scores[-1] > self.vectors[last, dims] @ weights:
                break
            begin, end = end, end * 2
        return self.ids[places], scores


def _matrix(values: pa.Array, count: int) -> np.ndarray:
    """Integer vectors as doubles where every inner product of theirs is exact, else as integers."""
    found = values.to_numpy(zero_copy_only=False).reshape(count, -1)
    bound = float(np.abs(found.astype(np.float64)).max(initial=0)) ** 2 * max(1, found.shape[1])
    return found.astype(np.float64) if bound < 2**52 else found


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch["ids"][i].values.to_numpy(zero_copy_only=False)
                query_ids = batch["query_ids"][i].values.to_numpy(zero_copy_only=False)
                vectors = _matrix(batch["vectors"][i].values, len(ids))
                queries = _matrix(batch["queries"][i].values, len(query_ids))
                if vectors.dtype != queries.dtype:
                    vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
                block = SortedLists(ids, vectors)
                found = [block.top(q, v, k) for q, v in zip(query_ids, queries)]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, counts)),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return run


def _blocks(vectors: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
    """Packed blocks of about ``size`` vectors of equal length, and how many blocks there are."""
    count = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("id", "vector"), F.lit(count))
    packed = vectors.groupBy(F.size("vector").alias("dims"), block.alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("rows")
    )
    rows = packed.select("dims", "block", F.col("rows.id").alias(f"{prefix}_ids"), F.col("rows.vector").alias(f"{prefix}_vectors"))
    return rows, count


def top_inner_products(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256, k: int = 5
) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``k`` others with the highest inner product.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    the integer ``score``; ties go to the smaller id, and a query with fewer others gets them all.
    Vectors without an id, null vectors and those with a null or non-finite component take no
    part; vectors are compared with those of their own length.  A repeated row counts once, an id
    with several vectors is one query with the results of all of them, and no
    row with the query's id is among its results.  An empty table gives no rows.
    """
    store = IterationStore(vectors.sparkSession, "top-inner-products")
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    clean = vectors.where(F.col(vec_id).isNotNull() & x.isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double"))).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    clean = store.pin(clean.dropDuplicates(["id", "vector"]))
    blocks, count = _blocks(clean, BLOCK_VECTORS, "all")
    queries, _ = _blocks(clean.where("query"), BLOCK_QUERIES, "query")
    # Every block of queries goes to every block of vectors.
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    # Their copies grow with the square of the table, so they are shuffled, never broadcast.
    pairs = blocks.join(queries.hint("merge"), ["dims", "block"]).select(
        F.col("all_ids").alias("ids"), F.flatten("all_vectors").alias("vectors"), F.col("query_ids"), F.flatten("query_vectors").alias("queries")
    )
    found = pairs.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    result = ranked.select("query_id", "rank", "vec_id", "score").checkpoint(eager=True)
    store.close()
    return result
