"""Documents dealt out to shards so that each shard has the mixture of the whole corpus.

Within every source the documents are put in a seeded random order and ranked.  Rank divided by the
source's size is a place between 0 and 1; in order of these places all sources advance evenly, so
any stretch of the order holds each in proportion.  The order is cut into equal stretches.  Ranks start
at a fraction of one drawn for the source, or sources of equal size would all advance at once and those
of one document all meet in the middle.

Ranks come from rows without texts, sorted in ranges, so neither a large source nor a shard is
gathered in one task.  The texts move once, to meet their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.operators.relational import broadcast_if_small, row_positions


def shard_places(docs: DataFrame, shards: int, doc_id: str, source: str, seed: int) -> DataFrame:
    """``_id``, ``_key``, ``shard`` and ``slot`` for each row of ``docs``."""
    shuffled = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = docs.select(F.col(source).alias("_source"), shuffled.alias("_random"), *_row_key(docs, doc_id))
    ranked = row_positions(rows, [F.col("_random"), F.col("_id"), F.col("_key")], group="_source", out="_rank")
    sizes = broadcast_if_small(rows.groupBy(F.col("_source").alias("_of")).agg(F.count(F.lit(1)).alias("_size")))
    start = (F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << 20)) + 0.5) / (1 << 20)
    place = (F.col("_rank") + start) / F.col("_size")
    placed = ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of"))).select("_id", "_key", "_source", place.alias("_place"))
    ordered = row_positions(placed, [F.col("_place"), F.col("_source")], out="_position")
    total = F.lit(docs.count()).cast("long")
    shard = F.floor(F.col("_position") * shards / total)
    first = F.ceil(shard * total / shards)
    return ordered.select("_id", "_key", shard.cast("int").alias("shard"), (F.col("_position") - first).cast("long").alias("slot"))


def _row_key(docs: DataFrame, doc_id: str) -> list[Column]:
    """What tells a row from all others: its id as text, never null so that it can be joined on, and its hash."""
    return [
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_id"),
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("_key"),
    ]


def interleaved_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """The documents with ``shard`` (from 0) and ``slot``, their place in it (from 0, without gaps).

    Shards differ by one document at most, and every source is spread over them in proportion.  The
    same rows, seed and number of shards give the same result, however the rows are stored.

    A null source is a source of its own; null ids and texts are dealt out like others.  Repeated rows get
    a place each.  Columns already called ``shard`` or ``slot`` are replaced, other columns stay; maps, which
    have no hash, are not supported.  With fewer documents than shards some shards are empty.  An
    empty table gives an empty one.
    """
    if shards < 1:
        raise ValueError("the number of shards must be positive")
    places = shard_places(docs, shards, doc_id, source, seed)
    # A repeated row is shipped once and meets all its places.
    rows = docs.select(*_row_key(docs, doc_id), F.struct("*").alias("_row")).dropDuplicates(["_id", "_key"])
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.join(places, ["_id", "_key"]).select(*[F.col("_row")[c].alias(c) for c in kept], "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store the result of :func:`interleaved_shards` as Parquet, a folder per shard, rows in order of their slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.mode("overwrite").partitionBy("shard").parquet(path)
