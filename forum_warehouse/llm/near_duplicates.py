"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts gives each document the hash of its shingle set, the
   MinHash bands, and a packed signature of the lowest ``2`` bits of ``MINIMA`` minima.
2. Documents with equal shingle sets form one class; only classes go on.
3. Classes that share a band are candidates.  Each is compared with the smallest
   and the largest class of the band, never with all, and the links found give
   components.  Where a band still holds several, those outside its largest component meet a few
   random members of it, so a large group of near copies grows together from a few pairs per
   member.  What is still apart then is compared in full, inside the join condition, so only
   promising pairs become rows, each in the first band it shares.
4. Candidates pass if their sizes and parity sketches leave room for a link and, for
   large sets, the similarity estimated from the packed signatures, corrected for low
   bits that agree by chance, comes near the threshold; a link counts only if the full
   shingle sets confirm it.

A pair at the threshold of 0.8 shares no band with a chance of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.llm.shingles import shingle_sets
from forum_warehouse.operators.graph import linked_components
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

MINIMA, BANDS, BAND_ROWS = 128, 24, 4
# Planes of low bits: minima x 2 bits, in longs.
_PLANES = [f"p{i}" for i in range(MINIMA * 2 // 64)]
# Parity sketch of a shingle set, in longs.
_PARITY = [f"q{i}" for i in range(16)]
# Two sets with fewer shingles in all are not estimated: their low bits may never agree by chance,
# and the parity sketches, not yet full, tell them apart as well.
ESTIMATED_SHINGLES = 2000
# Members of its band's largest component that a class outside it meets before the full comparison.
FRESH_MEMBERS = 8
# How far the estimate may fall below the threshold, in standard deviations.
ESTIMATE_DEVIATIONS = 6

_RANDOM = np.random.default_rng(20)
_XOR = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_ODD = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of ``MINIMA`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(found, ((values[i : i + 1024, None] ^ _XOR) * _ODD).min(axis=0), out=found)
    return found


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(np.uint8), axis=-1).view(np.int64)


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    rows = signatures[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        mixed = (mixed ^ rows[:, :, i]) * np.uint64(0xD6E8FEB86659FD93)
        mixed = mixed ^ (mixed >> np.uint64(32))
    return mixed.view(np.int64)


def _sketches(width: int):
    from hashlib import blake2b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch["_text"], width):
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(minima(shingles))
            found = np.array(signatures, dtype=np.uint32).reshape(len(sizes), MINIMA)
            low = np.concatenate([_packed(found & 1), _packed(found >> 1 & 1)], axis=1)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_id"],
                    batch["_key"],
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(ends, pa.array(_band_hashes(found).ravel())),
                    *[pa.array(np.ascontiguousarray(low[:, i])) for i in range(len(_PLANES))],
                ],
                ["_id", "_key", "n", "node", "bands", *_PLANES],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = 64 * len(_PARITY)
        for batch in batches:
            sets = list(shingle_sets(batch["_text"], width))
            odd = np.zeros((len(sets), bins), dtype=np.uint8)
            for i, shingles in enumerate(sets):
                odd[i] = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
            parity = _packed(odd).reshape(len(sets), len(_PARITY))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["node"],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    *[pa.array(np.ascontiguousarray(parity[:, i])) for i in range(len(_PARITY))],
                ],
                ["node", "shingles", *_PARITY],
            )

    return run


def _longs(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two classes from their packed low bits.

    Two low bits agree by chance in a quarter of the cases, so a share ``e`` of equal
    places stands for a similarity of ``(e - 1/4) / (1 - 1/4)``.
    """
    half = len(_PLANES) // 2
    differ = sum(
        F.bit_count(
            F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}")).bitwiseOR(
                F.col(f"{a}.p{i + half}").bitwiseXOR(F.col(f"{b}.p{i + half}"))
            )
        )
        for i in range(half)
    )
    return F.lit(1.0) - differ / F.lit(0.75 * MINIMA)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Sizes, estimate and parity sketches leave room for the similarity asked for.

    Each shingle held by only one side flips one parity bit, so the differing bits never
    exceed the symmetric difference: this part of the test rules out no true link.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = 0.75 * (1 - percent / 100)
    margin = ESTIMATE_DEVIATIONS * (apart * (1 - apart) / MINIMA) ** 0.5 / 0.75
    differ = sum(F.bit_count(F.col(f"{a}.{q}").bitwiseXOR(F.col(f"{b}.{q}"))) for q in _PARITY)
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & ((n + m < ESTIMATED_SHINGLES) | (estimated_similarity(a, b) >= percent / 100 - margin))
        & ((100 + percent) * differ <= (100 - percent) * (n + m))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= percent * (F.col("na") + F.col("nb") - shared)).select("a", "b")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's near-duplicate component.

    Two texts are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``width``-word shingles (see :mod:`.shingles`).  Returns one row per input row:
    ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``component_id`` (the
    smallest id reachable through links, itself included) and ``kept``, true for the
    document that stands for its component: the one with that id, and of equal ids
    the one with the smallest ``text_key``.

    Null and empty texts have no shingles; each is a component of its own and kept.
    Rows with a null id take part like others but never name a component that holds an
    id; a component without any has a null ``component_id``.  Repeated rows stay repeated
    and share one decision.  An empty table gives an empty result.
    """
    store = IterationStore(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_key"), F.col(text).alias("_text"))
    id_type = source.schema["_id"].dataType.simpleString()
    sketches = store.pin(
        source.mapInArrow(
            _sketches(width), f"_id {id_type}, _key long, n long, node binary, bands array<long>, {_longs(_PLANES)}"
        )
    )
    who = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_key").alias("key"))
    classes = store.pin(
        sketches.where(F.col("n") > 0)
        .groupBy("node")
        .agg(F.min(who).alias("who"), *[F.first(c).alias(c) for c in ("n", "bands", *_PLANES)])
    )
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    members = store.pin(bands.join(shared.where(F.col("first") != F.col("last")), "band"))

    chosen = members.select("node").distinct().join(classes.select("node", "who"), "node")
    chosen = broadcast_if_small(store.pin(chosen.select("node", "who.id", "who.key")))
    sets = source.join(chosen, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("key")))
    sets = sets.select("node", "_text").mapInArrow(
        _full_sets(width), f"node binary, shingles array<long>, {_longs(_PARITY)}"
    )
    # A repeated row gives its set again; any of the equal copies will do.
    sets = sets.groupBy("node").agg(*[F.first(c).alias(c) for c in ("shingles", *_PARITY)])
    sets = store.pin(sets.join(classes.select("node", "n", *_PLANES), "node"))
    marks = sets.drop("shingles")

    ends = members.select(F.col("node").alias("a"), F.explode(F.array("first", "last")).alias("b"))
    ends = ends.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = (
        ends.join(marks.alias("x"), F.col("a") == F.col("x.node"))
        .join(marks.alias("y"), (F.col("b") == F.col("y.node")) & _may_link("x", "y", percent))
        .select("a", "b")
    )
    links = store.pin(_confirmed(pairs, sets, percent))
    found = linked_components(links)

    fresh = store.pin(_confirmed(_with_fresh_members(_bands_apart(members, found), marks, percent), sets, percent))
    if fresh.take(1):
        links = store.pin(links.union(fresh))
        found = linked_components(links)
    placed = store.pin(_bands_apart(members, found))
    more = store.pin(_confirmed(_across_components(placed, marks.join(classes.select("node", "bands"), "node"), percent), sets, percent))
    if more.take(1):
        found = linked_components(links.union(more))

    groups = classes.join(found, "node", "left").select("node", "who", F.coalesce("component", "node").alias("component"))
    best = groups.groupBy("component").agg(F.min("who").alias("best"))
    decided = store.pin(groups.join(best, "component").select("node", "best"))
    own = F.when(F.col("n") == 0, who).otherwise(F.col("best"))
    result = (
        sketches.select("_id", "_key", "n", "node")
        .join(decided, "node", "left")
        .select(
            F.col("_id").alias("doc_id"),
            F.col("_key").alias("text_key"),
            F.col("n").alias("n_shingles"),
            own["id"].alias("component_id"),
            (own == who).alias("kept"),
        )
        .checkpoint(eager=True)
    )
    store.close()
    return result


def _bands_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members (``band``, ``node``, ``component``, ``main``) of bands that hold several components; ``main`` is the largest."""
    placed = members.select("band", "node").join(found, "node", "left")
    placed = placed.select("band", "node", F.coalesce("component", "node").alias("component"))
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    main = counts.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
    return placed.join(main.where(F.col("components") > 1).select("band", "main"), "band")


def _with_fresh_members(placed: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b): each class outside its band's largest component with ``FRESH_MEMBERS`` random ones inside.

    They are the first ones in as many random orders of all classes, so a class meets nearly the same few in all its bands.
    """
    is_main = F.col("component") == F.col("main")
    orders = [F.when(is_main, F.xxhash64("node", F.lit(i))) for i in range(FRESH_MEMBERS)]
    chosen = placed.groupBy("band").agg(F.array(*[F.min_by("node", order) for order in orders]).alias("inside"))
    pairs = placed.where(~is_main).join(chosen, "band").select("node", F.explode("inside").alias("other"))
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    return (
        pairs.join(marks.alias("x"), F.col("a") == F.col("x.node"))
        .join(marks.alias("y"), (F.col("b") == F.col("y.node")) & _may_link("x", "y", percent))
        .select("a", "b")
    )


def _across_components(placed: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) that share a band but no component yet.

    The members of each band outside its largest component meet all members of the band
    in one join that tests the pair before it becomes a row.
    """
    placed = placed.join(marks, "node")
    outside = placed.where(F.col("component") != F.col("main")).alias("x")
    first_shared = F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0))
    return (
        outside.join(
            placed.alias("y"),
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.component") != F.col("y.component"))
            & _may_link("x", "y", percent)
            & (first_shared == F.col("x.band")),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate component left, columns unchanged.

    Of rows that repeat the same id and text one stays.
    """
    kept = near_duplicates(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    # The whole row is one value, so its columns cannot meet the keys.
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.struct("*").alias("row")).dropDuplicates(["id", "key"])
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["key"] == kept["key"])
    return rows.join(kept, same, "left_semi").select("row.*")
