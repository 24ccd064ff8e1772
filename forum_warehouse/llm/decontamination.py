"""Test items found inside training documents by containment MinHash, in SQL functions alone.

What counts is the share of an item's word shingles that a document holds, however long the
document is.  A MinHash sketch estimates just that: each of the item's smallest hashes lies in
the document with a probability equal to the containment.  So the sketch is made of the item
alone, and documents need no sketch: their shingles are looked up in the sketches.

Items are partitioned by size, and each size has its own sketch length.  An item of ``n``
shingles may lack at most ``n - ceil(0.8 n)`` of them, so one more than that, up to
``SKETCH``, always or nearly always include one that the document holds: none is missed among
short items, and at most 1 in 200 million among long ones.  Documents too small for an item
of some size are no candidates for it.  Full shingle sets then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

WIDTH = 5
# Longest sketch of an item: 0.2 ** 12 is the chance to miss a document at the threshold.
SKETCH = 12


def with_shingles(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the distinct hashes of ``text``'s word shingles; ``text`` itself is dropped.

    Words are lower-cased and end at ASCII white space.  Fewer than ``WIDTH`` words give one
    shingle of them all, a null or empty text none.
    """
    blank = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\t\n\x0b\f\r", "     ")
    words = df.withColumn("_words", F.split(blank, " ")).drop(text)
    words = words.withColumn("_words", F.transform(F.array_remove("_words", ""), lambda w: F.xxhash64(w)))
    # Hashes of 2, 4 and then 5 consecutive words.  No step looks other words up by place, so
    # the cost stays linear even where the optimizer repeats an expression in a pushed filter.
    count = F.greatest(F.size("_words") - F.lit(WIDTH - 1), F.least(F.size("_words"), F.lit(1)))
    two = words.withColumn("_two", F.zip_with("_words", _from("_words", 1), _pair_hash))
    four = two.withColumn("_four", F.zip_with("_two", _from("_two", 2), _pair_hash))
    five = F.zip_with("_four", _from("_words", 4), _pair_hash)
    return four.withColumn(out, F.slice(five, F.lit(1), count)).drop("_words", "_two", "_four")


def _pair_hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _from(array: str, skipped: int) -> Column:
    """The array without its first elements."""
    return F.slice(array, F.lit(skipped + 1), F.greatest(F.size(array) - F.lit(skipped), F.lit(0)))


def _sketched(items: DataFrame, percent: int) -> DataFrame:
    """(probe, item, least) rows: an item's sketch hashes and the fewest shingles a document needs."""
    n = F.size("shingles")
    least = F.ceil(n * F.lit(percent) / F.lit(100)).cast("int")
    smallest = F.transform(
        F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(7)).alias("h"), s.alias("s")))),
        lambda x: x["s"],
    )
    length = F.least(n - least + F.lit(1), F.lit(SKETCH))
    return items.where(n > 0).select(F.explode(F.slice(smallest, F.lit(1), length)).alias("probe"), "item", least.alias("least"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    percent: int = 80,
) -> DataFrame:
    """Documents that hold at least ``percent`` of an item's five-word shingles.

    Returns one row per document and item found: ``doc_id``, ``text_key`` (hash of the text),
    ``item_id``, ``shared`` and ``item_shingles`` (counts) and ``containment``.  Clean documents
    have no row.  Null and empty texts on either side hold nothing and are held by nothing; a text
    of under five words is one shingle and matches only the same words as a whole.  Items with equal
    ids and different texts are searched each on its own.  Repeated rows give one row; a document
    without an id keeps its null.
    """
    store = IterationStore(docs.sparkSession, "contained-items")
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("_text")).distinct()
    items = with_shingles(items.withColumn("item", F.xxhash64("_text")), "_text", "shingles")
    items = store.pin(items.withColumn("shingles", F.array_distinct("shingles")))
    sketches = broadcast_if_small(store.pin(_sketched(items.dropDuplicates(["item"]), percent)))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("_text"))
    probes = with_shingles(source, "_text", "_shingles")
    probes = probes.select("doc_id", "text_key", F.size("_shingles").alias("_n"), F.explode_outer("_shingles").alias("probe"))
    candidates = probes.join(sketches, "probe").where(F.col("_n") >= F.col("least")).select("doc_id", "text_key", "item")
    candidates = candidates.groupBy("doc_id", "text_key").agg(F.collect_set("item").alias("found"))
    candidates = broadcast_if_small(store.pin(candidates).toDF("_id", "_key", "found"))

    # Only candidates are split into words again.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    held = with_shingles(source.join(candidates, same).select("doc_id", "text_key", "_text", "found"), "_text", "_held")
    held = held.withColumn("_held", F.array_distinct("_held")).withColumn("item", F.explode("found"))
    shared = F.size(F.array_intersect("_held", "shingles"))
    result = (
        held.join(broadcast_if_small(items), "item")
        .select("doc_id", "text_key", "item_id", shared.alias("shared"), F.size("shingles").alias("item_shingles"))
        .where(100 * F.col("shared") >= percent * F.col("item_shingles"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .distinct()
        .checkpoint(eager=True)
    )
    store.close()
    return result


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no test item, rows and columns unchanged."""
    found = contained_items(docs, items, doc_id, text).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    found = broadcast_if_small(found.distinct())
    same = docs[doc_id].eqNullSafe(found["__id"]) & (F.xxhash64(docs[text]) == found["__key"])
    return docs.join(found, same, "left_anti")
