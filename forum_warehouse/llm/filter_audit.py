"""How filters on documents interact: what each removes in every order they may be applied.

1. One pass over the texts marks which conditions each document fails, as bits.
2. A document repeats another if a smaller id has the same text: a left-semi join on the text's
   hash, the text itself and a smaller id.  Only texts whose hash occurs under several ids are read
   for it, and the copies of a common text are spread over many tasks.
3. The ids found are united with those that fail other conditions, and documents are counted by
   the combination of conditions they fail.  All orders are worked out on these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

# Copies of one text that one task compares with the first of them.
COPIES_PER_TASK = 256


def repeated_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``id``, ``key``, ``part``, ``text``) whose text a smaller id has too, without the text.

    ``key`` is the text's hash; ``rows`` holds the same ids and keys without texts.
    """
    ids = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = ids.where(F.col("first") < F.col("last")).select("key", F.ceil(F.col("n") / COPIES_PER_TASK).alias("tasks"))
    copies = docs.join(broadcast_if_small(shared), "key")
    firsts = copies.groupBy("key", "text").agg(F.min("id").alias("first"), F.max("tasks").alias("tasks"))
    firsts = firsts.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).alias("f")
    copies = copies.withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks"))).alias("c")
    same = (F.col("c.key") == F.col("f.key")) & (F.col("c.task") == F.col("f.task")) & (F.col("c.text") == F.col("f.text"))
    return copies.join(firsts, same & (F.col("f.first") < F.col("c.id")), "left_semi").select("id", "key", "part")


def failed_combinations(
    docs: DataFrame, conditions: dict[str, Column], repeats: str, labels: DataFrame, doc_id: str, text: str, part: str
) -> tuple[DataFrame, DataFrame]:
    """Documents per part (``part``, ``total``), and those that fail conditions counted by the combination.

    The second table has ``part``, ``bits`` (a bit for each condition in the order given, the last for
    ``repeats``) and the numbers ``n``, ``good`` and ``toxic``.
    """
    store = IterationStore(docs.sparkSession, "filter-audit")
    whole = F.coalesce(F.col(text), F.lit(""))
    source = [F.col(doc_id).alias("id"), F.xxhash64(whole).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part")]
    bits = sum((F.coalesce(failed, F.lit(False)).cast("int") * (1 << i) for i, failed in enumerate(conditions.values())), F.lit(0))
    rows = store.pin(docs.select(*source, bits.alias("bits")))
    found = repeated_texts(docs.select(*source, whole.alias("text")), rows)

    last = 1 << len(conditions)
    failing = rows.where(F.col("bits") > 0).unionByName(found.withColumn("bits", F.lit(last)))
    # A repeated row stands in both halves as often as in the table.
    times = F.greatest(F.count_if(F.col("bits") < last), F.count_if(F.col("bits") == last))
    failing = failing.groupBy("id", "key", "part").agg(F.bit_or("bits").alias("bits"), times.alias("n"))
    good, toxic = F.coalesce(F.col("quality") == 1, F.lit(False)), F.coalesce(F.col("toxic") == 1, F.lit(False))
    judged = labels.select(F.col("doc_id").alias("id"), good.alias("is_good"), toxic.alias("is_toxic"))
    judged = judged.where("is_good OR is_toxic").groupBy("id").agg(F.max("is_good").alias("is_good"), F.max("is_toxic").alias("is_toxic"))
    counts = failing.join(judged, "id", "left").groupBy("part", "bits")
    counts = counts.agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("is_good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    ).checkpoint(eager=True)
    totals = rows.groupBy("part").agg(F.count(F.lit(1)).alias("total")).checkpoint(eager=True)
    store.close()
    return totals, counts


def filter_interactions(
    docs: DataFrame,
    conditions: dict[str, Column],
    repeats: str,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "lang",
) -> DataFrame:
    """What each filter removes at each step of every order, per value of ``part``.

    ``conditions`` names filters by one letter and says when a row of ``docs`` fails; the further filter
    ``repeats`` fails documents whose text a smaller id has.  ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  n filters have n! orders, so give seven at most.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter`` and the numbers of documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing this filter, removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` (removed here, by
    label), and ``shapley``, what the filter removes summed over all orders.

    A null text counts as empty, a null ``part`` as the empty string, a condition that gives null as
    not failed.  Rows without an id never repeat another and never count as the smaller id; rows repeated
    whole count each.  Labels repeated for an id count if any says so.  An empty table gives no rows.
    """
    letters = [*conditions, repeats]
    if len(set(letters)) != len(letters) or any(len(letter) != 1 for letter in letters):
        raise ValueError("filters need different names of one letter each")
    if len(letters) > 7:
        raise ValueError(f"{len(letters)} filters have too many orders; give seven at most")
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [
        ("".join(order), i + 1, letter, bit[letter], sum(bit[earlier] for earlier in order[:i]))
        for order in permutations(sorted(letters))
        for i, letter in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, bit int, before int")
    totals, counts = failed_combinations(docs, conditions, repeats, labels, doc_id, text, part)

    each = F.explode(F.array(*[F.struct(F.lit(x).alias("filter"), F.lit(b).alias("own")) for x, b in bit.items()])).alias("each")
    failed = counts.withColumn("total", F.lit(0).cast("long")).select("*", each).where(F.col("bits").bitwiseAND(F.col("each.own")) > 0)
    none = F.lit(0).cast("long")
    every = totals.select("part", F.lit(0).alias("bits"), none.alias("n"), none.alias("good"), none.alias("toxic"), "total", each)
    met = failed.unionByName(every).select("*", "each.filter").join(F.broadcast(orders), "filter")

    here = F.col("bits").bitwiseAND(F.col("before")) == 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    rows = met.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", here).alias("removed"),
        total("n", ~here).alias("redundant"),
        total("n", F.col("bits") == F.col("bit")).alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
        F.sum("total").alias("total"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
