"""From raw captures to the processed day table and the post log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import fill_unknown_creator
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.schemas import LEAF_PATHS, LEAVES, POST_LOGS, conform
from forum_warehouse.session import shared_dir


def flatten_fields(raw: DataFrame, data_col: str = "data") -> list[Column]:
    """The 35 observation leaves, each named by its leaf; a NULL observation or
    ``media`` gives NULL leaves."""
    return [F.col(f"{data_col}.{path}").alias(name) for path, name in LEAF_PATHS]


# Rows of one day, community and post lie together in the processed table.
DAY_ORDER = ["date", "subreddit_id", "name"]
# A day of a stored history is split into partitions of about this many captures.
CAPTURES_AT_ONCE = 250_000


def flat_posts(raw: DataFrame, ds: str | None = None, day_col: str = "capture_date") -> DataFrame:
    """Flatten raw captures and stamp the capture day as ``date``; duplicates stay.

    With ``ds`` only that day is read (a pushed-down filter, or a constant
    stamp when the input is one day's files without a day column); without it
    every day present is processed, each as its own day.
    """
    if day_col in raw.columns:
        rows = raw if ds is None else raw.where(F.col(day_col) == F.lit(ds))
        day = F.col(day_col) if ds is None else F.lit(ds)
    elif ds is not None:
        rows, day = raw, F.lit(ds)
    else:
        raise ValueError(f"input has no {day_col!r} column; pass the run day as ds")
    return rows.select(*flatten_fields(rows), day.cast("string").alias("date"))


def processed_posts(raw: DataFrame, ds: str | None = None, day_col: str = "capture_date", in_day_order: bool = False) -> DataFrame:
    """The rows of :func:`flat_posts` without exact duplicates.

    Duplicates are rows equal on all 36 columns with NULLs equal, removed by a hash aggregate that
    combines map-side first.  With ``in_day_order`` rows are instead dealt to ranges of day,
    community and post and deduplicated there, so that storing them by day needs no second shuffle.
    Readings of one post are sorted side by side first: they share their texts, so the shuffle compresses well.
    """
    flat = flat_posts(raw, ds, day_col)
    if not in_day_order:
        return flat.dropDuplicates()
    # Spark drops a sort that a shuffle follows, unless a condition on the partition lies between them.
    alike = flat.sortWithinPartitions("subreddit_id", "name", "date").where(F.spark_partition_id() >= 0)
    return alike.repartitionByRange(*DAY_ORDER).dropDuplicates()


def processed_history(raw: DataFrame, day_col: str = "capture_date") -> DataFrame:
    """The rows of :func:`processed_posts` for every day of stored captures, each partition holding one day's.

    Days get partitions by their number of captures, which reads one column.  Ranges are found by sampling instead, and
    that computes and sorts every row once more.  Readings of one post are put side by side before the shuffle here too,
    by a single number, which Spark sorts faster than texts.
    """
    shared_dir(raw.sparkSession)
    counts = raw.groupBy(F.col(day_col).cast("string").alias("_day")).agg(F.ceil(F.count(F.lit(1)) / CAPTURES_AT_ONCE).alias("_parts"))
    # One row per day.
    days = counts.withColumn("_end", F.sum("_parts").over(Window.orderBy("_day"))).checkpoint()
    partitions = days.agg(F.max("_end")).first()[0] or 1
    flat = flat_posts(raw, day_col=day_col)
    part = F.col("_end") - 1 - F.pmod(F.xxhash64("subreddit_id", "name"), F.col("_parts"))
    placed = flat.join(broadcast_if_small(days), F.col("date").eqNullSafe(F.col("_day"))).select(*flat.columns, part.cast("int").alias("_part"))
    post = F.shiftleft(F.hash("subreddit_id").cast("long"), 31) + F.hash("name")
    # As in processed_posts, the condition keeps Spark from dropping the sort.
    alike = placed.sortWithinPartitions(post).where(F.spark_partition_id() >= 0)
    return alike.repartitionById(partitions, "_part").dropDuplicates().drop("_part")


def post_logs(processed: DataFrame) -> DataFrame:
    """The post log: processed rows with NULL creator ids filled with the sentinel and
    ``date`` renamed ``snapshot_date``.

    The fill runs after deduplication, so rows that become equal through it are kept.
    """
    out = processed.select(
        *[fill_unknown_creator(c).alias(c) if c == "author_fullname" else F.col(c) for c in LEAVES],
        F.col("date").alias("snapshot_date"),
    )
    return conform(out, POST_LOGS)


def captures_to_post_logs(captures: DataFrame, ds: str | None = None) -> DataFrame:
    """Processed rows of ``ds`` (or every day) straight into post log rows."""
    return post_logs(processed_posts(captures, ds))
