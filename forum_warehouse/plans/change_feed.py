"""A daily feed of changes to the dimensions, so that copies elsewhere stay current without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.operators.relational import broadcast_if_small, latest_per_key
from forum_warehouse.plans import model
from forum_warehouse.schemas import CREATORS_DIM, POSTS_DIM, SUBREDDITS_DIM
from forum_warehouse.sources.parquet import read_table, replace_partition, write_day_partitions

# Each dimension's snapshot, its columns, and whether it holds only what was seen on its run day.
DIMENSIONS = {
    "creators_d": (model.creators_snapshot, CREATORS_DIM, False),
    "subreddits_d": (model.subreddits_snapshot, SUBREDDITS_DIM, False),
    "posts_d": (model.posts_snapshot, POSTS_DIM, True),
}
_CHANGE = [T.StructField("day", T.StringType()), T.StructField("change", T.StringType()), T.StructField("changed_columns", T.ArrayType(T.StringType()))]


def dimension_changes(snapshot: DataFrame, schema: T.StructType, run_days: DataFrame, day_only: bool = False) -> DataFrame:
    """Rows of a dimension that each run day inserts, updates or deletes, with the day's full new row.

    ``run_days`` has one ``snapshot_date`` per run.  With ``day_only`` the dimension holds only entities seen on the
    run day, so others are deleted; their rows carry the key alone.  A NULL key is one entity.  States are first
    reduced to one per entity and day, which bounds the window over an entity by its days.
    """
    key, *rest = schema.fieldNames()
    in_order = Window.orderBy("snapshot_date")
    days = run_days.select("snapshot_date", F.lag("snapshot_date").over(in_order).alias("run_before"), F.lead("snapshot_date").over(in_order).alias("run_after"))
    of_entity = Window.partitionBy(key).orderBy("snapshot_date")
    states = latest_per_key(snapshot, [key, "snapshot_date"], []).select(
        "*", F.lag(F.struct("snapshot_date", *rest)).over(of_entity).alias("old"), F.lead("snapshot_date").over(of_entity).alias("seen_next")
    )
    states = states.join(broadcast_if_small(days), "snapshot_date")
    is_new = F.col("old").isNull()
    if day_only:
        is_new = is_new | ~F.col("old.snapshot_date").eqNullSafe(F.col("run_before"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in rest]))
    differing = F.when(is_new, F.array().cast("array<string>")).otherwise(differing)
    change = F.when(is_new, "insert").otherwise("update")
    changes = states.select(F.col("snapshot_date").alias("day"), change.alias("change"), differing.alias("changed_columns"), key, *rest)
    changes = changes.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
    if day_only:
        gone = states.where(F.col("run_after").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("run_after")))
        nothing = [F.lit(None).cast(schema[c].dataType).alias(c) for c in rest]
        deleted = F.lit("delete").alias("change"), F.array().cast("array<string>").alias("changed_columns")
        changes = changes.unionByName(gone.select(F.col("run_after").alias("day"), *deleted, key, *nothing))
    return changes


def store_change_feeds(logs: DataFrame, root: str, ds: str | None = None) -> None:
    """Write one feed table per dimension under ``root``, by day; with ``ds``, replace only that day's feeds."""
    run_days = logs.select("snapshot_date").distinct()
    for table, (snapshot, schema, day_only) in DIMENSIONS.items():
        feed = dimension_changes(snapshot(logs), schema, run_days, day_only)
        if ds is None:
            write_day_partitions(feed, f"{root}/{table}", by="day")
        else:
            replace_partition(feed, f"{root}/{table}", "day", ds)


def read_change_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One dimension's stored feed: ``day``, ``change``, ``changed_columns`` and the dimension's columns."""
    return read_table(spark, f"{root}/{table}", T.StructType([*_CHANGE, *DIMENSIONS[table][1].fields]))


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """All stored feeds as one list of changed entities, without their rows."""
    out = None
    for table, (_, schema, _) in DIMENSIONS.items():
        feed = read_change_feed(spark, root, table)
        feed = feed.select("day", F.lit(table).alias("table_name"), F.col(schema.fieldNames()[0]).alias("entity_id"), "change", "changed_columns")
        out = feed if out is None else out.unionByName(feed)
    return out
