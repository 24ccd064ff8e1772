"""Days whose daily run missed capture files that landed later, and their rebuild.

The daily run of a day starts at 15:00 UTC on the next day and never looks back.  A rebuild finds
the days with rows that arrived after their run and replaces exactly those, so its cost follows what
is late, not the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import hour_start_epoch
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.plans.ingest import flatten_fields
from forum_warehouse.plans.loads import load_days, process_and_store
from forum_warehouse.plans.model import latest_day
from forum_warehouse.plans.warehouse import Warehouse, build_dimensions, build_history
from forum_warehouse.schemas import struct_of
from forum_warehouse.session import shared_dir

# Hours from the start of a capture day to its daily run.
RUN_AFTER_HOURS = 24 + 15

LATE_REPORT = struct_of("capture_date STRING, late_files BIGINT, rows_at_run BIGINT, rows_now BIGINT")


def seen_by_run() -> Column:
    """Whether a capture row had arrived when the daily run of its day started."""
    run = hour_start_epoch("capture_date", F.lit(0)) + RUN_AFTER_HOURS * 3600
    return F.unix_micros("arrived_at") <= run * 1_000_000


def late_days(captures: DataFrame) -> DataFrame:
    """Each day with rows that its run missed, and the number of ``late_files`` they came in."""
    late = captures.where(~seen_by_run())
    return late.groupBy("capture_date").agg(F.countDistinct("source_file").alias("late_files"))


def rows_added_late(captures: DataFrame) -> DataFrame:
    """Per day, the distinct rows that came after its run and equal none that was there: ``added``.

    Only rows that share their hash with a late one are compared in full, so the work follows what is late.
    """
    flat = captures.select("capture_date", *flatten_fields(captures), seen_by_run().alias("_seen"))
    columns = [c for c in flat.columns if c != "_seen"]
    hashed = flat.withColumn("_hash", F.xxhash64(*columns))
    late = hashed.where(~F.col("_seen")).select("_hash").distinct().checkpoint()
    alike = hashed.join(broadcast_if_small(late, max_rows=4_000_000), "_hash", "left_semi")
    distinct = alike.groupBy(*columns).agg(F.max("_seen").alias("_seen"))
    return distinct.where(~F.col("_seen")).groupBy("capture_date").agg(F.count(F.lit(1)).alias("added"))


def rebuild_late_days(wh: Warehouse, captures: DataFrame) -> DataFrame:
    """Bring the warehouse up to date with files that came after their day's run; the report of those days.

    Only the days of :func:`late_days` are rewritten in the day-partitioned tables; the dimensions are
    rebuilt once.  The tables then equal a backfill from all captures, and a rerun writes the same again.
    The report has ``late_files`` and the day's post log rows: ``rows_at_run``, made from what its run saw, and ``rows_now``.
    """
    shared_dir(wh.spark)
    files = late_days(captures).checkpoint()
    days = [r.capture_date for r in files.select("capture_date").collect()]
    if not days:
        return wh.spark.createDataFrame([], LATE_REPORT)
    rows = captures.where(F.col("capture_date").isin(days))
    process_and_store(rows, wh.path("processed"))
    load_days(wh.spark, wh.path("processed"), wh.path("post_logs"), days)
    logs = wh.read("post_logs").where(F.col("snapshot_date").isin(days))
    build_history(wh, logs)
    build_dimensions(wh, latest_day(wh.read("post_logs"), "snapshot_date"))
    now = logs.groupBy(F.col("snapshot_date").alias("capture_date")).agg(F.count(F.lit(1)).alias("rows_now"))
    report = files.join(now, "capture_date").join(rows_added_late(rows), "capture_date", "left")
    at_run = F.col("rows_now") - F.coalesce("added", F.lit(0))
    return report.select("capture_date", "late_files", at_run.alias("rows_at_run"), "rows_now").checkpoint()
