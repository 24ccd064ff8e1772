"""Streaming views of the capture stream.

Aggregations keyed by community or capture hour run as streaming queries with state.  Results
that need a post's or a day's whole history keep it as Parquet instead: each micro-batch adds
its rows and recomputes only what it touched, so no row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forum_warehouse.functions.columns import hour_start_epoch
from forum_warehouse.plans import engagement
from forum_warehouse.plans.ingest import flat_posts
from forum_warehouse.schemas import PROCESSED, struct_of
from forum_warehouse.sources.parquet import path_exists
from forum_warehouse.streaming.sinks import batch_log_writer

# Files arrive up to 72 hours after their capture period ends, and a whole-day file's
# period is 24 hours long, so state is kept 98 hours past the capture hour.
LATENESS = "98 hours"


def _hour_event_time(df: DataFrame) -> DataFrame:
    """Add the capture hour's start as an event-time column (``event_time``) and in epoch seconds (``t``)."""
    t = hour_start_epoch("capture_date", "capture_hour")
    return df.withColumn("t", t).withColumn("event_time", F.timestamp_seconds("t"))


def hourly_activity(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Observations and distinct posts per community and capture hour.

    The post set of one community-hour is bounded by the listings captured in
    that hour, so keeping it in state is bounded too.
    """
    rows = _hour_event_time(
        stream.where(F.col("data").isNotNull() & F.col("data.subreddit_id").isNotNull()).select(
            F.col("data.subreddit_id").alias("subreddit_id"), F.col("data.name").alias("name"), "capture_date", "capture_hour"
        )
    )
    return (
        rows.withWatermark("event_time", lateness)
        .groupBy("subreddit_id", "event_time")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.size(F.collect_set("name")).cast("long").alias("posts"),
            F.max("t").alias("t"),
        )
        .select(
            "subreddit_id",
            F.timestamp_add("SECOND", F.col("t"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("window_start"),
            "observations",
            "posts",
        )
    )


def latest_subscribers(stream: DataFrame) -> DataFrame:
    """Per community, the subscriber count of its latest capture hour (largest count on ties).

    One state row per community; an older hour arriving late never wins.
    """
    rows = stream.where(
        F.col("data.subreddit_id").isNotNull() & F.col("data.subreddit_subscribers").isNotNull()
    ).select(
        F.col("data.subreddit_id").alias("subreddit_id"),
        F.struct(
            hour_start_epoch("capture_date", "capture_hour").alias("t"),
            F.col("data.subreddit_subscribers").alias("subscribers"),
        ).alias("reading"),
    )
    latest = rows.groupBy("subreddit_id").agg(F.max("reading").alias("r"))
    return latest.select(
        "subreddit_id",
        F.col("r.subscribers").alias("subscribers"),
        F.timestamp_add("SECOND", F.col("r.t"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("as_of"),
    )


def late_arrivals(stream: DataFrame, limit_hours: int = 2) -> DataFrame:
    """Per capture hour, rows that arrived more than ``limit_hours`` after the hour ended.

    No watermark: the latest files are the ones to report, and a year has only 8,760 hours.
    """
    rows = _hour_event_time(stream.select("capture_date", "capture_hour", "source_file", "arrived_at"))
    end_us = (F.col("t") + 3600) * 1_000_000
    delay_us = F.unix_micros("arrived_at") - end_us
    late = rows.where(delay_us > limit_hours * 3600 * 1_000_000).withColumn("_delay_us", delay_us)
    return (
        late.groupBy("capture_date", "capture_hour")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.size(F.collect_set("source_file")).cast("long").alias("late_files"),
            F.floor(F.max("_delay_us") / 60_000_000).cast("long").alias("max_delay_minutes"),
        )
    )


READINGS = struct_of("post_id STRING, capture_date STRING, capture_hour INT, score BIGINT, num_comments BIGINT, batch_id BIGINT")


def _refresh_posts(batch: DataFrame, batch_id: int, build: Callable[[DataFrame], DataFrame], root: str, sink: str) -> None:
    """Store a micro-batch's hour readings and recompute the posts it touched from all their readings."""
    log = f"{root}/readings"
    engagement.hour_readings(batch).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
    readings = batch.sparkSession.read.schema(READINGS).parquet(log).where(F.col("batch_id") <= batch_id)
    touched = readings.where(F.col("batch_id") == batch_id).select("post_id").distinct()
    hours = readings.join(touched, "post_id", "left_semi").groupBy("post_id", "capture_date", "capture_hour")
    merged = hours.agg(F.max(F.struct("score", "num_comments")).alias("r")).select("post_id", "capture_date", "capture_hour", "r.*")
    batch_log_writer(sink)(touched.join(build(merged), "post_id", "left"), batch_id)


def start_post_query(
    stream: DataFrame, build: Callable[[DataFrame], DataFrame], root: str, sink: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a per-post result current: ``build`` maps hour readings to rows with a ``post_id``.

    Hour readings and the stream's checkpoint lie under ``root``.  Whatever hour a file brings and
    however late, each post it touches is built again from all its readings, so the order of
    arrival does not matter and nothing expires.  A touched post without rows leaves one row with
    its id alone, which clears the rows it had.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _refresh_posts(batch, batch_id, build, root, sink))
    return _start(writer.option("checkpointLocation", f"{root}/checkpoint"), available_now)


def _emit_new(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append a micro-batch's observations that no earlier batch has written."""
    spark = batch.sparkSession
    rows = flat_posts(batch).withColumn("batch", F.lit(batch_id).cast("long"))
    if path_exists(spark, sink):
        days = [r[0] for r in batch.select("capture_date").distinct().collect()]
        earlier = spark.read.schema(rows.schema).parquet(sink).where(F.col("date").isin(days) & (F.col("batch") < batch_id))
        rows = rows.union(earlier)
    # One aggregate drops repeats within the batch and of earlier batches.
    first = rows.groupBy(*PROCESSED.fieldNames()).agg(F.min("batch").alias("batch"))
    first.where(F.col("batch") == batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(sink)


def start_dedup_query(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct observation to ``sink`` once, when it first arrives.

    Repeats share their capture day, so a micro-batch is compared with the stored rows of its own
    days.  That finds a repeat, and keeps a new row, however late its file is.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _emit_new(batch, batch_id, sink))
    return _start(writer.option("checkpointLocation", checkpoint), available_now)


def start_update_query(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode stream into a batch-log sink (see :mod:`forum_warehouse.streaming.sinks`)."""
    writer = df.writeStream.outputMode("update").foreachBatch(batch_log_writer(sink))
    return _start(writer.option("checkpointLocation", checkpoint), available_now)


def _start(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
