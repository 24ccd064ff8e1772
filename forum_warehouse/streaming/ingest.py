"""Incremental ingest: keep the processed day table current as capture files arrive.

Each micro-batch first appends its raw rows to a bronze table partitioned by
capture day (one folder per batch, replaced on replay), then rebuilds every
capture day the batch touched from all of that day's bronze rows.  Late files,
files of finished days and replayed files therefore only ever rewrite their
own day, and the result equals the batch build over the same files.  The
stream's checkpoint records which files were processed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forum_warehouse.plans.loads import process_and_store
from forum_warehouse.schemas import CAPTURES, OBSERVATION
from forum_warehouse.sources.landing import parse_capture_files, stored_posts

_log = logging.getLogger(__name__)

BRONZE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("capture_hour", T.IntegerType()),
        T.StructField("data", OBSERVATION),
        T.StructField("capture_date", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw capture rows read as a stream of JSON files, oldest files first."""
    reader = spark.readStream.schema(CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def capture_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw capture rows of capture files as stored: JSON arrays whose keys name day and hour.

    A file that is not a complete array gives one row without data whose ``unreadable`` is true.
    """
    reader = spark.readStream.option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    key = F.regexp_extract(F.input_file_name(), "[^/]+/[^/]+$", 0)
    parsed = parse_capture_files(reader.text(path).select(key.alias("path"), F.col("value").alias("content")))
    posts_type = parsed.schema["posts"].dataType.simpleString()
    nothing = F.array(F.lit(None)).cast(posts_type)
    marked = parsed.withColumn("unreadable", F.col("posts").isNull()).withColumn("posts", F.coalesce("posts", nothing))
    return stored_posts(marked, "unreadable")


def refresh_days(
    spark: SparkSession, batch: DataFrame, batch_id: int, bronze_root: str, processed_root: str, unreadable_root: str | None = None
) -> None:
    """Append one micro-batch to bronze and rebuild the capture days it touched.

    Files marked ``unreadable`` add no rows; their paths go to a folder per batch under ``unreadable_root``.
    """
    if "unreadable" in batch.columns:
        unreadable = batch.where("unreadable").select("source_file")
        if unreadable_root:
            unreadable.write.mode("overwrite").parquet(f"{unreadable_root}/batch={batch_id}")
        elif count := unreadable.count():
            _log.warning("batch %s: %s capture files are unreadable", batch_id, count)
        batch = batch.where(~F.col("unreadable"))
    rows = batch.select("source_file", "capture_hour", "data", "capture_date", F.lit(batch_id).cast("long").alias("batch"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture_date", "batch")
        .parquet(bronze_root)
    )
    touched = [r[0] for r in batch.select("capture_date").distinct().collect()]
    if not touched:
        return
    day_rows = spark.read.schema(BRONZE).parquet(bronze_root).where(F.col("capture_date").isin(touched))
    process_and_store(day_rows, processed_root)


def incremental_ingest(
    stream: DataFrame,
    bronze_root: str,
    processed_root: str,
    checkpoint: str,
    available_now: bool = True,
    unreadable_root: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what has landed and stops.

    Unreadable files do not stop it: their paths are listed under ``unreadable_root``; without one the log has their number.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: refresh_days(spark, batch, batch_id, bronze_root, processed_root, unreadable_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
