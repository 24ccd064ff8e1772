"""Storing the processed day table and the post log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.plans.ingest import post_logs, processed_history, processed_posts
from forum_warehouse.schemas import PROCESSED
from forum_warehouse.sources.landing import parse_capture_files, stored_posts
from forum_warehouse.sources.parquet import read_table, replace_partition, require_columns, write_day_partitions
from forum_warehouse.sources.text_files import stage_load

# Within a day, files are clustered by community and post so min/max statistics prune well.
PROCESSED_CLUSTER = ["subreddit_id", "name"]


def store_processed(processed: DataFrame, root: str) -> None:
    """Write processed rows by ``date``, replacing only the days present; a rerun gives the same rows."""
    write_day_partitions(processed, root, by="date", cluster_by=PROCESSED_CLUSTER)


def process_and_store(raw: DataFrame, root: str, ds: str | None = None) -> None:
    """Process raw captures of ``ds`` (or every day) and store them as :func:`store_processed` does, in a single shuffle."""
    processed = processed_posts(raw, ds, in_day_order=True)
    write_day_partitions(processed, root, by="date", cluster_by=PROCESSED_CLUSTER, in_day_order=True)


def store_history(raw: DataFrame, root: str) -> None:
    """Process every day of stored captures and store them as :func:`process_and_store` does, without sampling them first."""
    write_day_partitions(processed_history(raw), root, by="date", cluster_by=PROCESSED_CLUSTER, in_day_order=True)


def stage_processed(spark: SparkSession, processed_root: str, ds: str | None = None) -> DataFrame:
    """Processed rows of one day (or all days) in the declared columns; a missing one fails."""
    if ds is None:
        require_columns(spark, processed_root, PROCESSED, by="date")
        return read_table(spark, processed_root, PROCESSED)
    day = stage_load(spark, processed_root, "parquet", PROCESSED, partition_col="date", ds=ds)
    return day.withColumn("date", F.lit(ds))


def load_logs(spark: SparkSession, processed_root: str, logs_root: str, ds: str | None = None) -> None:
    """Replace post log days from the processed table.

    With ``ds`` the day's partition is replaced even when the day has no rows;
    without it every processed day is loaded in one partitioned write.
    """
    logs = post_logs(stage_processed(spark, processed_root, ds))
    if ds is None:
        write_day_partitions(logs, logs_root, by="snapshot_date", cluster_by=PROCESSED_CLUSTER, in_day_order=True)
    else:
        replace_partition(logs, logs_root, "snapshot_date", ds, cluster_by=PROCESSED_CLUSTER)


def load_days(spark: SparkSession, processed_root: str, logs_root: str, days: list[str]) -> None:
    """Replace the given days of the post log from the processed table; other days keep their files."""
    require_columns(spark, processed_root, PROCESSED, by="date")
    staged = read_table(spark, processed_root, PROCESSED).where(F.col("date").isin(days))
    write_day_partitions(post_logs(staged), logs_root, by="snapshot_date", cluster_by=PROCESSED_CLUSTER, in_day_order=True)


class UnreadableFiles(RuntimeError):
    """Capture files whose content is not a complete JSON array."""


def load_files(files: DataFrame, processed_root: str, files_root: str) -> None:
    """Replace the days of stored capture files (``path``, ``content``) in the processed table.

    ``files_root`` receives a row per file: ``path``, ``capture_date``, ``capture_hour`` and ``posts``,
    their number, which is NULL for unreadable files.  The readable ones are loaded all the same;
    :func:`require_readable` then reports the run as failed.
    """
    parsed = parse_capture_files(files)
    process_and_store(stored_posts(parsed), processed_root)
    parsed.withColumn("posts", F.array_size("posts")).write.mode("overwrite").parquet(files_root)


def require_readable(spark: SparkSession, files_root: str) -> None:
    """Fail if a load set files aside."""
    unreadable = spark.read.parquet(files_root).where(F.col("posts").isNull())
    count = unreadable.count()
    if count:
        some = [r.path for r in unreadable.orderBy("path").limit(10).collect()]
        raise UnreadableFiles(f"{count} capture files are unreadable, among them {', '.join(some)}")
