"""Jobs that exercise one building block each on the input tables.

Each takes a session and the folder of input tables and returns a DataFrame,
so every source, sink, expression and operator of the warehouse can be run
and inspected on its own, over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.functions import columns as cols
from forum_warehouse.functions import dates
from forum_warehouse.operators import relational as rel
from forum_warehouse.plans import calendar, ingest, model
from forum_warehouse.plans.loads import store_processed
from forum_warehouse.schemas import CALENDAR, CREATORS_DIM, POST_LOGS, PROCESSED, conform
from forum_warehouse.session import new_run_dir
from forum_warehouse.sources import landing, parquet, text_files
from forum_warehouse.tables import read_input


def _captures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "post_captures")


def _latest(spark: SparkSession, source_dir: str) -> str:
    return model.latest_day(_captures(spark, source_dir), "capture_date")


def _calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, source_dir, "holiday_rules")))


def _capture_day_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last capture day, without collecting anything."""
    bounds = _captures(spark, source_dir).agg(
        F.to_date(F.min("capture_date")).alias("lo"), F.to_date(F.max("capture_date")).alias("hi")
    )
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))


# Sources and sinks -------------------------------------------------------------


def json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw captures stored as JSON Lines by day and hour, then read back with the declared schema."""
    out = new_run_dir(spark, "json")
    landing.raw_landing_write(_captures(spark, source_dir), out)
    return landing.json_scan(spark, out)


def parquet_partition_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed rows written by day, replacing only the days present, and read back."""
    out = new_run_dir(spark, "processed")
    store_processed(ingest.processed_posts(_captures(spark, source_dir)), out)
    return parquet.read_table(spark, out, PROCESSED)


def parquet_partition_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day directory of the processed table, read without its partition column."""
    out = new_run_dir(spark, "processed")
    store_processed(ingest.processed_posts(_captures(spark, source_dir)), out)
    return parquet.read_day(spark, out, "date", _latest(spark, source_dir), PROCESSED)


def csv_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar exported as CSV with a header line, read back as text lines."""
    out = new_run_dir(spark, "calendar_csv")
    text_files.csv_write(_calendar(spark, source_dir), out)
    return spark.read.text(out)


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported calendar CSV read with its declared types."""
    out = new_run_dir(spark, "calendar_csv")
    text_files.csv_write(_calendar(spark, source_dir), out)
    return text_files.csv_scan(spark, out, CALENDAR)


def stage_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest processed day staged from Parquet in declared order and types."""
    out = new_run_dir(spark, "processed")
    store_processed(ingest.processed_posts(_captures(spark, source_dir)), out)
    return text_files.stage_load(spark, out, "parquet", PROCESSED, partition_col="date", ds=_latest(spark, source_dir))


def replace_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post log days written one partition at a time, each write replacing its day; read back."""
    out = new_run_dir(spark, "post_logs")
    logs = ingest.captures_to_post_logs(_captures(spark, source_dir))
    parquet.write_day_partitions(logs, out, by="snapshot_date")
    ds = _latest(spark, source_dir)
    parquet.replace_partition(logs, out, "snapshot_date", ds)
    return parquet.read_table(spark, out, POST_LOGS)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The creator dimension written whole, sorted by key, twice, and read back."""
    out = new_run_dir(spark, "creators_d")
    dim = model.creators_dim(model.creators_snapshot(ingest.captures_to_post_logs(_captures(spark, source_dir))))
    parquet.replace_table(dim, out, sort_by=["creator_id"])
    parquet.replace_table(dim, out, sort_by=["creator_id"])
    return parquet.read_table(spark, out, CREATORS_DIM)


# Projections, filters and predicates -------------------------------------------


def flatten_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 35 observation leaves of every raw capture row."""
    captures = _captures(spark, source_dir)
    return captures.select(*ingest.flatten_fields(captures))


def stamp_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest capture day's flattened rows stamped with that run day."""
    captures = _captures(spark, source_dir)
    ds = _latest(spark, source_dir)
    day = captures.where(F.col("capture_date") == ds)
    return rel.stamp_date(day.select(*ingest.flatten_fields(day)), "date", ds)


def fill_unknown_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator ids of raw captures with NULL replaced by the sentinel id."""
    return _captures(spark, source_dir).select(
        F.col("data.author_fullname").alias("author_fullname"),
        cols.fill_unknown_creator("data.author_fullname").alias("creator_id"),
    )


def active_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each post log creator id with its active flag."""
    logs = ingest.captures_to_post_logs(_captures(spark, source_dir))
    return logs.select("author_fullname", cols.active_flag("author_fullname").alias("is_active"))


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator columns of the post log picked and renamed."""
    logs = ingest.captures_to_post_logs(_captures(spark, source_dir))
    return rel.project_rename(
        logs,
        [("author_fullname", "creator_id"), ("author", "name"), ("author_is_blocked", "is_blocked"), ("snapshot_date", "snapshot_date")],
    )


def filter_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post log rows of the latest capture day."""
    logs = ingest.captures_to_post_logs(_captures(spark, source_dir))
    return rel.filter_day(logs, "snapshot_date", _latest(spark, source_dir))


def filter_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows missing any of the three entity keys."""
    fact = model.fact_rows(ingest.captures_to_post_logs(_captures(spark, source_dir)))
    return rel.filter_null_keys(fact, ["creator_id", "subreddit_id", "post_id"])


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed rows put into the post log's declared order and types."""
    processed = ingest.processed_posts(_captures(spark, source_dir)).withColumnRenamed("date", "snapshot_date")
    shuffled = processed.select(*reversed(processed.columns))
    return conform(shuffled, POST_LOGS)


# Joins, aggregations, windows and sorts ------------------------------------------


def holiday_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per calendar day with each country's holiday names, NULL on ordinary days."""
    cal = _calendar(spark, source_dir)
    return cal.select(
        F.date_from_unix_date((F.col("date_utc") / 86400).cast("int")).alias("date"),
        *[c for c in cal.columns if c.endswith("_holidays")],
    )


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened, stamped capture rows with exact duplicates removed."""
    captures = _captures(spark, source_dir)
    return rel.dedup_rows(captures.select(*ingest.flatten_fields(captures), F.col("capture_date").alias("date")))


def distinct_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct community states per day in the post log."""
    logs = ingest.captures_to_post_logs(_captures(spark, source_dir))
    return rel.distinct_states(logs, ["subreddit_id", "subreddit", "subreddit_subscribers", "snapshot_date"])


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw capture rows."""
    return rel.count_rows(_captures(spark, source_dir))


def count_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw capture rows by deleted authors."""
    return rel.count_where(_captures(spark, source_dir), F.col("data.author") == "[deleted]")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each community's latest snapshot row, ties broken on the other columns."""
    snap = model.subreddits_snapshot(ingest.captures_to_post_logs(_captures(spark, source_dir)))
    return rel.latest_per_key(snap, ["subreddit_id"], ["snapshot_date"])


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows numbered within their day in key order, as ``position``."""
    fact = model.fact_rows(ingest.captures_to_post_logs(_captures(spark, source_dir)))
    order = [F.col(c).asc_nulls_last() for c in model.FACT_ORDER]
    return rel.row_positions(fact, order, group="dt", out="position")


def sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw capture counts per day and community, sorted ascending."""
    counts = _captures(spark, source_dir).groupBy("capture_date", F.col("data.subreddit_id").alias("subreddit_id")).count()
    return rel.sort_rows(counts, ["capture_date", "subreddit_id"])


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five raw capture rows in (source file, post id) order."""
    captures = _captures(spark, source_dir).select("source_file", "capture_date", "capture_hour", F.col("data.name").alias("name"))
    return rel.preview(captures, 5, order_by=["source_file", F.col("name").asc_nulls_last(), "capture_hour"])


# Scalar and generator functions --------------------------------------------------


def object_type_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct entity id of the captures with its kind prefix."""
    captures = _captures(spark, source_dir)
    ids = (
        captures.select(F.col("data.name").alias("id"))
        .union(captures.select(F.col("data.author_fullname").alias("id")))
        .union(captures.select(F.col("data.subreddit_id").alias("id")))
        .distinct()
    )
    return ids.select("id", cols.object_type_id("id").alias("object_type_id"))


def epoch_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct creation time as a whole-second UTC timestamp."""
    created = _captures(spark, source_dir).select(F.col("data.created_utc").alias("created_utc")).distinct()
    return created.select("created_utc", cols.epoch_to_timestamp("created_utc").alias("created_at_timestamp"))


def epoch_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct creation time's UTC day."""
    created = _captures(spark, source_dir).select(F.col("data.created_utc").alias("created_utc")).distinct()
    return created.select("created_utc", cols.epoch_to_date("created_utc").alias("created_at"))


def date_to_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each capture day's midnight as epoch seconds."""
    days = _capture_day_spine(spark, source_dir)
    return days.select("date", cols.date_to_epoch("date").alias("date_utc"))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day of the capture span."""
    return _capture_day_spine(spark, source_dir)


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month and year of each day of the capture span."""
    days = _capture_day_spine(spark, source_dir)
    return days.select("date", *dates.date_parts(F.col("date")))


def date_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full English day and month names of each day of the capture span."""
    days = _capture_day_spine(spark, source_dir)
    return days.select("date", dates.day_name(F.col("date")).alias("day_name"), dates.month_name(F.col("date")).alias("month_name"))


def week_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ISO week and Monday-based weekday of each day of the capture span."""
    days = _capture_day_spine(spark, source_dir)
    return days.select("date", dates.iso_week(F.col("date")).alias("week"), dates.weekday_monday0(F.col("date")).alias("weekday"))


def holiday_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day, whether it is a holiday in each country."""
    cal = _calendar(spark, source_dir)
    return cal.select("date_utc", *[c for c in cal.columns if c.startswith("is_")])


# Table builders without storage ----------------------------------------------------


def processed_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed rows of every capture day, computed without storing them."""
    return ingest.processed_posts(_captures(spark, source_dir))


def post_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post log rows of every capture day, computed without storing them."""
    return ingest.captures_to_post_logs(_captures(spark, source_dir))
