"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the inputs it needs by name, runs one builder over the whole
tables and returns a DataFrame.  Jobs that store tables write under a fresh run
folder of the warehouse root (see :mod:`forum_warehouse.session`) and return
what they read back or a report of what they did.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.plans import (
    approximate,
    calendar,
    capture_audit,
    change_feed,
    checked_build,
    early_signals,
    engagement,
    ingest,
    landing_reports,
    late_days,
    model,
    profiling,
    quality,
    trends,
)
from forum_warehouse.plans import warehouse as wh_plans
from forum_warehouse.plans.loads import load_files, load_logs, store_processed
from forum_warehouse.plans.transform import sql_transform as run_sql_transform
from forum_warehouse.schemas import CALENDAR, CAPTURE_FILES, INPUT_TABLES, LAYER_CHECKS, LISTING_RESPONSES, POST_LOGS, PROCESSED
from forum_warehouse.session import new_run_dir
from forum_warehouse.sources import landing
from forum_warehouse.sources.parquet import read_table, replace_table
from forum_warehouse.sources.text_files import csv_write, stage_load
from forum_warehouse.tables import input_path, read_input, register_inputs

# Default country of the holiday list job.
HOLIDAY_LIST_COUNTRY = "united_state"
# Default window of run days checked for files and partitions, inclusive.
CHECK_START, CHECK_END = "2022-11-30", "2022-12-15"


def _captures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "post_captures")


def _logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.captures_to_post_logs(_captures(spark, source_dir))


def _latest_capture_day(spark: SparkSession, source_dir: str) -> str:
    return model.latest_day(_captures(spark, source_dir), "capture_date")


def _capture_days(spark: SparkSession, source_dir: str) -> list[str]:
    rows = _captures(spark, source_dir).select("capture_date").distinct().orderBy("capture_date").collect()
    return [r[0] for r in rows]


class _Model:
    """The warehouse tables of a source folder derived in one session, the post log
    stored once as Parquet in the shared folder, where every table built from it reads its own columns."""

    def __init__(self, spark: SparkSession, source_dir: str, ds: str | None = None):
        self.spark = spark
        captures = _captures(spark, source_dir)
        self.ds = ds or model.latest_day(captures, "capture_date")
        stored = f"{new_run_dir(spark, 'model')}/post_logs"
        replace_table(ingest.captures_to_post_logs(captures), stored)
        self.logs = read_table(spark, stored, POST_LOGS)

    def creators_snapshot(self) -> DataFrame:
        return model.creators_snapshot(self.logs)

    def posts_snapshot(self) -> DataFrame:
        return model.posts_snapshot(self.logs)

    def subreddits_snapshot(self) -> DataFrame:
        return model.subreddits_snapshot(self.logs)

    def creators_d(self) -> DataFrame:
        return model.creators_dim(self.creators_snapshot())

    def posts_d(self) -> DataFrame:
        return model.posts_dim(self.posts_snapshot(), ds=self.ds)

    def subreddits_d(self) -> DataFrame:
        return model.subreddits_dim(self.subreddits_snapshot())

    def post_fact(self) -> DataFrame:
        return model.post_fact(self.logs)


def _dates(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = read_input(spark, source_dir, "holiday_rules")
    return calendar.dates_dim(calendar.calendar_dataset(spark, calendar.holiday_table(rules)))


# Ingest ----------------------------------------------------------------------


def process_captures_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten, stamp and deduplicate every capture day into day-partitioned Parquet; read it back."""
    out = new_run_dir(spark, "processed")
    store_processed(ingest.processed_posts(_captures(spark, source_dir)), out)
    return read_table(spark, out, PROCESSED)


def load_post_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every capture day and stage each processed day into the post log; read the log back."""
    run = new_run_dir(spark, "post_logs")
    store_processed(ingest.processed_posts(_captures(spark, source_dir)), f"{run}/processed")
    load_logs(spark, f"{run}/processed", f"{run}/post_logs")
    return read_table(spark, f"{run}/post_logs", POST_LOGS)


def load_capture_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored capture files loaded into the processed day table by the day in their keys; read back.

    Files that cannot be read are listed in the run's ``files`` table.
    """
    run = new_run_dir(spark, "capture_files")
    files = spark.read.schema(CAPTURE_FILES).parquet(input_path(source_dir, "capture_files"))
    load_files(files, f"{run}/processed", f"{run}/files")
    return read_table(spark, f"{run}/processed", PROCESSED)


def listing_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved responses of watched pairs with their child counts."""
    return landing.listing_select(
        read_input(spark, source_dir, "listing_responses"), read_input(spark, source_dir, "watch_list")
    )


def listing_unwrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed post of every saved response, one raw observation per row."""
    responses = read_input(spark, source_dir, "listing_responses")
    return landing.listing_unwrap(responses)


def raw_landing_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captures of watched listings, one page each, stored as JSON by day and hour and read back."""
    posts = landing.listing_posts(
        read_input(spark, source_dir, "listing_responses"), read_input(spark, source_dir, "watch_list")
    )
    out = new_run_dir(spark, "raw-json-logs")
    landing.raw_landing_write(posts, out)
    return landing.json_scan(spark, out)


def concat_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hot and new listing posts appended, a post listed in both kept twice."""
    responses = read_input(spark, source_dir, "listing_responses")
    hot = landing.listing_posts(responses.where(F.col("listing_type") == "hot"))
    new = landing.listing_posts(responses.where(F.col("listing_type") == "new"))
    from forum_warehouse.operators.relational import concat_listings as append

    return append(hot, new)


def raw_capture_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows unfit for the warehouse keys, with the rules each breaks."""
    return engagement.raw_capture_quarantine(_captures(spark, source_dir))


# Model -----------------------------------------------------------------------


def creators_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct creator states of every capture day."""
    return model.creators_snapshot(_logs(spark, source_dir))


def posts_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct post states of every capture day."""
    return model.posts_snapshot(_logs(spark, source_dir))


def subreddits_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct community states of every capture day."""
    return model.subreddits_snapshot(_logs(spark, source_dir))


def creators_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest state of every creator ever seen."""
    return model.creators_dim(model.creators_snapshot(_logs(spark, source_dir)))


def posts_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts seen on the latest capture day, one state each."""
    captures = _captures(spark, source_dir)
    ds = model.latest_day(captures, "capture_date")
    return model.posts_dim(model.posts_snapshot(ingest.captures_to_post_logs(captures)), ds=ds)


def posts_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest state of every post ever seen."""
    return model.posts_dim(model.posts_snapshot(_logs(spark, source_dir)), scope="history")


def subreddits_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest state of every community ever seen, current subscriber count included."""
    return model.subreddits_dim(model.subreddits_snapshot(_logs(spark, source_dir)))


def post_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement facts of every capture day with stable surrogate keys."""
    return _Model(spark, source_dir).post_fact()


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of every day with creator, community, post and calendar attributes."""
    m = _Model(spark, source_dir)
    return model.star_join(m.post_fact(), m.creators_d(), m.subreddits_d(), m.posts_d(), _dates(spark, source_dir))


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per foreign key that find no dimension or calendar row."""
    m = _Model(spark, source_dir)
    return quality.orphan_audit(m.post_fact(), m.creators_d(), m.subreddits_d(), m.posts_d(), _dates(spark, source_dir))


def creators_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each capture day's creator states to the dimension by upsert, in day order; read the final version."""
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh_plans.load_history(wh, _captures(spark, source_dir))
    wh_plans.snapshot_history(wh)
    previous = None
    for ds in _capture_days(spark, source_dir):
        wh_plans.upsert_creators_dim(wh, ds, previous)
        previous = ds
    return wh_plans.read_creators_version(wh, previous)


def dimension_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each run day adds to, changes in or drops from the three dimensions, from the stored feeds."""
    out = new_run_dir(spark, "change_feeds")
    change_feed.store_change_feeds(_Model(spark, source_dir).logs, out)
    return change_feed.change_summary(spark, out)


# Warehouse runs ----------------------------------------------------------------


def _warehouse_with_history(spark: SparkSession, source_dir: str, before: str) -> wh_plans.Warehouse:
    """A fresh warehouse with every capture day loaded and days before ``before`` built."""
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh_plans.load_history(wh, _captures(spark, source_dir))
    days = [d for d in _capture_days(spark, source_dir) if d < before]
    if days:
        wh_plans.backfill(wh, days[0], days[-1])
    return wh


def build_warehouse_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the latest capture day on top of the earlier days; the eleven-check report."""
    ds = _latest_capture_day(spark, source_dir)
    wh = _warehouse_with_history(spark, source_dir, ds)
    return wh_plans.build_warehouse_day(wh, ds)


def backfill_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every capture day at once; row counts per table and day."""
    days = _capture_days(spark, source_dir)
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh_plans.load_history(wh, _captures(spark, source_dir))
    return wh_plans.backfill(wh, days[0], days[-1])


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the latest capture day end to end on top of the earlier days; one row per stage."""
    ds = _latest_capture_day(spark, source_dir)
    captures = _captures(spark, source_dir)
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    earlier = captures.where(F.col("capture_date") < F.lit(ds))
    wh_plans.load_history(wh, earlier)
    days = [d for d in _capture_days(spark, source_dir) if d < ds]
    if days:
        wh_plans.backfill(wh, days[0], days[-1])
    return wh_plans.daily_run(wh, captures, read_input(spark, source_dir, "landing_files"), ds)


def checked_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the latest capture day on top of the earlier days under the user's layer checks; their report."""
    captures = _captures(spark, source_dir)
    ds = model.latest_day(captures, "capture_date")
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh_plans.load_history(wh, captures)
    earlier = wh.read("post_logs").where(F.col("snapshot_date") < F.lit(ds))
    wh_plans.build_history(wh, earlier)
    checks = spark.read.schema(LAYER_CHECKS).parquet(input_path(source_dir, "layer_checks"))
    return checked_build.checked_warehouse_build(wh, ds, checks)


def late_day_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse as its daily runs left it, brought up to date with the files that came later; the days rebuilt."""
    captures = _captures(spark, source_dir)
    wh = wh_plans.Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh_plans.load_history(wh, captures.where(late_days.seen_by_run()))
    wh_plans.build_history(wh, wh.read("post_logs"))
    return late_days.rebuild_late_days(wh, captures)


# Calendar --------------------------------------------------------------------


def holiday_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated holidays of the five countries for the calendar's years."""
    return calendar.holiday_table(read_input(spark, source_dir, "holiday_rules"))


def calendar_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day calendar exported as CSV and read back with its declared types."""
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, source_dir, "holiday_rules")))
    out = new_run_dir(spark, "calendar_csv")
    csv_write(cal, out, one_file=True)
    return stage_load(spark, out, "csv", CALENDAR)


def dates_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension loaded from the exported calendar CSV and stored whole; read back."""
    run = new_run_dir(spark, "dates")
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, source_dir, "holiday_rules")))
    csv_write(cal, f"{run}/calendar_csv", one_file=True)
    staged = stage_load(spark, f"{run}/calendar_csv", "csv", CALENDAR)
    replace_table(calendar.dates_dim(staged), f"{run}/dwr_dates", sort_by=["date"])
    from forum_warehouse.schemas import DATES_DIM

    return read_table(spark, f"{run}/dwr_dates", DATES_DIM)


def holiday_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holidays of the default country in date order."""
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, source_dir, "holiday_rules")))
    return calendar.holiday_list(cal, HOLIDAY_LIST_COUNTRY)


def holiday_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post creation and score on each country's holidays against ordinary days."""
    return engagement.holiday_engagement(_Model(spark, source_dir).post_fact(), _dates(spark, source_dir))


# Quality and profiling -------------------------------------------------------


def scalar_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user-defined checks run over the input tables; the report, before any raise."""
    register_inputs(spark, source_dir)
    return quality.scalar_checks(spark, read_input(spark, source_dir, "quality_checks"))


def warehouse_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven standard checks on the tables built for the latest capture day.

    The fact checks count rows and NULL keys, which surrogate keys do not
    change, so they run on the fact rows before numbering.
    """
    m = _Model(spark, source_dir)
    tables = {
        "creators_snapshot": m.creators_snapshot(),
        "posts_snapshot": m.posts_snapshot(),
        "subreddits_snapshot": m.subreddits_snapshot(),
        "creators_d": m.creators_d(),
        "posts_d": m.posts_d(),
        "subreddits_d": m.subreddits_d(),
        "post_fact": model.fact_rows(m.logs),
    }
    return quality.warehouse_checks(tables, m.ds)


def table_partition_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the post log has rows for each expected run day."""
    return quality.table_partition_check(spark, _logs(spark, source_dir), CHECK_START, CHECK_END)


def file_readiness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether capture files exist in the landing area for each expected run day."""
    return landing_reports.file_readiness_check(spark, read_input(spark, source_dir, "landing_files"), CHECK_START, CHECK_END)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of the declared NOT NULL, width and key rules across the warehouse."""
    m = _Model(spark, source_dir)
    return quality.constraint_audit(
        m.logs,
        m.creators_snapshot(),
        m.posts_snapshot(),
        m.subreddits_snapshot(),
        m.post_fact(),
        m.creators_d(),
        m.posts_d(),
        m.subreddits_d(),
    )


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the input tables."""
    return profiling.table_inventory({name: read_input(spark, source_dir, name) for name in INPUT_TABLES})


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, width, nullability, longest value and NULL count of each post log column."""
    return profiling.column_profile(_logs(spark, source_dir))


def count_rows_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw capture rows per capture day."""
    return profiling.rows_per_day(_captures(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five creators of the creator dimension in key order."""
    return profiling.first_creators(model.creators_dim(model.creators_snapshot(_logs(spark, source_dir))))


def sql_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """A parameterised user query over the warehouse for the latest day, stored whole and read back."""
    m = _Model(spark, source_dir)
    out = new_run_dir(spark, "sql_transform")
    # Views are seen by the whole application, so each run names its own.
    views = f"run_{uuid.uuid4().hex}"
    tables = {f"{views}_post_fact": m.post_fact(), f"{views}_subreddits_d": m.subreddits_d()}
    query = (
        "SELECT f.subreddit_id, d.name, count(*) AS facts, sum(f.score) AS score "
        "FROM IDENTIFIER(:schema || '_post_fact') f "
        "LEFT JOIN IDENTIFIER(:schema || '_subreddits_d') d ON f.subreddit_id = d.subreddit_id "
        "WHERE f.dt = :ds GROUP BY f.subreddit_id, d.name"
    )
    try:
        for name, df in tables.items():
            df.createOrReplaceGlobalTempView(name)
        result = run_sql_transform(spark, query, schema=f"global_temp.{views}", ds=m.ds)
        replace_table(result, out, sort_by=["subreddit_id"])
    finally:
        for name in tables:
            spark.catalog.dropGlobalTempView(name)
    return spark.read.parquet(out)


# Analytics -------------------------------------------------------------------


def trending_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities ranked each day by subscriber growth."""
    return engagement.trending_communities(_captures(spark, source_dir))


def community_daily_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily posts, creators, captures and engagement per community."""
    return engagement.community_daily_engagement(_captures(spark, source_dir))


def top_posts_per_community(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-scoring posts of each community."""
    return engagement.top_posts_per_community(_captures(spark, source_dir))


def post_score_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour by hour score and comment changes of every post."""
    return engagement.post_score_trajectory(_captures(spark, source_dir))


def post_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score gained per hour in each post's first day."""
    return engagement.post_velocity(_captures(spark, source_dir))


def creator_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each day's creators who post again in the same community within a week."""
    return engagement.creator_retention(_captures(spark, source_dir))


def creator_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creators ranked by the total final score of their posts."""
    return engagement.creator_leaderboard(_captures(spark, source_dir))


def domain_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each community's posts per link domain."""
    return engagement.domain_share(_captures(spark, source_dir))


def community_content_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of video, adult, self, media and gilded posts per community."""
    return engagement.community_content_mix(_captures(spark, source_dir))


def listing_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts in both the hot and new listings of a community in the same hour."""
    return landing_reports.listing_overlap(read_input(spark, source_dir, "listing_responses"))


def listing_rank_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-to-hour moves of each post in its community's hot listing."""
    return landing_reports.listing_rank_moves(spark.read.schema(LISTING_RESPONSES).parquet(input_path(source_dir, "hourly_listings")))


def trending_title_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of new post titles with their growth over the day before."""
    return trends.trending_title_words(_captures(spark, source_dir))


def community_subscriber_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a community's subscribers are more than five percent off its trend."""
    return trends.community_subscriber_anomalies(_captures(spark, source_dir))


def community_first_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each community fares in its first captured week."""
    return trends.community_first_week(_captures(spark, source_dir))


def weekday_hour_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post creations and captures by weekday and UTC hour."""
    return engagement.weekday_hour_activity(_captures(spark, source_dir))


def capture_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and empty raw rows per capture day."""
    return engagement.capture_duplicate_report(_captures(spark, source_dir))


def late_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture files that landed more than an hour after their period ended."""
    return landing_reports.late_file_report(read_input(spark, source_dir, "landing_files"))


def capture_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture files of the store against the rows loaded from them."""
    return capture_audit.capture_reconciliation(read_input(spark, source_dir, "landing_files"), _captures(spark, source_dir))


def capture_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of the stored captures day by day: filled, null, absent, and of which types."""
    return capture_audit.capture_schema_drift(spark.read.schema(CAPTURE_FILES).parquet(input_path(source_dir, "capture_files")))


def capture_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours of each day in which each watched community was captured."""
    return engagement.capture_coverage(_captures(spark, source_dir), read_input(spark, source_dir, "watch_list"))


def capture_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from creation to first capture, per community."""
    return engagement.capture_latency(_captures(spark, source_dir))


def creator_block_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a creator's blocked state changed."""
    return engagement.creator_block_changes(model.creators_snapshot(_logs(spark, source_dir)))


def daily_engagement_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily engagement totals from the fact table, each post once per day."""
    return engagement.daily_engagement_rollup(_Model(spark, source_dir).post_fact())


def rising_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each post's score stands, hour by hour, among posts of its community at the same age."""
    return early_signals.rising_posts(_captures(spark, source_dir))


def post_creation_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each post's creator and community when it was created."""
    return early_signals.post_creation_context(_captures(spark, source_dir))


def subscriber_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of community states."""
    return engagement.subscriber_history_intervals(model.subreddits_snapshot(_logs(spark, source_dir)))


def subscriber_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each community's subscriber trend and next-day forecast."""
    return engagement.subscriber_forecast(_captures(spark, source_dir))


def approx_distinct_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct creators per community per day."""
    return approximate.approx_distinct_creators(_captures(spark, source_dir))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate final score quantiles per community."""
    return approximate.approx_score_quantiles(_captures(spark, source_dir))


def approx_top_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link domains with at least one percent of captured rows."""
    return approximate.approx_top_domains(_captures(spark, source_dir))


def post_sample_by_community(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded one-percent sample of posts per community."""
    return engagement.post_sample_by_community(_captures(spark, source_dir))


def community_creator_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities grouped into components linked by shared creators."""
    from forum_warehouse.plans.communities import community_creator_components as components

    return components(_captures(spark, source_dir))


def community_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities ranked by PageRank over the shared-creator graph."""
    from forum_warehouse.plans.communities import community_rank as rank

    return rank(_captures(spark, source_dir))


def popularity_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each post's predicted chance of a high final score from its first capture, with holdout marks."""
    from forum_warehouse.plans.modeling import popularity_classifier as classify

    return classify(_captures(spark, source_dir))


def title_topic_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each post's title topic with the topic's leading terms."""
    from forum_warehouse.plans.modeling import title_topic_clusters as cluster

    return cluster(_captures(spark, source_dir))


def similar_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most similar communities of each community by shared creators."""
    from forum_warehouse.plans.communities import similar_communities as similar

    return similar(_captures(spark, source_dir))
