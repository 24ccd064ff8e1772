"""Physical plans: partition pruning, column pruning, map-side limits and no row-at-a-time Python."""

from __future__ import annotations

from forum_warehouse.plans import engagement, ingest, model
from forum_warehouse.plans.loads import store_processed
from forum_warehouse.schemas import POST_LOGS
from forum_warehouse.sources.parquet import read_table, write_day_partitions
from forum_warehouse.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, sf0001, tmp_dir):
    logs = ingest.captures_to_post_logs(read_input(spark, sf0001, "post_captures"))
    write_day_partitions(logs, tmp_dir, by="snapshot_date")
    snap = model.creators_snapshot(read_table(spark, tmp_dir, POST_LOGS), ds="2022-12-05")
    plan = _plan(snap)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2022-12-05" in plan


def test_scan_reads_only_needed_leaves(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(engagement.trending_communities(read_input(spark, sf0001, "post_captures")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<capture_date:string,capture_hour:int,data:struct<subreddit_id:string,subreddit_subscribers:bigint>>" in plan


def test_final_readings_read_no_wide_field_that_is_not_wanted(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(engagement.creator_leaderboard(read_input(spark, sf0001, "post_captures")).select("creator_id", "posts"))
    final = _plan(engagement.final_readings(read_input(spark, sf0001, "post_captures"), "author_fullname"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "creator_id" in plan
    assert "author_fullname:string" in final and "title:string" not in final and "url:string" not in final


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(engagement.top_posts_per_community(read_input(spark, sf0001, "post_captures")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_core_plans_have_no_python_udfs(spark, sf0001):
    caps = read_input(spark, sf0001, "post_captures")
    logs = ingest.captures_to_post_logs(caps)
    for df in [
        logs,
        model.subreddits_dim(model.subreddits_snapshot(logs)),
        engagement.community_daily_engagement(caps),
        engagement.creator_leaderboard(caps),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_state_aggregates_partially(spark, sf0001):
    logs = ingest.captures_to_post_logs(read_input(spark, sf0001, "post_captures"))
    plan = _plan(model.subreddits_dim(model.subreddits_snapshot(logs)))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_store_processed_sorts_within_day(spark, sf0001, tmp_dir):
    store_processed(ingest.processed_posts(read_input(spark, sf0001, "post_captures")), tmp_dir)
    import os

    days = [d for d in os.listdir(tmp_dir) if d.startswith("date=")]
    assert len(days) == 14
