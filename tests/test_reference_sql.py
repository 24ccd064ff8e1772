"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from forum_warehouse import jobs, operator_jobs
from forum_warehouse.plans import (
    calendar_sql,
    capture_audit_sql,
    change_feed_sql,
    early_signals_sql,
    engagement_sql,
    landing_reports_sql,
    model_sql,
    quality_sql,
    trends_sql,
)

from .conftest import assert_same_rows, duck_rows

CASES = {
    "process_captures_day": (jobs.process_captures_day, model_sql.PROCESS_CAPTURES_DAY_SQL),
    "processed_posts": (operator_jobs.processed_posts, model_sql.PROCESS_CAPTURES_DAY_SQL),
    "load_post_logs": (jobs.load_post_logs, model_sql.LOAD_POST_LOGS_SQL),
    "creators_snapshot": (jobs.creators_snapshot, model_sql.CREATORS_SNAPSHOT_SQL),
    "posts_snapshot": (jobs.posts_snapshot, model_sql.POSTS_SNAPSHOT_SQL),
    "subreddits_snapshot": (jobs.subreddits_snapshot, model_sql.SUBREDDITS_SNAPSHOT_SQL),
    "creators_dim": (jobs.creators_dim, model_sql.CREATORS_DIM_SQL),
    "creators_dim_upsert": (jobs.creators_dim_upsert, model_sql.CREATORS_DIM_SQL),
    "posts_dim": (jobs.posts_dim, model_sql.POSTS_DIM_SQL),
    "posts_dim_history": (jobs.posts_dim_history, model_sql.POSTS_DIM_HISTORY_SQL),
    "subreddits_dim": (jobs.subreddits_dim, model_sql.SUBREDDITS_DIM_SQL),
    "post_fact": (jobs.post_fact, model_sql.POST_FACT_SQL),
    "holiday_table": (jobs.holiday_table, calendar_sql.HOLIDAY_TABLE_SQL),
    "calendar_dataset": (jobs.calendar_dataset, calendar_sql.CALENDAR_DATASET_SQL),
    "dates_dim": (jobs.dates_dim, calendar_sql.DATES_DIM_SQL),
    "holiday_list": (jobs.holiday_list, calendar_sql.HOLIDAY_LIST_SQL),
    "holiday_engagement": (jobs.holiday_engagement, calendar_sql.HOLIDAY_ENGAGEMENT_SQL),
    "star_join": (jobs.star_join, quality_sql.STAR_JOIN_SQL),
    "orphan_audit": (jobs.orphan_audit, quality_sql.ORPHAN_AUDIT_SQL),
    "warehouse_checks": (jobs.warehouse_checks, quality_sql.WAREHOUSE_CHECKS_SQL),
    "table_partition_check": (jobs.table_partition_check, quality_sql.TABLE_PARTITION_CHECK_SQL),
    "constraint_audit": (jobs.constraint_audit, quality_sql.CONSTRAINT_AUDIT_SQL),
    "table_inventory": (jobs.table_inventory, quality_sql.TABLE_INVENTORY_SQL),
    "count_rows_by": (jobs.count_rows_by, quality_sql.COUNT_ROWS_BY_SQL),
    "preview_rows": (jobs.preview_rows, quality_sql.PREVIEW_ROWS_SQL),
    "file_readiness_check": (jobs.file_readiness_check, landing_reports_sql.FILE_READINESS_CHECK_SQL),
    "late_file_report": (jobs.late_file_report, landing_reports_sql.LATE_FILE_REPORT_SQL),
    "listing_select": (jobs.listing_select, landing_reports_sql.LISTING_SELECT_SQL),
    "listing_overlap": (jobs.listing_overlap, landing_reports_sql.LISTING_OVERLAP_SQL),
    "raw_capture_quarantine": (jobs.raw_capture_quarantine, engagement_sql.RAW_CAPTURE_QUARANTINE_SQL),
    "capture_duplicate_report": (jobs.capture_duplicate_report, engagement_sql.CAPTURE_DUPLICATE_REPORT_SQL),
    "trending_communities": (jobs.trending_communities, engagement_sql.TRENDING_COMMUNITIES_SQL),
    "community_daily_engagement": (jobs.community_daily_engagement, engagement_sql.COMMUNITY_DAILY_ENGAGEMENT_SQL),
    "top_posts_per_community": (jobs.top_posts_per_community, engagement_sql.TOP_POSTS_PER_COMMUNITY_SQL),
    "post_score_trajectory": (jobs.post_score_trajectory, engagement_sql.POST_SCORE_TRAJECTORY_SQL),
    "post_velocity": (jobs.post_velocity, engagement_sql.POST_VELOCITY_SQL),
    "creator_leaderboard": (jobs.creator_leaderboard, engagement_sql.CREATOR_LEADERBOARD_SQL),
    "creator_retention": (jobs.creator_retention, engagement_sql.CREATOR_RETENTION_SQL),
    "domain_share": (jobs.domain_share, engagement_sql.DOMAIN_SHARE_SQL),
    "community_content_mix": (jobs.community_content_mix, engagement_sql.COMMUNITY_CONTENT_MIX_SQL),
    "weekday_hour_activity": (jobs.weekday_hour_activity, engagement_sql.WEEKDAY_HOUR_ACTIVITY_SQL),
    "subscriber_history_intervals": (jobs.subscriber_history_intervals, engagement_sql.SUBSCRIBER_HISTORY_INTERVALS_SQL),
    "subscriber_forecast": (jobs.subscriber_forecast, engagement_sql.SUBSCRIBER_FORECAST_SQL),
    "capture_coverage": (jobs.capture_coverage, engagement_sql.CAPTURE_COVERAGE_SQL),
    "capture_latency": (jobs.capture_latency, engagement_sql.CAPTURE_LATENCY_SQL),
    "creator_block_changes": (jobs.creator_block_changes, engagement_sql.CREATOR_BLOCK_CHANGES_SQL),
    "daily_engagement_rollup": (jobs.daily_engagement_rollup, engagement_sql.DAILY_ENGAGEMENT_ROLLUP_SQL),
    "late_day_rebuild": (jobs.late_day_rebuild, capture_audit_sql.LATE_DAY_REBUILD_SQL),
    "capture_reconciliation": (jobs.capture_reconciliation, capture_audit_sql.CAPTURE_RECONCILIATION_SQL),
    "capture_schema_drift": (jobs.capture_schema_drift, capture_audit_sql.CAPTURE_SCHEMA_DRIFT_SQL),
    "listing_rank_moves": (jobs.listing_rank_moves, landing_reports_sql.LISTING_RANK_MOVES_SQL),
    "trending_title_words": (jobs.trending_title_words, trends_sql.TRENDING_TITLE_WORDS_SQL),
    "community_subscriber_anomalies": (jobs.community_subscriber_anomalies, trends_sql.COMMUNITY_SUBSCRIBER_ANOMALIES_SQL),
    "community_first_week": (jobs.community_first_week, trends_sql.COMMUNITY_FIRST_WEEK_SQL),
    "dimension_change_feed": (jobs.dimension_change_feed, change_feed_sql.DIMENSION_CHANGE_FEED_SQL),
    "rising_posts": (jobs.rising_posts, early_signals_sql.RISING_POSTS_SQL),
    "post_creation_context": (jobs.post_creation_context, early_signals_sql.POST_CREATION_CONTEXT_SQL),
    "similar_communities": (jobs.similar_communities, engagement_sql.SIMILAR_COMMUNITIES_SQL),
}

ORDERED = {"count_rows_by", "holiday_list"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_at_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sf001, sql), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql), ordered=name in ORDERED)
