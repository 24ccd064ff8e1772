"""Operator-level jobs and whole-run reports against their reference SQL."""

from __future__ import annotations

import pytest

from forum_warehouse import jobs, operator_jobs, operator_sql

from .conftest import assert_same_rows, duck_rows

CASES = {
    "flatten_fields": (operator_jobs.flatten_fields, operator_sql.FLATTEN_FIELDS_SQL),
    "stamp_date": (operator_jobs.stamp_date, operator_sql.STAMP_DATE_SQL),
    "fill_unknown_creator": (operator_jobs.fill_unknown_creator, operator_sql.FILL_UNKNOWN_CREATOR_SQL),
    "active_flag": (operator_jobs.active_flag, operator_sql.ACTIVE_FLAG_SQL),
    "project_rename": (operator_jobs.project_rename, operator_sql.PROJECT_RENAME_SQL),
    "filter_day": (operator_jobs.filter_day, operator_sql.FILTER_DAY_SQL),
    "filter_null_keys": (operator_jobs.filter_null_keys, operator_sql.FILTER_NULL_KEYS_SQL),
    "conform_schema": (operator_jobs.conform_schema, operator_sql.CONFORM_SCHEMA_SQL),
    "dedup_rows": (operator_jobs.dedup_rows, operator_sql.DEDUP_ROWS_SQL),
    "parquet_partition_write": (operator_jobs.parquet_partition_write, operator_sql.PARQUET_PARTITION_WRITE_SQL),
    "parquet_partition_scan": (operator_jobs.parquet_partition_scan, operator_sql.PARQUET_PARTITION_SCAN_SQL),
    "stage_load": (operator_jobs.stage_load, operator_sql.STAGE_LOAD_SQL),
    "replace_partition": (operator_jobs.replace_partition, operator_sql.REPLACE_PARTITION_SQL),
    "distinct_states": (operator_jobs.distinct_states, operator_sql.DISTINCT_STATES_SQL),
    "count_rows": (operator_jobs.count_rows, operator_sql.COUNT_ROWS_SQL),
    "count_where": (operator_jobs.count_where, operator_sql.COUNT_WHERE_SQL),
    "latest_per_key": (operator_jobs.latest_per_key, operator_sql.LATEST_PER_KEY_SQL),
    "surrogate_key": (operator_jobs.surrogate_key, operator_sql.SURROGATE_KEY_SQL),
    "sort_rows": (operator_jobs.sort_rows, operator_sql.SORT_ROWS_SQL),
    "preview": (operator_jobs.preview, operator_sql.PREVIEW_SQL),
    "object_type_id": (operator_jobs.object_type_id, operator_sql.OBJECT_TYPE_ID_SQL),
    "epoch_to_timestamp": (operator_jobs.epoch_to_timestamp, operator_sql.EPOCH_TO_TIMESTAMP_SQL),
    "epoch_to_date": (operator_jobs.epoch_to_date, operator_sql.EPOCH_TO_DATE_SQL),
    "date_spine": (operator_jobs.date_spine, operator_sql.DATE_SPINE_SQL),
    "date_to_epoch": (operator_jobs.date_to_epoch, operator_sql.DATE_TO_EPOCH_SQL),
    "date_parts": (operator_jobs.date_parts, operator_sql.DATE_PARTS_SQL),
    "date_names": (operator_jobs.date_names, operator_sql.DATE_NAMES_SQL),
    "week_parts": (operator_jobs.week_parts, operator_sql.WEEK_PARTS_SQL),
    "holiday_lookup": (operator_jobs.holiday_lookup, operator_sql.HOLIDAY_LOOKUP_SQL),
    "holiday_flag": (operator_jobs.holiday_flag, operator_sql.HOLIDAY_FLAG_SQL),
    "csv_scan": (operator_jobs.csv_scan, operator_sql.CSV_SCAN_SQL),
    "sql_transform": (jobs.sql_transform, operator_sql.SQL_TRANSFORM_SQL),
    "backfill_range": (jobs.backfill_range, operator_sql.BACKFILL_RANGE_SQL),
    "column_profile": (jobs.column_profile, operator_sql.COLUMN_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))
