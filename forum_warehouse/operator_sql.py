"""Reference SQL (DuckDB dialect) for the jobs in :mod:`forum_warehouse.operator_jobs`
and for the whole-run reports that can be stated as SQL."""

from forum_warehouse.plans.calendar_sql import CALENDAR_CTE
from forum_warehouse.plans.model_sql import (
    POST_FACT_CTE,
    POST_LOGS_CTE,
    PROCESSED_CTE,
    SUBREDDITS_SNAPSHOT_CTE,
    LEAF_SELECT,
)
from forum_warehouse.plans.quality_sql import WAREHOUSE_CTE
from forum_warehouse.schemas import DECLARED_WIDTHS, POST_LOGS

_LATEST_DAY = "(SELECT max(capture_date) FROM post_captures)"
_FACT_ORDER = (
    "subreddit_id ASC NULLS LAST, creator_id ASC NULLS LAST, post_id ASC NULLS LAST, created_at ASC NULLS LAST, "
    "created_at_timestamp ASC NULLS LAST, num_comments ASC NULLS LAST, num_crossposts ASC NULLS LAST, "
    "score ASC NULLS LAST, total_awards_received ASC NULLS LAST, ups ASC NULLS LAST, upvote_ratio ASC NULLS LAST"
)
_CAPTURE_DAYS = """days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(
    (SELECT CAST(min(capture_date) AS TIMESTAMP) FROM post_captures),
    (SELECT CAST(max(capture_date) AS TIMESTAMP) FROM post_captures), INTERVAL 1 DAY) t(d)
)"""

FLATTEN_FIELDS_SQL = f"SELECT {LEAF_SELECT} FROM post_captures"

STAMP_DATE_SQL = f"SELECT {LEAF_SELECT}, {_LATEST_DAY} AS date FROM post_captures WHERE capture_date = {_LATEST_DAY}"

FILL_UNKNOWN_CREATOR_SQL = (
    "SELECT data.author_fullname AS author_fullname, coalesce(data.author_fullname, 't2_unknown') AS creator_id "
    "FROM post_captures"
)

ACTIVE_FLAG_SQL = (
    f"WITH {POST_LOGS_CTE} SELECT author_fullname, author_fullname IS DISTINCT FROM 't2_unknown' AS is_active FROM post_logs"
)

PROJECT_RENAME_SQL = (
    f"WITH {POST_LOGS_CTE} SELECT author_fullname AS creator_id, author AS name, author_is_blocked AS is_blocked, "
    "snapshot_date FROM post_logs"
)

FILTER_DAY_SQL = f"WITH {POST_LOGS_CTE} SELECT * FROM post_logs WHERE snapshot_date = {_LATEST_DAY}"

FILTER_NULL_KEYS_SQL = (
    f"WITH {POST_FACT_CTE} SELECT * FROM fact_rows "
    "WHERE creator_id IS NULL OR subreddit_id IS NULL OR post_id IS NULL"
)

CONFORM_SCHEMA_SQL = f"WITH {PROCESSED_CTE} SELECT * EXCLUDE (date), date AS snapshot_date FROM processed"

DEDUP_ROWS_SQL = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

PARQUET_PARTITION_WRITE_SQL = DEDUP_ROWS_SQL

PARQUET_PARTITION_SCAN_SQL = f"WITH {PROCESSED_CTE} SELECT * EXCLUDE (date) FROM processed WHERE date = {_LATEST_DAY}"

STAGE_LOAD_SQL = PARQUET_PARTITION_SCAN_SQL

REPLACE_PARTITION_SQL = f"WITH {POST_LOGS_CTE} SELECT * FROM post_logs"

DISTINCT_STATES_SQL = (
    f"WITH {POST_LOGS_CTE} SELECT DISTINCT subreddit_id, subreddit, subreddit_subscribers, snapshot_date FROM post_logs"
)

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM post_captures"

COUNT_WHERE_SQL = "SELECT count(*) FILTER (WHERE data.author = '[deleted]') AS rows FROM post_captures"

LATEST_PER_KEY_SQL = f"""WITH {SUBREDDITS_SNAPSHOT_CTE}
SELECT subreddit_id, name, object_type_id, prefixed_name, type, num_subscribers, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY snapshot_date DESC, name DESC NULLS LAST,
    object_type_id DESC NULLS LAST, prefixed_name DESC NULLS LAST, type DESC NULLS LAST,
    num_subscribers DESC NULLS LAST) AS rn
  FROM subreddits_snapshot
) WHERE rn = 1"""

SURROGATE_KEY_SQL = (
    f"WITH {POST_FACT_CTE} SELECT *, row_number() OVER (PARTITION BY dt ORDER BY {_FACT_ORDER}) - 1 AS position "
    "FROM fact_rows"
)

SORT_ROWS_SQL = """SELECT capture_date, data.subreddit_id AS subreddit_id, count(*) AS count
FROM post_captures GROUP BY ALL ORDER BY capture_date ASC NULLS FIRST, subreddit_id ASC NULLS FIRST"""

PREVIEW_SQL = """SELECT source_file, capture_date, capture_hour, data.name AS name FROM post_captures
ORDER BY source_file, name ASC NULLS LAST, capture_hour LIMIT 5"""

OBJECT_TYPE_ID_SQL = """SELECT id, split_part(id, '_', 1) AS object_type_id FROM (
  SELECT data.name AS id FROM post_captures
  UNION SELECT data.author_fullname FROM post_captures
  UNION SELECT data.subreddit_id FROM post_captures
)"""

EPOCH_TO_TIMESTAMP_SQL = """SELECT created_utc,
  TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(created_utc AS BIGINT)) AS created_at_timestamp
FROM (SELECT DISTINCT data.created_utc AS created_utc FROM post_captures)"""

EPOCH_TO_DATE_SQL = """SELECT created_utc,
  CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(created_utc AS BIGINT)) AS DATE) AS created_at
FROM (SELECT DISTINCT data.created_utc AS created_utc FROM post_captures)"""

DATE_SPINE_SQL = f"WITH {_CAPTURE_DAYS} SELECT date FROM days"

DATE_TO_EPOCH_SQL = f"WITH {_CAPTURE_DAYS} SELECT date, CAST(epoch(date) AS DOUBLE) AS date_utc FROM days"

DATE_PARTS_SQL = (
    f"WITH {_CAPTURE_DAYS} SELECT date, CAST(day(date) AS BIGINT) AS day, CAST(month(date) AS BIGINT) AS month, "
    "CAST(year(date) AS BIGINT) AS year FROM days"
)

DATE_NAMES_SQL = f"WITH {_CAPTURE_DAYS} SELECT date, dayname(date) AS day_name, monthname(date) AS month_name FROM days"

WEEK_PARTS_SQL = (
    f"WITH {_CAPTURE_DAYS} SELECT date, CAST(weekofyear(date) AS BIGINT) AS week, "
    "CAST(isodow(date) - 1 AS BIGINT) AS weekday FROM days"
)

_STEMS = ["united_state", "united_kingdom", "canada", "australia", "germany"]

HOLIDAY_LOOKUP_SQL = (
    f"WITH {CALENDAR_CTE} SELECT CAST(to_timestamp(date_utc) AT TIME ZONE 'UTC' AS DATE) AS date, "
    + ", ".join(f"{s}_holidays" for s in _STEMS)
    + " FROM calendar"
)

HOLIDAY_FLAG_SQL = f"WITH {CALENDAR_CTE} SELECT date_utc, " + ", ".join(f"is_{s}_holiday" for s in _STEMS) + " FROM calendar"

CSV_SCAN_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM calendar"

SQL_TRANSFORM_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT f.subreddit_id, d.name, count(*) AS facts, CAST(sum(f.score) AS BIGINT) AS score
FROM post_fact f LEFT JOIN subreddits_d d ON f.subreddit_id = d.subreddit_id
WHERE f.dt = {_LATEST_DAY} GROUP BY f.subreddit_id, d.name"""

BACKFILL_RANGE_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT 'post_logs' AS table_name, snapshot_date AS day, count(*) AS rows FROM post_logs GROUP BY ALL
UNION ALL SELECT 'creators_snapshot', snapshot_date, count(*) FROM creators_snapshot GROUP BY ALL
UNION ALL SELECT 'posts_snapshot', snapshot_date, count(*) FROM posts_snapshot GROUP BY ALL
UNION ALL SELECT 'subreddits_snapshot', snapshot_date, count(*) FROM subreddits_snapshot GROUP BY ALL
UNION ALL SELECT 'post_fact', dt, count(*) FROM post_fact GROUP BY ALL
UNION ALL SELECT 'creators_d', NULL, count(*) FROM creators_d
UNION ALL SELECT 'posts_d', NULL, count(*) FROM posts_d
UNION ALL SELECT 'subreddits_d', NULL, count(*) FROM subreddits_d"""


def _profile_row(position: int, name: str, type_name: str) -> str:
    width = DECLARED_WIDTHS.get(name)
    longest = f"CAST(max(length({name})) AS INTEGER)" if type_name == "string" else "CAST(NULL AS INTEGER)"
    return (
        f"SELECT CAST({position} AS INTEGER) AS position, '{name}' AS column_name, '{type_name}' AS data_type, "
        f"CAST({width if width is not None else 'NULL'} AS INTEGER) AS declared_width, true AS nullable, "
        f"{longest} AS max_length, count(*) FILTER (WHERE {name} IS NULL) AS nulls FROM post_logs"
    )


COLUMN_PROFILE_SQL = f"WITH {POST_LOGS_CTE} " + "\nUNION ALL ".join(
    _profile_row(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(POST_LOGS.fields)
)
