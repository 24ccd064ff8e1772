"""Reference SQL (DuckDB dialect) for the quality checks, audits and profiles."""

from forum_warehouse.plans.calendar_sql import CALENDAR_CTE
from forum_warehouse.plans.model_sql import POST_FACT_CTE, _POST_REST, _latest

_LATEST_DAY = "(SELECT max(capture_date) FROM post_captures)"

WAREHOUSE_CTE = (
    POST_FACT_CTE.replace("post_logs AS (", "post_logs AS (", 1)
    + """,
creators_snapshot AS (
  SELECT DISTINCT author_fullname AS creator_id, split_part(author_fullname, '_', 1) AS object_type_id,
    author AS name, author_is_blocked AS is_blocked,
    author_fullname IS DISTINCT FROM 't2_unknown' AS is_active, snapshot_date
  FROM post_logs
),
posts_snapshot AS (
  SELECT DISTINCT name AS post_id, title, split_part(name, '_', 1) AS object_type_id, type, domain,
    url AS url_link, hide_score, no_follow, is_created_from_ads_ui, is_crosspostable,
    is_video, gilded, over_18, pinned, snapshot_date
  FROM post_logs
),
subreddits_snapshot AS (
  SELECT DISTINCT subreddit_id, subreddit AS name, split_part(subreddit_id, '_', 1) AS object_type_id,
    subreddit_name_prefixed AS prefixed_name, subreddit_type AS type,
    subreddit_subscribers AS num_subscribers, snapshot_date
  FROM post_logs
),
creators_d AS ("""
    + _latest("creators_snapshot", "creator_id", ["object_type_id", "name", "is_blocked", "is_active"])
    + """),
subreddits_d AS ("""
    + _latest(
        "subreddits_snapshot",
        "subreddit_id",
        ["name", "object_type_id", "prefixed_name", "type", "num_subscribers"],
    )
    + """),
posts_d AS ("""
    + _latest("posts_snapshot", "post_id", _POST_REST, f"WHERE snapshot_date = {_LATEST_DAY}")
    + ")"
)

WAREHOUSE_CHECKS_SQL = f"""WITH {WAREHOUSE_CTE},
checks AS (
  SELECT 'creators_snapshot_rows' AS check_name, 'creators_snapshot' AS table_name,
    (SELECT count(*) FROM creators_snapshot WHERE snapshot_date = {_LATEST_DAY}) AS observed, '>' AS operation, 0 AS expected
  UNION ALL SELECT 'posts_snapshot_rows', 'posts_snapshot',
    (SELECT count(*) FROM posts_snapshot WHERE snapshot_date = {_LATEST_DAY}), '>', 0
  UNION ALL SELECT 'subreddits_snapshot_rows', 'subreddits_snapshot',
    (SELECT count(*) FROM subreddits_snapshot WHERE snapshot_date = {_LATEST_DAY}), '>', 0
  UNION ALL SELECT 'creators_d_null_keys', 'creators_d', (SELECT count(*) FROM creators_d WHERE creator_id IS NULL), '=', 0
  UNION ALL SELECT 'posts_d_null_keys', 'posts_d', (SELECT count(*) FROM posts_d WHERE post_id IS NULL), '=', 0
  UNION ALL SELECT 'subreddits_d_null_keys', 'subreddits_d', (SELECT count(*) FROM subreddits_d WHERE subreddit_id IS NULL), '=', 0
  UNION ALL SELECT 'creators_d_rows', 'creators_d', (SELECT count(*) FROM creators_d), '>', 0
  UNION ALL SELECT 'posts_d_rows', 'posts_d', (SELECT count(*) FROM posts_d), '>', 0
  UNION ALL SELECT 'subreddits_d_rows', 'subreddits_d', (SELECT count(*) FROM subreddits_d), '>', 0
  UNION ALL SELECT 'post_fact_null_keys', 'post_fact',
    (SELECT count(*) FROM post_fact WHERE creator_id IS NULL OR subreddit_id IS NULL OR post_id IS NULL), '=', 0
  UNION ALL SELECT 'post_fact_rows', 'post_fact', (SELECT count(*) FROM post_fact WHERE dt = {_LATEST_DAY}), '>', 0
)
SELECT check_name, table_name, CAST(observed AS BIGINT) AS observed, operation, CAST(expected AS BIGINT) AS expected,
  CASE WHEN (operation = '>' AND observed > expected) OR (operation = '=' AND observed = expected)
    OR (operation = '<' AND observed < expected) THEN 'pass' ELSE 'fail' END AS status
FROM checks"""

_DATES_CTE = (
    CALENDAR_CTE
    + """,
dwr_dates AS (
  SELECT CAST(to_timestamp(date_utc) AT TIME ZONE 'UTC' AS DATE) AS date, * EXCLUDE (date_utc) FROM calendar
)"""
)

STAR_JOIN_SQL = f"""WITH {WAREHOUSE_CTE},
{_DATES_CTE}
SELECT f.event_id, f.dt, f.score, c.name AS creator_name, c.is_blocked, c.is_active,
  s.name AS subreddit_name, s.num_subscribers, s.type AS subreddit_type,
  p.title, p.domain, p.over_18, d.day_name, d.is_united_state_holiday
FROM post_fact f
LEFT JOIN creators_d c ON f.creator_id = c.creator_id
LEFT JOIN subreddits_d s ON f.subreddit_id = s.subreddit_id
LEFT JOIN posts_d p ON f.post_id = p.post_id
LEFT JOIN dwr_dates d ON f.created_at = d.date"""

ORPHAN_AUDIT_SQL = f"""WITH {WAREHOUSE_CTE},
{_DATES_CTE}
SELECT 'creator_id' AS fk, count(*) FILTER (WHERE creator_id IS NULL OR creator_id NOT IN (SELECT creator_id FROM creators_d WHERE creator_id IS NOT NULL)) AS orphans FROM post_fact
UNION ALL SELECT 'subreddit_id', count(*) FILTER (WHERE subreddit_id IS NULL OR subreddit_id NOT IN (SELECT subreddit_id FROM subreddits_d WHERE subreddit_id IS NOT NULL)) FROM post_fact
UNION ALL SELECT 'post_id', count(*) FILTER (WHERE post_id IS NULL OR post_id NOT IN (SELECT post_id FROM posts_d WHERE post_id IS NOT NULL)) FROM post_fact
UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL OR created_at NOT IN (SELECT date FROM dwr_dates)) FROM post_fact"""

TABLE_PARTITION_CHECK_SQL = """SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS ds,
  strftime(CAST(d AS DATE), '%Y-%m-%d') IN (SELECT DISTINCT capture_date FROM post_captures) AS found
FROM generate_series(TIMESTAMP '2022-11-30', TIMESTAMP '2022-12-15', INTERVAL 1 DAY) t(d)"""

TABLE_INVENTORY_SQL = """SELECT 'post_captures' AS table_name, count(*) AS rows, 5 AS columns FROM post_captures
UNION ALL SELECT 'listing_responses', count(*), 5 FROM listing_responses
UNION ALL SELECT 'landing_files', count(*), 3 FROM landing_files
UNION ALL SELECT 'watch_list', count(*), 3 FROM watch_list
UNION ALL SELECT 'holiday_rules', count(*), 12 FROM holiday_rules
UNION ALL SELECT 'quality_checks', count(*), 5 FROM quality_checks"""

COUNT_ROWS_BY_SQL = "SELECT capture_date, count(*) AS rows FROM post_captures GROUP BY capture_date ORDER BY capture_date"

PREVIEW_ROWS_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT * FROM creators_d ORDER BY creator_id LIMIT 5"""

CONSTRAINT_AUDIT_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT 'creators_snapshot' AS table_name, 'creator_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE creator_id IS NULL) AS breaches FROM creators_snapshot
UNION ALL SELECT 'creators_snapshot', 'object_type_id', 'not_null', count(*) FILTER (WHERE object_type_id IS NULL) FROM creators_snapshot
UNION ALL SELECT 'creators_snapshot', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM creators_snapshot
UNION ALL SELECT 'creators_snapshot', 'is_blocked', 'not_null', count(*) FILTER (WHERE is_blocked IS NULL) FROM creators_snapshot
UNION ALL SELECT 'creators_snapshot', 'is_active', 'not_null', count(*) FILTER (WHERE is_active IS NULL) FROM creators_snapshot
UNION ALL SELECT 'posts_snapshot', 'post_id', 'not_null', count(*) FILTER (WHERE post_id IS NULL) FROM posts_snapshot
UNION ALL SELECT 'subreddits_snapshot', 'subreddit_id', 'not_null', count(*) FILTER (WHERE subreddit_id IS NULL) FROM subreddits_snapshot
UNION ALL SELECT 'post_fact', 'creator_id', 'not_null', count(*) FILTER (WHERE creator_id IS NULL) FROM post_fact
UNION ALL SELECT 'post_fact', 'subreddit_id', 'not_null', count(*) FILTER (WHERE subreddit_id IS NULL) FROM post_fact
UNION ALL SELECT 'post_fact', 'post_id', 'not_null', count(*) FILTER (WHERE post_id IS NULL) FROM post_fact
UNION ALL SELECT 'post_fact', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM post_fact
UNION ALL SELECT 'post_fact', 'dt', 'not_null', count(*) FILTER (WHERE dt IS NULL) FROM post_fact
UNION ALL SELECT 'post_logs', 'title', 'width_500', count(*) FILTER (WHERE strlen(title) > 500) FROM post_logs
UNION ALL SELECT 'post_logs', 'url', 'width_2500', count(*) FILTER (WHERE strlen(url) > 2500) FROM post_logs
UNION ALL SELECT 'posts_d', 'title', 'width_500', count(*) FILTER (WHERE strlen(title) > 500) FROM posts_d
UNION ALL SELECT 'posts_d', 'url_link', 'width_2500', count(*) FILTER (WHERE strlen(url_link) > 2500) FROM posts_d
UNION ALL SELECT 'creators_d', 'creator_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM creators_d WHERE creator_id IS NOT NULL GROUP BY creator_id)
UNION ALL SELECT 'posts_d', 'post_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM posts_d WHERE post_id IS NOT NULL GROUP BY post_id)
UNION ALL SELECT 'subreddits_d', 'subreddit_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM subreddits_d WHERE subreddit_id IS NOT NULL GROUP BY subreddit_id)
UNION ALL SELECT 'post_fact', 'event_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM post_fact WHERE event_id IS NOT NULL GROUP BY event_id)"""
