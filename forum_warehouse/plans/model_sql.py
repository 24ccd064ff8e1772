"""Reference SQL (DuckDB dialect) stating what the ingest and model builders return.

Each constant is a complete query over the input tables by name; tests run it
in DuckDB and compare the rows with the Spark builders.
"""

from forum_warehouse.schemas import LEAF_PATHS

LEAF_SELECT = ",\n    ".join(f"data.{path} AS {name}" for path, name in LEAF_PATHS)
_LOG_SELECT = ", ".join(
    "coalesce(author_fullname, 't2_unknown') AS author_fullname" if name == "author_fullname" else name
    for _, name in LEAF_PATHS
)

PROCESSED_CTE = f"""processed AS (
  SELECT DISTINCT
    {LEAF_SELECT},
    capture_date AS date
  FROM post_captures
)"""

POST_LOGS_CTE = (
    PROCESSED_CTE
    + f""",
post_logs AS (
  SELECT {_LOG_SELECT}, date AS snapshot_date FROM processed
)"""
)

PROCESS_CAPTURES_DAY_SQL = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

LOAD_POST_LOGS_SQL = f"WITH {POST_LOGS_CTE} SELECT * FROM post_logs"

CREATORS_SNAPSHOT_CTE = (
    POST_LOGS_CTE
    + """,
creators_snapshot AS (
  SELECT DISTINCT
    author_fullname AS creator_id,
    split_part(author_fullname, '_', 1) AS object_type_id,
    author AS name,
    author_is_blocked AS is_blocked,
    author_fullname IS DISTINCT FROM 't2_unknown' AS is_active,
    snapshot_date
  FROM post_logs
)"""
)

POSTS_SNAPSHOT_CTE = (
    POST_LOGS_CTE
    + """,
posts_snapshot AS (
  SELECT DISTINCT
    name AS post_id, title, split_part(name, '_', 1) AS object_type_id, type, domain,
    url AS url_link, hide_score, no_follow, is_created_from_ads_ui, is_crosspostable,
    is_video, gilded, over_18, pinned, snapshot_date
  FROM post_logs
)"""
)

SUBREDDITS_SNAPSHOT_CTE = (
    POST_LOGS_CTE
    + """,
subreddits_snapshot AS (
  SELECT DISTINCT
    subreddit_id, subreddit AS name, split_part(subreddit_id, '_', 1) AS object_type_id,
    subreddit_name_prefixed AS prefixed_name, subreddit_type AS type,
    subreddit_subscribers AS num_subscribers, snapshot_date
  FROM post_logs
)"""
)

CREATORS_SNAPSHOT_SQL = f"WITH {CREATORS_SNAPSHOT_CTE} SELECT * FROM creators_snapshot"
POSTS_SNAPSHOT_SQL = f"WITH {POSTS_SNAPSHOT_CTE} SELECT * FROM posts_snapshot"
SUBREDDITS_SNAPSHOT_SQL = f"WITH {SUBREDDITS_SNAPSHOT_CTE} SELECT * FROM subreddits_snapshot"


def _latest(table: str, key: str, rest: list[str], where: str = "") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    cols = ", ".join([key] + rest)
    return f"""SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY snapshot_date DESC, {order}) AS rn
  FROM {table} {where}
) WHERE rn = 1"""


CREATORS_DIM_SQL = f"WITH {CREATORS_SNAPSHOT_CTE} " + _latest(
    "creators_snapshot", "creator_id", ["object_type_id", "name", "is_blocked", "is_active"]
)
SUBREDDITS_DIM_SQL = f"WITH {SUBREDDITS_SNAPSHOT_CTE} " + _latest(
    "subreddits_snapshot", "subreddit_id", ["name", "object_type_id", "prefixed_name", "type", "num_subscribers"]
)
_POST_REST = [
    "title", "object_type_id", "type", "domain", "url_link", "hide_score", "no_follow",
    "is_created_from_ads_ui", "is_crosspostable", "is_video", "gilded", "over_18", "pinned",
]
POSTS_DIM_HISTORY_SQL = f"WITH {POSTS_SNAPSHOT_CTE} " + _latest("posts_snapshot", "post_id", _POST_REST)
POSTS_DIM_SQL = f"WITH {POSTS_SNAPSHOT_CTE} " + _latest(
    "posts_snapshot",
    "post_id",
    _POST_REST,
    "WHERE snapshot_date = (SELECT max(capture_date) FROM post_captures)",
)

POST_FACT_CTE = (
    POST_LOGS_CTE
    + """,
fact_rows AS (
  SELECT
    author_fullname AS creator_id, subreddit_id, name AS post_id,
    CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(created_utc AS BIGINT)) AS DATE) AS created_at,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(created_utc AS BIGINT)) AS created_at_timestamp,
    num_comments, num_crossposts, score, total_awards_received, ups, upvote_ratio,
    snapshot_date AS dt
  FROM post_logs
),
post_fact AS (
  SELECT
    CAST(date_diff('day', DATE '1970-01-01', CAST(dt AS DATE)) AS BIGINT) * 10000000000
      + row_number() OVER (
          PARTITION BY dt ORDER BY subreddit_id ASC NULLS LAST, creator_id ASC NULLS LAST,
          post_id ASC NULLS LAST, created_at ASC NULLS LAST, created_at_timestamp ASC NULLS LAST,
          num_comments ASC NULLS LAST, num_crossposts ASC NULLS LAST, score ASC NULLS LAST,
          total_awards_received ASC NULLS LAST, ups ASC NULLS LAST, upvote_ratio ASC NULLS LAST
        ) - 1 AS event_id,
    creator_id, subreddit_id, post_id, created_at, created_at_timestamp, num_comments,
    num_crossposts, score, total_awards_received, ups, upvote_ratio, dt
  FROM fact_rows
)"""
)

POST_FACT_SQL = f"WITH {POST_FACT_CTE} SELECT * FROM post_fact"
