"""Reference SQL (DuckDB dialect) for the daily feed of dimension changes.

It builds every run day's whole dimension and compares it with the one of the run day before.
"""

from forum_warehouse.plans.model_sql import CREATORS_SNAPSHOT_CTE, POST_LOGS_CTE, POSTS_SNAPSHOT_CTE, SUBREDDITS_SNAPSHOT_CTE
from forum_warehouse.schemas import CREATORS_DIM, POSTS_DIM, SUBREDDITS_DIM


def _changes(table: str, snapshot: str, schema, seen: str) -> str:
    key, *rest = schema.fieldNames()
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    differing = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in rest)
    states = f"""SELECT * FROM (
    SELECT s.*, d.day, d.n, row_number() OVER (PARTITION BY d.n, {key} ORDER BY snapshot_date DESC, {order}) AS place
    FROM {snapshot} s JOIN run_days d ON {seen}
  ) WHERE place = 1"""
    return f"""SELECT coalesce(n.day, d.day) AS day, '{table}' AS table_name, coalesce(n.{key}, o.{key}) AS entity_id,
    CASE WHEN o.n IS NULL THEN 'insert' WHEN n.n IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN o.n IS NULL OR n.n IS NULL THEN [] ELSE list_filter([{differing}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM ({states}) n FULL JOIN ({states}) o ON n.n = o.n + 1 AND n.{key} IS NOT DISTINCT FROM o.{key}
  LEFT JOIN run_days d ON d.n = o.n + 1
  WHERE coalesce(n.day, d.day) IS NOT NULL"""


DIMENSION_CHANGE_FEED_SQL = f"""WITH {CREATORS_SNAPSHOT_CTE},
{SUBREDDITS_SNAPSHOT_CTE.removeprefix(POST_LOGS_CTE + ",")},
{POSTS_SNAPSHOT_CTE.removeprefix(POST_LOGS_CTE + ",")},
run_days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT capture_date AS day FROM post_captures)),
changes AS (
  {_changes("creators_d", "creators_snapshot", CREATORS_DIM, "s.snapshot_date <= d.day")}
  UNION ALL
  {_changes("subreddits_d", "subreddits_snapshot", SUBREDDITS_DIM, "s.snapshot_date <= d.day")}
  UNION ALL
  {_changes("posts_d", "posts_snapshot", POSTS_DIM, "s.snapshot_date = d.day")}
)
SELECT * FROM changes WHERE change <> 'update' OR len(changed_columns) > 0"""
