"""Reference SQL (DuckDB dialect) for the audits of capture files."""

from forum_warehouse.plans.model_sql import LEAF_SELECT
from forum_warehouse.schemas import OBSERVATION
from forum_warehouse.sources.landing import CAPTURE_KEY_PATTERN

_P = CAPTURE_KEY_PATTERN.replace("'", "''")

CAPTURE_RECONCILIATION_SQL = f"""WITH listed AS (
  SELECT path, size_bytes FROM landing_files WHERE regexp_full_match(path, '{_P}')
),
loaded AS (SELECT source_file AS path, count(*) AS n FROM post_captures GROUP BY 1)
SELECT coalesce(listed.path, loaded.path) AS path, size_bytes, coalesce(n, 0) AS loaded_rows,
  CASE WHEN listed.path IS NULL THEN 'unlisted' WHEN n > 0 THEN 'loaded' WHEN size_bytes = 2 THEN 'empty' ELSE 'missing' END AS status
FROM listed FULL JOIN loaded ON listed.path = loaded.path"""

_DECLARED = ", ".join(f"('{f.name}')" for f in OBSERVATION.fields)

CAPTURE_SCHEMA_DRIFT_SQL = f"""WITH posts AS (
  SELECT regexp_extract(path, '{_P}', 1) AS capture_date, unnest(from_json(content, '["json"]')) AS post
  FROM capture_files WHERE regexp_full_match(path, '{_P}') AND json_valid(content) AND json_type(content) = 'ARRAY'
),
data AS (SELECT capture_date, post -> '$.data' AS d FROM posts WHERE json_type(post, '$.data') = 'OBJECT'),
entries AS (
  SELECT capture_date, field, json_type(d, '$."' || field || '"') AS t
  FROM (SELECT capture_date, d, unnest(json_keys(d)) AS field FROM data)
),
typed AS (
  SELECT capture_date, field, CASE WHEN t = 'NULL' THEN NULL WHEN t = 'VARCHAR' THEN 'string'
    WHEN t IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(t) ELSE 'number' END AS type
  FROM entries
),
counts AS (
  SELECT capture_date, field, count(*) AS present, count(type) AS filled,
    list_sort(coalesce(list(DISTINCT type) FILTER (WHERE type IS NOT NULL), [])) AS types
  FROM typed GROUP BY ALL
),
days AS (SELECT capture_date, count(*) AS posts FROM data GROUP BY 1),
declared(field) AS (VALUES {_DECLARED}),
fields AS (SELECT field FROM declared UNION SELECT field FROM counts)
SELECT days.capture_date, fields.field, fields.field IN (SELECT field FROM declared) AS declared,
  coalesce(filled, 0) AS filled, coalesce(present - filled, 0) AS nulls, posts - coalesce(present, 0) AS absent,
  coalesce(types, []) AS types
FROM days CROSS JOIN fields LEFT JOIN counts ON counts.capture_date = days.capture_date AND counts.field = fields.field"""

LATE_DAY_REBUILD_SQL = f"""WITH marked AS (
  SELECT *, epoch_us(arrived_at) <= (epoch(CAST(capture_date AS DATE)) + 39 * 3600) * 1000000 AS seen FROM post_captures
),
late AS (SELECT capture_date, count(DISTINCT source_file) AS late_files FROM marked WHERE NOT seen GROUP BY 1),
flat AS (SELECT DISTINCT {LEAF_SELECT}, capture_date, seen FROM marked),
now AS (SELECT capture_date, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (seen) FROM flat) GROUP BY 1),
run AS (SELECT capture_date, count(*) AS n FROM flat WHERE seen GROUP BY 1)
SELECT capture_date, late_files, coalesce(run.n, 0) AS rows_at_run, now.n AS rows_now
FROM late JOIN now USING (capture_date) LEFT JOIN run USING (capture_date)"""
