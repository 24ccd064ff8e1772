"""Reference SQL (DuckDB dialect) for the landing-area reports."""

from forum_warehouse.sources.landing import CAPTURE_KEY_PATTERN

_P = CAPTURE_KEY_PATTERN.replace("'", "''")

FILE_READINESS_CHECK_SQL = f"""WITH days AS (
  SELECT CAST(d AS DATE) AS ds
  FROM generate_series(TIMESTAMP '2022-11-30', TIMESTAMP '2022-12-15', INTERVAL 1 DAY) t(d)
),
k AS (
  SELECT regexp_extract(path, '{_P}', 1) AS kd, size_bytes FROM landing_files
  WHERE regexp_full_match(path, '{_P}')
),
a AS (SELECT kd, count(*) AS files, sum(size_bytes) AS bytes FROM k GROUP BY kd)
SELECT ds, coalesce(files, 0) > 0 AS found, CAST(coalesce(files, 0) AS BIGINT) AS files,
  CAST(coalesce(bytes, 0) AS BIGINT) AS bytes
FROM days LEFT JOIN a ON strftime(ds, '%Y-%m-%d') = kd"""

LATE_FILE_REPORT_SQL = f"""WITH k AS (
  SELECT path, modified_at, regexp_extract(path, '{_P}', 1) AS d, regexp_extract(path, '{_P}', 2) AS h
  FROM landing_files WHERE regexp_full_match(path, '{_P}')
),
e AS (
  SELECT path, CAST(d AS DATE) AS capture_date,
    CASE WHEN h <> '' THEN CAST(h AS INTEGER) END AS capture_hour, modified_at
  FROM k WHERE try_cast(d AS DATE) IS NOT NULL
),
f AS (
  SELECT *, epoch_us(modified_at)
    - (CAST(epoch(capture_date) AS BIGINT) + coalesce((capture_hour + 1) * 3600, 86400)) * 1000000 AS late_us
  FROM e
)
SELECT path, capture_date, capture_hour, CAST(floor(late_us / 60000000) AS BIGINT) AS minutes_late
FROM f WHERE late_us > 3600000000"""

LISTING_SELECT_SQL = """SELECT r.community, r.listing_type, r.capture_date, r.capture_hour,
  CASE WHEN json_valid(r.body) THEN CAST(json_array_length(r.body, '$.data.children') AS BIGINT) END AS children,
  CASE WHEN json_valid(r.body) THEN CAST(least(json_array_length(r.body, '$.data.children'), 200) AS BIGINT) END AS kept
FROM listing_responses r
WHERE (r.community, r.listing_type) IN (SELECT community, listing_type FROM watch_list)"""

LISTING_OVERLAP_SQL = """WITH r AS (SELECT * FROM listing_responses WHERE listing_type IN ('hot', 'new')),
groups AS (SELECT DISTINCT community, capture_date, capture_hour FROM r),
names AS (
  SELECT community, capture_date, capture_hour, listing_type,
    unnest(json_extract_string(body, '$.data.children[*].data.name')) AS name
  FROM r WHERE json_valid(body)
),
per AS (
  SELECT community, capture_date, capture_hour, name,
    max(CASE WHEN listing_type = 'hot' THEN 1 ELSE 0 END) AS h,
    max(CASE WHEN listing_type = 'new' THEN 1 ELSE 0 END) AS n
  FROM names WHERE name IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT community, capture_date, capture_hour, sum(h) AS hot_posts, sum(n) AS new_posts,
    sum(h * n) AS both_posts, count(*) AS either
  FROM per GROUP BY ALL
)
SELECT g.community, g.capture_date, g.capture_hour,
  CAST(coalesce(hot_posts, 0) AS BIGINT) AS hot_posts, CAST(coalesce(new_posts, 0) AS BIGINT) AS new_posts,
  CAST(coalesce(both_posts, 0) AS BIGINT) AS "both",
  CASE WHEN coalesce(either, 0) > 0 THEN both_posts / either END AS jaccard
FROM groups g LEFT JOIN c USING (community, capture_date, capture_hour)"""

LISTING_RANK_MOVES_SQL = """WITH r AS (
  SELECT community, CAST(capture_date AS DATE) + to_hours(capture_hour) AS hour, body FROM hourly_listings
  WHERE listing_type = 'hot' AND json_valid(body) AND json_type(body, '$.data.children') = 'ARRAY'
),
answered AS (SELECT DISTINCT community, hour FROM r),
compared AS (
  SELECT a.community, a.hour FROM answered a JOIN answered b ON a.community = b.community AND a.hour = b.hour + INTERVAL 1 HOUR
),
c AS (
  SELECT community, hour, unnest(from_json(body -> '$.data.children', '["json"]')) AS child,
    generate_subscripts(from_json(body -> '$.data.children', '["json"]'), 1) AS place
  FROM r
),
stood AS (
  SELECT community, hour, child ->> '$.data.name' AS post_id, CAST(min(place) AS INTEGER) AS position
  FROM c WHERE child ->> '$.data.name' IS NOT NULL GROUP BY ALL
),
now AS (SELECT s.* FROM stood s SEMI JOIN compared c ON s.community = c.community AND s.hour = c.hour),
before AS (
  SELECT s.community, c.hour, s.post_id, s.position FROM stood s
  JOIN compared c ON s.community = c.community AND s.hour + INTERVAL 1 HOUR = c.hour
)
SELECT community, strftime(hour, '%Y-%m-%d') AS capture_date, CAST(hour(hour) AS INTEGER) AS capture_hour, post_id,
  now.position, before.position AS previous_position, before.position - now.position AS move
FROM now FULL JOIN before USING (community, hour, post_id)"""
