"""Reference SQL (DuckDB dialect) stating what the engagement analytics return."""

from forum_warehouse.plans.model_sql import (
    CREATORS_SNAPSHOT_CTE,
    POST_FACT_CTE,
    PROCESSED_CTE,
    SUBREDDITS_SNAPSHOT_CTE,
)

_OBS = """obs AS (
  SELECT capture_date, capture_hour, source_file,
    data.name AS name, data.subreddit_id AS subreddit_id, data.author_fullname AS author_fullname,
    data.score AS score, data.num_comments AS num_comments, data.created_utc AS created_utc,
    data.title AS title, data.domain AS domain, data.is_video AS is_video, data.over_18 AS over_18,
    data.gilded AS gilded, data.url AS url, data.media.type AS media_type,
    epoch(CAST(capture_date AS DATE)) + capture_hour * 3600 AS t
  FROM post_captures
  WHERE data IS NOT NULL AND data.name IS NOT NULL AND data.subreddit_id IS NOT NULL
)"""

FINAL_CTE = (
    _OBS
    + """,
final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name ORDER BY capture_date DESC, capture_hour DESC, score DESC NULLS LAST,
      num_comments DESC NULLS LAST, subreddit_id DESC NULLS LAST, author_fullname DESC NULLS LAST,
      domain DESC NULLS LAST, is_video DESC NULLS LAST, over_18 DESC NULLS LAST, gilded DESC NULLS LAST,
      media_type DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM obs
  ) WHERE rn = 1
)"""
)

TRENDING_COMMUNITIES_SQL = """WITH closing AS (
  SELECT subreddit_id, capture_date, subscribers FROM (
    SELECT data.subreddit_id AS subreddit_id, capture_date, data.subreddit_subscribers AS subscribers,
      row_number() OVER (PARTITION BY data.subreddit_id, capture_date
                         ORDER BY capture_hour DESC, data.subreddit_subscribers DESC) AS rn
    FROM post_captures
    WHERE data.subreddit_id IS NOT NULL AND data.subreddit_subscribers IS NOT NULL
  ) WHERE rn = 1
),
pairs AS (
  SELECT c.capture_date, c.subreddit_id, c.subscribers, c.subscribers - p.subscribers AS growth,
    CAST(c.subscribers - p.subscribers AS DOUBLE) / NULLIF(CAST(p.subscribers AS DOUBLE), 0) * 100 AS growth_pct
  FROM closing c JOIN closing p
    ON c.subreddit_id = p.subreddit_id AND CAST(c.capture_date AS DATE) = CAST(p.capture_date AS DATE) + 1
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY capture_date ORDER BY growth_pct DESC NULLS LAST) AS INTEGER) AS rank
FROM pairs"""

COMMUNITY_DAILY_ENGAGEMENT_SQL = f"""WITH {_OBS},
readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_date, subreddit_id, name
      ORDER BY capture_hour DESC, score DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
    FROM obs
  ) WHERE rn = 1
),
agg AS (
  SELECT capture_date, subreddit_id, count(DISTINCT name) AS posts,
    count(DISTINCT author_fullname) AS creators, count(*) AS captures
  FROM obs GROUP BY capture_date, subreddit_id
),
sums AS (
  SELECT capture_date, subreddit_id, CAST(sum(score) AS BIGINT) AS score,
    CAST(sum(num_comments) AS BIGINT) AS comments
  FROM readings GROUP BY capture_date, subreddit_id
)
SELECT a.capture_date, a.subreddit_id, a.posts, a.creators, s.score, s.comments, a.captures
FROM agg a JOIN sums s USING (capture_date, subreddit_id)"""

TOP_POSTS_PER_COMMUNITY_SQL = f"""WITH {FINAL_CTE}
SELECT subreddit_id, CAST(rank AS INTEGER) AS rank, post_id, title, score, num_comments FROM (
  SELECT subreddit_id, name AS post_id, title, score, num_comments,
    row_number() OVER (PARTITION BY subreddit_id ORDER BY score DESC NULLS LAST, name ASC) AS rank
  FROM final
) WHERE rank <= 10"""

HOUR_READINGS_CTE = """hour_obs AS (
  SELECT data.name AS name, capture_date, capture_hour, data.score AS score, data.num_comments AS num_comments
  FROM post_captures WHERE data IS NOT NULL AND data.name IS NOT NULL
),
readings AS (
  SELECT name AS post_id, capture_date, capture_hour, score, num_comments,
    epoch(CAST(capture_date AS DATE)) + capture_hour * 3600 AS t
  FROM (
    SELECT *, row_number() OVER (PARTITION BY name, capture_date, capture_hour
      ORDER BY score DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
    FROM hour_obs
  ) WHERE rn = 1
)"""

POST_SCORE_TRAJECTORY_SQL = f"""WITH {HOUR_READINGS_CTE}
SELECT post_id, capture_date, capture_hour, score, num_comments,
  score - lag(score) OVER w AS score_delta,
  num_comments - lag(num_comments) OVER w AS comments_delta,
  CAST((t - lag(t) OVER w) / 3600 AS INTEGER) AS hours_since_prev
FROM readings
WINDOW w AS (PARTITION BY post_id ORDER BY capture_date, capture_hour)"""

POST_VELOCITY_SQL = """WITH obs AS (
  SELECT data.name AS name, data.score AS score, data.created_utc AS created_utc,
    epoch(CAST(capture_date AS DATE)) + capture_hour * 3600 AS t
  FROM post_captures
  WHERE data IS NOT NULL AND data.name IS NOT NULL AND data.created_utc IS NOT NULL
),
c AS (SELECT *, min(created_utc) OVER (PARTITION BY name) AS created FROM obs),
w AS (
  SELECT name, created, t, max(score) AS score FROM c
  WHERE t >= created AND t <= created + 86400 GROUP BY name, created, t
),
e AS (
  SELECT name, created, min(t) AS ft, max(t) AS lt,
    first(score ORDER BY t ASC) AS fs, first(score ORDER BY t DESC) AS ls
  FROM w GROUP BY name, created
)
SELECT name AS post_id, (ft - created) / 3600.0 AS first_hours, (lt - created) / 3600.0 AS last_hours,
  ls - fs AS score_gain,
  CASE WHEN lt <> ft THEN (ls - fs) / ((lt - created) / 3600.0 - (ft - created) / 3600.0) END AS velocity
FROM e"""

CREATOR_LEADERBOARD_SQL = f"""WITH {FINAL_CTE},
per AS (SELECT coalesce(author_fullname, 't2_unknown') AS creator_id, subreddit_id, score FROM final)
SELECT creator_id, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score, max(score) AS best_score,
  count(DISTINCT subreddit_id) AS communities,
  CAST(rank() OVER (ORDER BY sum(score) DESC NULLS LAST) AS INTEGER) AS rank
FROM per GROUP BY creator_id"""

DOMAIN_SHARE_SQL = f"""WITH {FINAL_CTE},
counts AS (SELECT subreddit_id, domain, count(*) AS posts FROM final GROUP BY subreddit_id, domain)
SELECT subreddit_id, domain, posts, posts / sum(posts) OVER (PARTITION BY subreddit_id) AS share,
  CAST(row_number() OVER (PARTITION BY subreddit_id ORDER BY posts DESC, domain ASC NULLS LAST) AS INTEGER) AS rank
FROM counts"""

COMMUNITY_CONTENT_MIX_SQL = f"""WITH {FINAL_CTE}
SELECT subreddit_id, count(*) AS posts,
  avg(CASE WHEN is_video THEN 1.0 ELSE 0.0 END)::DOUBLE AS video_share,
  avg(CASE WHEN over_18 THEN 1.0 ELSE 0.0 END)::DOUBLE AS adult_share,
  avg(CASE WHEN starts_with(domain, 'self.') THEN 1.0 ELSE 0.0 END)::DOUBLE AS self_share,
  avg(CASE WHEN media_type IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS media_share,
  avg(CASE WHEN gilded >= 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS gilded_share
FROM final GROUP BY subreddit_id"""

WEEKDAY_HOUR_ACTIVITY_SQL = """WITH created AS (
  SELECT data.name AS name, min(data.created_utc) AS c FROM post_captures
  WHERE data.name IS NOT NULL AND data.created_utc IS NOT NULL GROUP BY data.name
),
cs AS (SELECT CAST(c AS BIGINT) AS s FROM created),
cw AS (
  SELECT CAST(((floor(s / 86400) + 3) % 7 + 7) % 7 AS INTEGER) AS weekday,
    CAST(floor(((s % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour, count(*) AS created_posts
  FROM cs GROUP BY ALL
),
cap AS (
  SELECT CAST(isodow(CAST(capture_date AS DATE)) - 1 AS INTEGER) AS weekday, capture_hour AS hour,
    count(*) AS captures
  FROM post_captures GROUP BY ALL
),
grid AS (SELECT CAST(i // 24 AS INTEGER) AS weekday, CAST(i % 24 AS INTEGER) AS hour FROM range(168) t(i))
SELECT g.weekday, g.hour, CAST(coalesce(cw.created_posts, 0) AS BIGINT) AS created_posts,
  CAST(coalesce(cap.captures, 0) AS BIGINT) AS captures
FROM grid g LEFT JOIN cw USING (weekday, hour) LEFT JOIN cap USING (weekday, hour)"""

CAPTURE_DUPLICATE_REPORT_SQL = f"""WITH {PROCESSED_CTE},
raw AS (
  SELECT capture_date, count(*) AS raw_rows, count(*) FILTER (WHERE data IS NULL) AS null_data_rows,
    count(DISTINCT source_file) AS files
  FROM post_captures GROUP BY capture_date
),
d AS (SELECT date AS capture_date, count(*) AS distinct_rows FROM processed GROUP BY date)
SELECT capture_date, raw_rows, distinct_rows, raw_rows - distinct_rows AS duplicate_rows, null_data_rows, files
FROM raw JOIN d USING (capture_date)"""

CAPTURE_COVERAGE_SQL = """WITH days AS (SELECT DISTINCT capture_date FROM post_captures),
comms AS (SELECT DISTINCT community FROM watch_list),
seen AS (
  SELECT capture_date, data.subreddit AS community, count(DISTINCT capture_hour) AS hours
  FROM post_captures WHERE data.subreddit IS NOT NULL GROUP BY ALL
)
SELECT d.capture_date, c.community, CAST(coalesce(s.hours, 0) AS INTEGER) AS hours,
  CAST(24 - coalesce(s.hours, 0) AS INTEGER) AS missing
FROM days d CROSS JOIN comms c
LEFT JOIN seen s ON s.capture_date = d.capture_date AND s.community = c.community"""

CAPTURE_LATENCY_SQL = """WITH obs AS (
  SELECT data.name AS name, data.subreddit_id AS subreddit_id, data.created_utc AS created_utc,
    epoch(CAST(capture_date AS DATE)) + capture_hour * 3600 AS t
  FROM post_captures
  WHERE data IS NOT NULL AND data.name IS NOT NULL AND data.subreddit_id IS NOT NULL
    AND data.created_utc IS NOT NULL
),
per AS (
  SELECT name, min(created_utc) AS created, min(t) AS first_t,
    first(subreddit_id ORDER BY t ASC, subreddit_id ASC) AS subreddit_id
  FROM obs GROUP BY name
)
SELECT subreddit_id, count(*) AS posts, avg((first_t - created) / 3600.0) AS avg_latency_hours,
  max((first_t - created) / 3600.0) AS max_latency_hours,
  count(*) FILTER (WHERE created < 1669852800) AS prior_posts
FROM per GROUP BY subreddit_id"""

RAW_CAPTURE_QUARANTINE_SQL = """SELECT source_file, capture_date, capture_hour, post_id, reasons FROM (
  SELECT source_file, capture_date, capture_hour, data.name AS post_id,
    list_filter([
      CASE WHEN data IS NULL THEN 'no_data' END,
      CASE WHEN data IS NOT NULL AND data.name IS NULL THEN 'no_post_id' END,
      CASE WHEN data IS NOT NULL AND data.subreddit_id IS NULL THEN 'no_community_id' END,
      CASE WHEN data IS NOT NULL AND data.created_utc IS NULL THEN 'no_created' END,
      CASE WHEN data IS NOT NULL AND strlen(data.title) > 500 THEN 'title_width' END,
      CASE WHEN data IS NOT NULL AND strlen(data.url) > 2500 THEN 'url_width' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM post_captures
) WHERE len(reasons) > 0"""

CREATOR_BLOCK_CHANGES_SQL = f"""WITH {CREATORS_SNAPSHOT_CTE},
per_day AS (
  SELECT creator_id, snapshot_date AS day,
    coalesce(list_sort(list_distinct(list(is_blocked) FILTER (WHERE is_blocked IS NOT NULL))), []::BOOLEAN[]) AS current
  FROM creators_snapshot GROUP BY creator_id, snapshot_date
),
w AS (SELECT *, lag(current) OVER (PARTITION BY creator_id ORDER BY day) AS previous FROM per_day)
SELECT creator_id, day, previous, current FROM w
WHERE len(current) = 2 OR (previous IS NOT NULL AND previous <> current)"""

DAILY_ENGAGEMENT_ROLLUP_SQL = f"""WITH {POST_FACT_CTE},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, post_id
      ORDER BY score DESC NULLS LAST, num_comments DESC NULLS LAST, event_id DESC) AS rn
    FROM post_fact WHERE post_id IS NOT NULL
  ) WHERE rn = 1
),
k AS (
  SELECT dt, count(*) AS posts, CAST(sum(score) AS BIGINT) AS score, CAST(sum(num_comments) AS BIGINT) AS comments,
    CAST(sum(total_awards_received) AS BIGINT) AS awards, avg(upvote_ratio) AS avg_upvote_ratio
  FROM kept GROUP BY dt
),
r AS (SELECT dt, count(*) AS fact_rows FROM post_fact GROUP BY dt)
SELECT r.dt, coalesce(k.posts, 0) AS posts, k.score, k.comments, k.awards, k.avg_upvote_ratio, r.fact_rows
FROM r LEFT JOIN k USING (dt)"""

SUBSCRIBER_HISTORY_INTERVALS_SQL = f"""WITH {SUBREDDITS_SNAPSHOT_CTE},
daily AS (
  SELECT * FROM (
    SELECT subreddit_id, snapshot_date AS day, name, object_type_id, prefixed_name, type, num_subscribers,
      row_number() OVER (PARTITION BY subreddit_id, snapshot_date ORDER BY name DESC NULLS LAST,
        object_type_id DESC NULLS LAST, prefixed_name DESC NULLS LAST, type DESC NULLS LAST,
        num_subscribers DESC NULLS LAST) AS rn
    FROM subreddits_snapshot WHERE subreddit_id IS NOT NULL
  ) WHERE rn = 1
),
marks AS (
  SELECT *, CASE WHEN lag(day) OVER w IS NULL
      OR name IS DISTINCT FROM lag(name) OVER w
      OR object_type_id IS DISTINCT FROM lag(object_type_id) OVER w
      OR prefixed_name IS DISTINCT FROM lag(prefixed_name) OVER w
      OR type IS DISTINCT FROM lag(type) OVER w
      OR num_subscribers IS DISTINCT FROM lag(num_subscribers) OVER w
    THEN 1 ELSE 0 END AS is_new
  FROM daily WINDOW w AS (PARTITION BY subreddit_id ORDER BY day)
),
isl AS (SELECT *, sum(is_new) OVER (PARTITION BY subreddit_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS island FROM marks),
iv AS (
  SELECT subreddit_id, island, name, object_type_id, prefixed_name, type, num_subscribers,
    min(day) AS valid_from, max(day) AS last_day
  FROM isl GROUP BY subreddit_id, island, name, object_type_id, prefixed_name, type, num_subscribers
)
SELECT subreddit_id, name, object_type_id, prefixed_name, type, num_subscribers, valid_from,
  strftime(CAST(last_day AS DATE) + 1, '%Y-%m-%d') AS valid_to,
  island = max(island) OVER (PARTITION BY subreddit_id) AS is_current
FROM iv"""

SUBSCRIBER_FORECAST_SQL = """WITH pts AS (
  SELECT sub, t, avg(y) AS y FROM (
    SELECT DISTINCT data.subreddit_id AS sub, epoch(CAST(capture_date AS DATE)) + capture_hour * 3600 AS t,
      data.subreddit_subscribers AS y
    FROM post_captures WHERE data.subreddit_id IS NOT NULL AND data.subreddit_subscribers IS NOT NULL
  ) GROUP BY sub, t
),
fit AS (
  SELECT sub, regr_slope(y, t) AS b, avg(t) AS mt, avg(y) AS my, count(*) AS points
  FROM pts GROUP BY sub HAVING count(*) >= 2
),
horizon AS (SELECT epoch(max(CAST(capture_date AS DATE))) + 86400 AS h FROM post_captures)
SELECT sub AS subreddit_id, b * 86400 AS slope_per_day, my + b * (h - mt) AS forecast, points
FROM fit, horizon"""

SIMILAR_COMMUNITIES_SQL = """WITH e AS (
  SELECT DISTINCT data.author_fullname AS creator, data.subreddit_id AS sub FROM post_captures
  WHERE data.subreddit_id IS NOT NULL AND data.author_fullname IS NOT NULL AND data.author_fullname <> ''
),
sizes AS (SELECT sub, count(*) AS n FROM e GROUP BY sub),
shared AS (
  SELECT a.sub AS a, b.sub AS b, count(*) AS k FROM e a JOIN e b ON a.creator = b.creator AND a.sub <> b.sub
  GROUP BY a.sub, b.sub
),
scored AS (
  SELECT s.a AS subreddit_id, s.b AS other_id, s.k / (sa.n + sb.n - s.k) AS similarity
  FROM shared s JOIN sizes sa ON sa.sub = s.a JOIN sizes sb ON sb.sub = s.b
)
SELECT subreddit_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY similarity DESC, other_id ASC) AS rank FROM scored
) WHERE rank <= 5"""

CREATOR_RETENTION_SQL = """WITH posts AS (
  SELECT data.name AS name, CAST(make_timestamp(CAST(round_even(min(data.created_utc), 0) AS BIGINT) * 1000000) AS DATE) AS day
  FROM post_captures WHERE data.name IS NOT NULL GROUP BY 1 HAVING min(data.created_utc) IS NOT NULL
),
active AS (
  SELECT DISTINCT day, data.subreddit_id AS subreddit_id, data.author_fullname AS creator
  FROM post_captures JOIN posts ON data.name = posts.name
  WHERE data.author_fullname <> '' AND data.subreddit_id IS NOT NULL
),
span AS (SELECT CAST(min(capture_date) AS DATE) AS first, CAST(max(capture_date) AS DATE) AS last FROM post_captures),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM active b WHERE b.subreddit_id = a.subreddit_id AND b.creator = a.creator
    AND b.day > a.day AND b.day <= a.day + 7) AS returned
  FROM active a
)
SELECT day, subreddit_id, count(*) AS creators, count(*) FILTER (returned) AS retained,
  count(*) FILTER (returned) / count(*) AS share, day >= any_value(first) AND day + 7 <= any_value(last) AS complete
FROM marked, span GROUP BY day, subreddit_id"""
