"""Reference SQL (DuckDB dialect) for scores by age and for what was known when a post was created."""

_HOUR = "CAST(epoch(CAST(capture_date AS DATE)) AS BIGINT) // 3600 + capture_hour"

RISING_POSTS_SQL = f"""WITH posts AS (
  SELECT data.name AS post_id, CAST(round_even(min(data.created_utc), 0) AS BIGINT) // 3600 AS born
  FROM post_captures WHERE data.name IS NOT NULL GROUP BY 1
),
readings AS (
  SELECT data.subreddit_id AS subreddit_id, data.name AS post_id, capture_date, capture_hour,
    CAST({_HOUR} - born AS INTEGER) AS age_hours, max(data.score) AS score
  FROM post_captures JOIN posts ON post_id = data.name
  WHERE data.subreddit_id IS NOT NULL AND data.score IS NOT NULL AND born IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER same_age - 1 AS peers,
  (rank() OVER (PARTITION BY subreddit_id, age_hours ORDER BY score) - 1) / nullif(count(*) OVER same_age - 1, 0) AS ahead_of,
  median(score) OVER same_age AS median_score
FROM readings WHERE age_hours >= 0 WINDOW same_age AS (PARTITION BY subreddit_id, age_hours)"""


def _others(key: str, name: str) -> str:
    return f"""{name} AS (
  SELECT post_id, count(*) AS posts, avg(known) AS score FROM (
    SELECT q.post_id, arg_max(s.score, s.hour) AS known
    FROM posts q JOIN posts p ON p.{key} = q.{key} AND p.post_id <> q.post_id
    JOIN scores s ON s.post_id = p.post_id AND (s.hour + 1) * 3600 <= q.created GROUP BY q.post_id, p.post_id
  ) GROUP BY 1
)"""


POST_CREATION_CONTEXT_SQL = f"""WITH posts AS (
  SELECT data.name AS post_id, min(data.created_utc) AS created, min(nullif(data.author_fullname, '')) AS creator_id,
    min(data.subreddit_id) AS subreddit_id
  FROM post_captures WHERE data.name IS NOT NULL GROUP BY 1
),
scores AS (
  SELECT data.name AS post_id, {_HOUR} AS hour, max(data.score) AS score
  FROM post_captures WHERE data.name IS NOT NULL AND data.score IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT data.subreddit_id AS subreddit_id, {_HOUR} AS hour, max(data.subreddit_subscribers) AS subscribers
  FROM post_captures WHERE data.subreddit_subscribers IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT post_id, arg_max(subscribers, hour) AS subscribers
  FROM posts JOIN counts USING (subreddit_id) WHERE (hour + 1) * 3600 <= created GROUP BY 1
),
{_others("creator_id", "by_creator")},
{_others("subreddit_id", "by_community")}
SELECT post_id, creator_id, subreddit_id, subscribers, coalesce(c.posts, 0), c.score, coalesce(m.posts, 0), m.score
FROM posts LEFT JOIN latest USING (post_id) LEFT JOIN by_creator c USING (post_id) LEFT JOIN by_community m USING (post_id)
WHERE created IS NOT NULL"""
