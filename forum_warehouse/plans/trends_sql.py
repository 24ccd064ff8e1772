"""Reference SQL (DuckDB dialect) for new words, new communities and unusual subscriber counts."""

_CLOSING_CTE = """closing AS (
  SELECT data.subreddit_id AS subreddit_id, capture_date,
    arg_max(data.subreddit_subscribers, (capture_hour, data.subreddit_subscribers)) AS subscribers
  FROM post_captures WHERE data.subreddit_id IS NOT NULL AND data.subreddit_subscribers IS NOT NULL GROUP BY ALL
)"""

TRENDING_TITLE_WORDS_SQL = r"""WITH posts AS (
  SELECT data.name AS name, CAST(make_timestamp(CAST(round_even(min(data.created_utc), 0) AS BIGINT) * 1000000) AS DATE) AS day
  FROM post_captures WHERE data.name IS NOT NULL GROUP BY 1 HAVING min(data.created_utc) IS NOT NULL AND count(data.title) > 0
),
words AS (
  SELECT DISTINCT data.name AS name, lower(unnest(regexp_extract_all(data.title, '[\p{L}\p{Nd}]+'))) AS word
  FROM post_captures WHERE data.name IS NOT NULL
),
totals AS (SELECT day, count(*) AS total FROM posts GROUP BY 1),
shares AS (
  SELECT day, word, count(*) AS posts, count(*) / any_value(total) AS share
  FROM words JOIN posts USING (name) JOIN totals USING (day) GROUP BY day, word
)
SELECT s.day, s.word, s.posts, s.share,
  CASE WHEN t.day IS NOT NULL THEN coalesce(p.share, 0) END AS previous_share,
  s.share - CASE WHEN t.day IS NOT NULL THEN coalesce(p.share, 0) END AS growth
FROM shares s LEFT JOIN shares p ON p.word = s.word AND p.day = s.day - 1 LEFT JOIN totals t ON t.day = s.day - 1"""

COMMUNITY_SUBSCRIBER_ANOMALIES_SQL = f"""WITH {_CLOSING_CTE},
points AS (SELECT *, CAST(epoch(CAST(capture_date AS DATE)) / 86400 AS DOUBLE) - 19300 AS t FROM closing),
fit AS (
  SELECT subreddit_id, regr_slope(subscribers, t) AS b, avg(t) AS mt, avg(subscribers) AS my
  FROM points GROUP BY 1 HAVING count(*) >= 3
)
SELECT subreddit_id, capture_date, subscribers, expected, subscribers - expected AS deviation
FROM (SELECT *, my + b * (t - mt) AS expected FROM points JOIN fit USING (subreddit_id))
WHERE abs(subscribers - expected) > 0.05 * abs(expected)"""

COMMUNITY_FIRST_WEEK_SQL = f"""WITH {_CLOSING_CTE},
span AS (SELECT min(capture_date) AS low, max(capture_date) AS high FROM post_captures),
firsts AS (
  SELECT data.subreddit_id AS subreddit_id, min(capture_date) AS first_day,
    strftime(CAST(min(capture_date) AS DATE) + 6, '%Y-%m-%d') AS last_day
  FROM post_captures WHERE data.subreddit_id IS NOT NULL GROUP BY 1
),
counted AS (
  SELECT subreddit_id, count(DISTINCT data.name) AS posts, count(DISTINCT nullif(data.author_fullname, '')) AS creators
  FROM post_captures JOIN firsts ON data.subreddit_id = subreddit_id AND capture_date <= last_day GROUP BY 1
),
ends AS (
  SELECT subreddit_id, arg_min(subscribers, capture_date) AS first_subscribers, arg_max(subscribers, capture_date) AS last_subscribers
  FROM closing JOIN firsts USING (subreddit_id) WHERE capture_date <= last_day GROUP BY 1
)
SELECT subreddit_id, first_day, first_day > low AS is_new, last_day <= high AS complete, posts, creators,
  first_subscribers, last_subscribers
FROM firsts JOIN counted USING (subreddit_id) LEFT JOIN ends USING (subreddit_id) CROSS JOIN span"""
