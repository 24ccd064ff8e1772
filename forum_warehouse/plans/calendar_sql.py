"""Reference SQL (DuckDB dialect) for the holiday table, calendar and date dimension."""

from forum_warehouse.plans.model_sql import POST_FACT_CTE

HOLIDAY_TABLE_CTE = """rule_years AS (
  SELECT *, unnest(range(greatest(first_year, 2022), least(last_year, 2023) + 1)) AS year
  FROM holiday_rules
),
easter_parts AS (
  SELECT *, year % 19 AS ea, year // 100 AS eb, year % 100 AS ec FROM rule_years
),
easter_parts2 AS (
  SELECT *, eb // 4 AS ed, eb % 4 AS ee, (eb - (eb + 8) // 25 + 1) // 3 AS eg, ec // 4 AS ei, ec % 4 AS ek
  FROM easter_parts
),
easter_parts3 AS (
  SELECT *, (19 * ea + eb - ed - eg + 15) % 30 AS eh FROM easter_parts2
),
easter_parts4 AS (
  SELECT *, (32 + 2 * ee + 2 * ei - eh - ek) % 7 AS el FROM easter_parts3
),
easter_parts5 AS (
  SELECT *, (ea + 11 * eh + 22 * el) // 451 AS em FROM easter_parts4
),
based AS (
  SELECT *,
    CASE kind
      WHEN 'fixed' THEN make_date(year, month, day)
      WHEN 'nth_weekday' THEN
        CASE WHEN n = -1 THEN
          last_day(make_date(year, month, 1))
            - CAST(((isodow(last_day(make_date(year, month, 1))) - 1) - weekday + 7) % 7 AS INTEGER)
        ELSE
          make_date(year, month, 1)
            + CAST((weekday - (isodow(make_date(year, month, 1)) - 1) + 7) % 7 AS INTEGER)
            + CAST((n - 1) * 7 AS INTEGER)
        END
      WHEN 'weekday_on_or_before' THEN
        make_date(year, month, day)
          - CAST(((isodow(make_date(year, month, day)) - 1) - weekday + 7) % 7 AS INTEGER)
      WHEN 'easter' THEN
        make_date(year, CAST((eh + el - 7 * em + 114) // 31 AS INTEGER), CAST((eh + el - 7 * em + 114) % 31 + 1 AS INTEGER))
    END + CAST(offset_days AS INTEGER) AS d
  FROM easter_parts5
),
holiday_table AS (
  SELECT country,
    CAST(CASE
      WHEN weekend_shift = 'next_monday' AND isodow(d) = 6 THEN d + 2
      WHEN weekend_shift = 'next_monday' AND isodow(d) = 7 THEN d + 1
      WHEN weekend_shift = 'nearest_weekday' AND isodow(d) = 6 THEN d - 1
      WHEN weekend_shift = 'nearest_weekday' AND isodow(d) = 7 THEN d + 1
      ELSE d
    END AS DATE) AS date,
    name, rule_id
  FROM based
)"""

HOLIDAY_TABLE_SQL = f"WITH {HOLIDAY_TABLE_CTE} SELECT * FROM holiday_table"

_COUNTRIES = [("US", "united_state"), ("UK", "united_kingdom"), ("CA", "canada"), ("AU", "australia"), ("DE", "germany")]

_HOLIDAY_COLUMNS = ",\n    ".join(
    f"max(CASE WHEN country = '{code}' THEN names END) AS {stem}_holidays" for code, stem in _COUNTRIES
)
_CALENDAR_COLUMNS = ",\n  ".join(
    f"h.{stem}_holidays, h.{stem}_holidays IS NOT NULL AS is_{stem}_holiday" for _, stem in _COUNTRIES
)

CALENDAR_CTE = (
    HOLIDAY_TABLE_CTE
    + f""",
day_names AS (
  SELECT country, date, string_agg(DISTINCT name, '; ' ORDER BY name) AS names
  FROM holiday_table GROUP BY country, date
),
by_day AS (
  SELECT date,
    {_HOLIDAY_COLUMNS}
  FROM day_names GROUP BY date
),
spine AS (
  SELECT CAST(s AS DATE) AS date
  FROM generate_series(TIMESTAMP '2022-12-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) t(s)
),
calendar AS (
  SELECT
  CAST(epoch(s.date) AS DOUBLE) AS date_utc,
  CAST(day(s.date) AS BIGINT) AS day,
  dayname(s.date) AS day_name,
  CAST(weekofyear(s.date) AS BIGINT) AS week,
  CAST(isodow(s.date) - 1 AS BIGINT) AS weekday,
  CAST(month(s.date) AS BIGINT) AS month,
  monthname(s.date) AS month_name,
  CAST(year(s.date) AS BIGINT) AS year,
  {_CALENDAR_COLUMNS}
  FROM spine s LEFT JOIN by_day h ON s.date = h.date
)"""
)

CALENDAR_DATASET_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM calendar"

DATES_DIM_SQL = (
    f"WITH {CALENDAR_CTE} SELECT CAST(to_timestamp(date_utc) AT TIME ZONE 'UTC' AS DATE) AS date, "
    "* EXCLUDE (date_utc) FROM calendar"
)

HOLIDAY_LIST_SQL = (
    f"WITH {CALENDAR_CTE} SELECT date_utc, united_state_holidays AS holidays FROM calendar "
    "WHERE united_state_holidays IS NOT NULL ORDER BY date_utc"
)

HOLIDAY_ENGAGEMENT_SQL = f"""WITH {POST_FACT_CTE},
{CALENDAR_CTE},
dims AS (
  SELECT CAST(to_timestamp(date_utc) AT TIME ZONE 'UTC' AS DATE) AS date, * EXCLUDE (date_utc) FROM calendar
),
flags AS (
  SELECT date, 'US' AS country, is_united_state_holiday AS is_holiday FROM dims
  UNION ALL SELECT date, 'UK', is_united_kingdom_holiday FROM dims
  UNION ALL SELECT date, 'CA', is_canada_holiday FROM dims
  UNION ALL SELECT date, 'AU', is_australia_holiday FROM dims
  UNION ALL SELECT date, 'DE', is_germany_holiday FROM dims
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY dt DESC, score DESC NULLS LAST, event_id DESC) AS rn
    FROM post_fact WHERE post_id IS NOT NULL
  ) WHERE rn = 1
),
stats AS (
  SELECT f.country, f.is_holiday, count(*) AS posts, count(DISTINCT l.created_at) AS days, avg(l.score) AS avg_score
  FROM latest l JOIN flags f ON l.created_at = f.date GROUP BY f.country, f.is_holiday
),
domain AS (SELECT DISTINCT country, is_holiday FROM flags)
SELECT d.country, d.is_holiday, CAST(coalesce(s.posts, 0) AS BIGINT) AS posts,
  CAST(coalesce(s.days, 0) AS BIGINT) AS days, s.avg_score,
  CAST(coalesce(s.posts, 0) AS DOUBLE) / NULLIF(coalesce(s.days, 0), 0) AS posts_per_day
FROM domain d LEFT JOIN stats s USING (country, is_holiday)"""
