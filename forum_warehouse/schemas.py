"""Declared schemas of every input and warehouse table.

Column names and order are the data contract of the warehouse, so they are
spelled out once here and every builder conforms to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_CREATOR = "t2_unknown"

_TYPES = {
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def struct_of(columns: str) -> T.StructType:
    """A StructType of nullable fields from a flat list like ``"a STRING, b BIGINT"``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


MEDIA = struct_of("type STRING, event_id STRING")

# One raw observation: the state of one post, with author and community
# inlined, as seen in one listing.  Field order is the flattening order.
_BEFORE_MEDIA = struct_of(
    "author STRING, author_fullname STRING, author_is_blocked BOOLEAN, "
    "subreddit STRING, subreddit_id STRING, subreddit_name_prefixed STRING, "
    "subreddit_subscribers BIGINT, subreddit_type STRING, "
    "created_utc DOUBLE, domain STRING, gilded BIGINT, hidden BOOLEAN, hide_score BOOLEAN, "
    "id STRING, is_created_from_ads_ui BOOLEAN, is_crosspostable BOOLEAN, is_video BOOLEAN, "
    "likes STRING"
)
_AFTER_MEDIA = struct_of(
    "name STRING, no_follow BOOLEAN, num_comments BIGINT, num_crossposts BIGINT, "
    "num_reports STRING, over_18 BOOLEAN, pinned BOOLEAN, saved BOOLEAN, score BIGINT, "
    "send_replies BOOLEAN, title STRING, total_awards_received BIGINT, ups BIGINT, "
    "upvote_ratio DOUBLE, url STRING"
)
OBSERVATION = T.StructType(
    _BEFORE_MEDIA.fields + [T.StructField("media", MEDIA, True)] + _AFTER_MEDIA.fields
)

# Raw capture rows: one listed post in one capture file.
CAPTURES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("capture_date", T.StringType(), True),
        T.StructField("capture_hour", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("data", OBSERVATION, True),
    ]
)

# The 35 flattened leaves in order: (path under the observation, output name).
LEAF_FIELDS: list[T.StructField] = _BEFORE_MEDIA.fields + MEDIA.fields + _AFTER_MEDIA.fields
LEAF_PATHS: list[tuple[str, str]] = (
    [(f.name, f.name) for f in _BEFORE_MEDIA.fields]
    + [(f"media.{f.name}", f.name) for f in MEDIA.fields]
    + [(f.name, f.name) for f in _AFTER_MEDIA.fields]
)
LEAVES = [name for _, name in LEAF_PATHS]

PROCESSED = T.StructType(LEAF_FIELDS + [T.StructField("date", T.StringType(), True)])
POST_LOGS = T.StructType(LEAF_FIELDS + [T.StructField("snapshot_date", T.StringType(), True)])

CREATORS_SNAPSHOT = struct_of(
    "creator_id STRING, object_type_id STRING, name STRING, is_blocked BOOLEAN, "
    "is_active BOOLEAN, snapshot_date STRING"
)
POSTS_SNAPSHOT = struct_of(
    "post_id STRING, title STRING, object_type_id STRING, type STRING, domain STRING, "
    "url_link STRING, hide_score BOOLEAN, no_follow BOOLEAN, is_created_from_ads_ui BOOLEAN, "
    "is_crosspostable BOOLEAN, is_video BOOLEAN, gilded BIGINT, over_18 BOOLEAN, "
    "pinned BOOLEAN, snapshot_date STRING"
)
SUBREDDITS_SNAPSHOT = struct_of(
    "subreddit_id STRING, name STRING, object_type_id STRING, prefixed_name STRING, "
    "type STRING, num_subscribers BIGINT, snapshot_date STRING"
)
CREATORS_DIM = T.StructType(CREATORS_SNAPSHOT.fields[:-1])
POSTS_DIM = T.StructType(POSTS_SNAPSHOT.fields[:-1])
SUBREDDITS_DIM = T.StructType(SUBREDDITS_SNAPSHOT.fields[:-1])

POST_FACT = struct_of(
    "event_id BIGINT, creator_id STRING, subreddit_id STRING, post_id STRING, created_at DATE, "
    "created_at_timestamp TIMESTAMP_NTZ, num_comments BIGINT, num_crossposts BIGINT, "
    "score BIGINT, total_awards_received BIGINT, ups BIGINT, upvote_ratio DOUBLE, dt STRING"
)

# Calendar columns after the key.  The CSV file keys days by epoch seconds,
# the date dimension by DATE.
CALENDAR_TAIL = (
    "day BIGINT, day_name STRING, week BIGINT, weekday BIGINT, month BIGINT, "
    "month_name STRING, year BIGINT, "
    "united_state_holidays STRING, is_united_state_holiday BOOLEAN, "
    "united_kingdom_holidays STRING, is_united_kingdom_holiday BOOLEAN, "
    "canada_holidays STRING, is_canada_holiday BOOLEAN, "
    "australia_holidays STRING, is_australia_holiday BOOLEAN, "
    "germany_holidays STRING, is_germany_holiday BOOLEAN"
)
CALENDAR = struct_of("date_utc DOUBLE, " + CALENDAR_TAIL)
DATES_DIM = struct_of("date DATE, " + CALENDAR_TAIL)

# Holiday rule country codes and the calendar column stem of each, in calendar order.
COUNTRY_COLUMNS = [
    ("US", "united_state"),
    ("UK", "united_kingdom"),
    ("CA", "canada"),
    ("AU", "australia"),
    ("DE", "germany"),
]

HOLIDAY_RULES = struct_of(
    "rule_id BIGINT, country STRING, name STRING, kind STRING, month INT, day INT, "
    "weekday INT, n INT, offset_days INT, weekend_shift STRING, first_year INT, last_year INT"
)
LISTING_RESPONSES = struct_of(
    "community STRING, listing_type STRING, capture_date STRING, capture_hour INT, body STRING"
)
LANDING_FILES = struct_of("path STRING, size_bytes BIGINT, modified_at TIMESTAMP")
CAPTURE_FILES = struct_of("path STRING, content STRING")
WATCH_LIST = struct_of("community STRING, listing_type STRING, added_on DATE")
QUALITY_CHECKS = struct_of(
    "check_id BIGINT, description STRING, query STRING, operation STRING, value BIGINT"
)

LAYER_CHECKS = struct_of(
    "check_id BIGINT, table_name STRING, description STRING, query STRING, operation STRING, value BIGINT"
)

# Input tables by name, with their declared schemas.
INPUT_TABLES = {
    "post_captures": CAPTURES,
    "listing_responses": LISTING_RESPONSES,
    "landing_files": LANDING_FILES,
    "watch_list": WATCH_LIST,
    "holiday_rules": HOLIDAY_RULES,
    "quality_checks": QUALITY_CHECKS,
}

# Declared widths, in UTF-8 bytes, of the post log and post dimension text columns.
DECLARED_WIDTHS = {"title": 500, "url": 2500, "url_link": 2500}


class SchemaMismatch(ValueError):
    """A DataFrame lacks a column its declared table needs."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Put columns in the declared order and types; a missing column is an error.

    Casts run in the session's ANSI mode, so a value that does not fit its
    declared type fails the load instead of becoming NULL.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    return df.select(
        *[
            F.col(f.name) if have[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
