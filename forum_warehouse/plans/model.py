"""The star schema: daily snapshots, latest-state dimensions and the engagement fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import (
    active_flag,
    epoch_to_date,
    epoch_to_timestamp,
    object_type_id,
)
from forum_warehouse.operators.relational import (
    broadcast_if_small,
    filter_day,
    join_with_common_key,
    latest_per_key,
    row_positions,
)
from forum_warehouse.schemas import (
    CREATORS_DIM,
    CREATORS_SNAPSHOT,
    POST_FACT,
    POSTS_DIM,
    POSTS_SNAPSHOT,
    SUBREDDITS_DIM,
    SUBREDDITS_SNAPSHOT,
    UNKNOWN_CREATOR,
    conform,
)

# Surrogate keys are days since 1970-01-01 times this, plus the row's number in its day.
EVENT_ID_DAY_FACTOR = 10**10


def latest_day(df: DataFrame, col: str) -> str | None:
    """The largest value of a day column, as text."""
    return df.agg(F.max(col)).first()[0]


def creators_snapshot(logs: DataFrame, ds: str | None = None) -> DataFrame:
    """Distinct creator states of each day (or of ``ds``) in the post log."""
    day = filter_day(logs, "snapshot_date", ds)
    out = day.select(
        F.col("author_fullname").alias("creator_id"),
        object_type_id("author_fullname").alias("object_type_id"),
        F.col("author").alias("name"),
        F.col("author_is_blocked").alias("is_blocked"),
        active_flag("author_fullname").alias("is_active"),
        "snapshot_date",
    ).distinct()
    return conform(out, CREATORS_SNAPSHOT)


def posts_snapshot(logs: DataFrame, ds: str | None = None) -> DataFrame:
    """Distinct post states of each day; scores and comments are left to the fact."""
    day = filter_day(logs, "snapshot_date", ds)
    out = day.select(
        F.col("name").alias("post_id"),
        "title",
        object_type_id("name").alias("object_type_id"),
        "type",
        "domain",
        F.col("url").alias("url_link"),
        "hide_score",
        "no_follow",
        "is_created_from_ads_ui",
        "is_crosspostable",
        "is_video",
        "gilded",
        "over_18",
        "pinned",
        "snapshot_date",
    ).distinct()
    return conform(out, POSTS_SNAPSHOT)


def subreddits_snapshot(logs: DataFrame, ds: str | None = None) -> DataFrame:
    """Distinct community states of each day; every subscriber reading gives its own row."""
    day = filter_day(logs, "snapshot_date", ds)
    out = day.select(
        "subreddit_id",
        F.col("subreddit").alias("name"),
        object_type_id("subreddit_id").alias("object_type_id"),
        F.col("subreddit_name_prefixed").alias("prefixed_name"),
        F.col("subreddit_type").alias("type"),
        F.col("subreddit_subscribers").alias("num_subscribers"),
        "snapshot_date",
    ).distinct()
    return conform(out, SUBREDDITS_SNAPSHOT)


def _latest_state(snapshot: DataFrame, key: str, schema) -> DataFrame:
    latest = latest_per_key(snapshot, [key], ["snapshot_date"])
    return conform(latest, schema)


def creators_dim(snapshot: DataFrame) -> DataFrame:
    """Latest known state of every creator over all snapshot days."""
    return _latest_state(snapshot, "creator_id", CREATORS_DIM)


def subreddits_dim(snapshot: DataFrame) -> DataFrame:
    """Latest known state of every community over all snapshot days."""
    return _latest_state(snapshot, "subreddit_id", SUBREDDITS_DIM)


def posts_dim(snapshot: DataFrame, ds: str | None = None, scope: str = "day") -> DataFrame:
    """One state per post.

    ``scope="day"`` keeps only posts seen on ``ds`` (default: the latest
    snapshot day), so posts not seen that day drop out and rerunning an older
    day gives that day's posts; ``scope="history"`` keeps every post ever seen.
    """
    if scope == "day":
        day = ds if ds is not None else latest_day(snapshot, "snapshot_date")
        snapshot = filter_day(snapshot, "snapshot_date", day)
    elif scope != "history":
        raise ValueError(f"unknown scope {scope!r}; use 'day' or 'history'")
    return _latest_state(snapshot, "post_id", POSTS_DIM)


# Fact columns in the order that numbers a day's rows, after subreddit_id.
FACT_ORDER = [
    "subreddit_id",
    "creator_id",
    "post_id",
    "created_at",
    "created_at_timestamp",
    "num_comments",
    "num_crossposts",
    "score",
    "total_awards_received",
    "ups",
    "upvote_ratio",
]


def fact_rows(logs: DataFrame, ds: str | None = None) -> DataFrame:
    """Fact rows of each day (or of ``ds``) before surrogate keys are assigned."""
    day = filter_day(logs, "snapshot_date", ds)
    return day.select(
        F.col("author_fullname").alias("creator_id"),
        "subreddit_id",
        F.col("name").alias("post_id"),
        epoch_to_date("created_utc").alias("created_at"),
        epoch_to_timestamp("created_utc").alias("created_at_timestamp"),
        "num_comments",
        "num_crossposts",
        "score",
        "total_awards_received",
        "ups",
        "upvote_ratio",
        F.col("snapshot_date").alias("dt"),
    )


def post_fact(logs: DataFrame, ds: str | None = None) -> DataFrame:
    """One engagement fact per post log row, repeats kept, with a stable surrogate key.

    ``event_id`` is the day number times 10^10 plus the row's position in its
    day, ordered by community and then every other column ascending with NULLs
    last.  Identical rows are interchangeable, so a rerun gives the same ids.
    Numbering runs over range partitions of the whole sort key, so neither a
    day nor a community holding a third of the rows is sorted in one task.
    """
    rows = fact_rows(logs, ds)
    # The post log repeats no row, so equal facts are at most the readings of one post on one day.
    numbered = row_positions(rows, [F.col(c).asc_nulls_last() for c in FACT_ORDER], group="dt", out="_n", few_copies=True)
    out = numbered.withColumn(
        "event_id",
        F.unix_date(F.to_date("dt")).cast("long") * F.lit(EVENT_ID_DAY_FACTOR) + F.col("_n"),
    )
    return conform(out, POST_FACT)


def star_join(
    fact: DataFrame,
    creators: DataFrame,
    subreddits: DataFrame,
    posts: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Fact rows with creator, community, post and calendar attributes; unmatched stay, NULL-filled.

    Calendar and community dimensions are broadcast after a size check; creator
    and post dimensions grow with the data and join by shuffle.
    """
    c = creators.select(
        F.col("creator_id").alias("_c_key"),
        F.col("name").alias("creator_name"),
        "is_blocked",
        "is_active",
    )
    s = broadcast_if_small(
        subreddits.select(
            F.col("subreddit_id").alias("_s_key"),
            F.col("name").alias("subreddit_name"),
            "num_subscribers",
            F.col("type").alias("subreddit_type"),
        )
    )
    p = posts.select(F.col("post_id").alias("_p_key"), "title", "domain", "over_18")
    d = broadcast_if_small(dates.select(F.col("date").alias("_d_key"), "day_name", "is_united_state_holiday"))
    # Posts of deleted creators all share one creator id.
    joined = (
        join_with_common_key(fact, c, "creator_id", "_c_key", UNKNOWN_CREATOR, spread="event_id")
        .join(s, F.col("subreddit_id") == F.col("_s_key"), "left")
        .join(p, F.col("post_id") == F.col("_p_key"), "left")
        .join(d, F.col("created_at") == F.col("_d_key"), "left")
    )
    return joined.select(
        "event_id",
        "dt",
        "score",
        "creator_name",
        "is_blocked",
        "is_active",
        "subreddit_name",
        "num_subscribers",
        "subreddit_type",
        "title",
        "domain",
        "over_18",
        "day_name",
        "is_united_state_holiday",
    )
