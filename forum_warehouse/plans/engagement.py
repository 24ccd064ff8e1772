"""Engagement analytics over raw captures and the warehouse tables.

The recurring step is a post's *reading*: one row chosen among its captures
by a preference order (latest capture, then largest score, then most
comments).  It is computed as the maximum of a struct holding the preference
fields first, an aggregate with a map-side partial step, so a post or
community with a huge share of the rows is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import (
    epoch_seconds_rounded,
    epoch_to_date,
    fill_unknown_creator,
    hour_start_epoch,
    iso_weekday_from_epoch,
    utc_hour_from_epoch,
)
from forum_warehouse.operators.relational import broadcast_if_small, competition_rank, row_positions
from forum_warehouse.plans.ingest import processed_posts
from forum_warehouse.schemas import COUNTRY_COLUMNS

# Observation fields used as final tie-breakers after the documented preference
# order, so the chosen reading never depends on task order; the widest come last.
_TIE_BREAK = ["subreddit_id", "author_fullname", "domain", "is_video", "over_18", "gilded", "media_type", "title", "url"]

def _observations(captures: DataFrame, required: Sequence[str] = ("name", "subreddit_id")) -> DataFrame:
    """Captures with a payload and the required observation fields present, flattened."""
    cond = F.col("data").isNotNull()
    for f in required:
        cond = cond & F.col(f"data.{f}").isNotNull()
    return captures.where(cond).select(
        "source_file",
        "capture_date",
        "capture_hour",
        "arrived_at",
        F.col("data.name").alias("name"),
        F.col("data.subreddit_id").alias("subreddit_id"),
        F.col("data.author_fullname").alias("author_fullname"),
        F.col("data.score").alias("score"),
        F.col("data.num_comments").alias("num_comments"),
        F.col("data.created_utc").alias("created_utc"),
        F.col("data.subreddit_subscribers").alias("subreddit_subscribers"),
        F.col("data.title").alias("title"),
        F.col("data.domain").alias("domain"),
        F.col("data.is_video").alias("is_video"),
        F.col("data.over_18").alias("over_18"),
        F.col("data.gilded").alias("gilded"),
        F.col("data.url").alias("url"),
        F.col("data.media.type").alias("media_type"),
    )


def final_readings(captures: DataFrame, *columns: str) -> DataFrame:
    """Each post's final reading: its row with the latest (capture_date, capture_hour),
    ties by largest score, then most comments.  Rows without payload, post id or
    community id are ignored.

    ``columns`` names the observation fields wanted besides these, by default all; fields after the last
    of them in tie-break order are neither read nor shuffled.
    """
    last = max(map(_TIE_BREAK.index, columns), default=len(_TIE_BREAK) - 1)
    order = ["capture_date", "capture_hour", "score", "num_comments", *_TIE_BREAK[: last + 1]]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("r")
    return _observations(captures).groupBy("name").agg(best).select(
        F.col("name").alias("post_id"), *[F.col(f"r.{c}").alias(c) for c in order]
    )


def closing_subscribers(captures: DataFrame) -> DataFrame:
    """Each community's closing subscriber count of each day: the reading of its latest capture hour,
    the largest one on ties.  Rows without a community id or count are ignored."""
    rows = captures.where(
        F.col("data.subreddit_id").isNotNull() & F.col("data.subreddit_subscribers").isNotNull()
    ).select(
        F.col("data.subreddit_id").alias("subreddit_id"),
        "capture_date",
        F.struct("capture_hour", F.col("data.subreddit_subscribers").alias("s")).alias("reading"),
    )
    return rows.groupBy("subreddit_id", "capture_date").agg(F.max("reading")["s"].alias("subscribers"))


def trending_communities(captures: DataFrame) -> DataFrame:
    """Communities ranked each day by subscriber growth over the previous calendar day.

    Rows per day are one per community, so the per-day dense rank window stays small.
    """
    closing = closing_subscribers(captures)
    previous = closing.select(
        "subreddit_id",
        F.date_format(F.date_add(F.to_date("capture_date"), 1), "yyyy-MM-dd").alias("capture_date"),
        F.col("subscribers").alias("previous"),
    )
    both = closing.join(previous, ["subreddit_id", "capture_date"])
    growth = F.col("subscribers") - F.col("previous")
    pct = F.try_divide(growth.cast("double"), F.col("previous").cast("double")) * 100.0
    out = both.select("capture_date", "subreddit_id", "subscribers", growth.alias("growth"), pct.alias("growth_pct"))
    by_day = Window.partitionBy("capture_date").orderBy(F.col("growth_pct").desc_nulls_last())
    return out.withColumn("rank", F.dense_rank().over(by_day).cast("int"))


def community_daily_engagement(captures: DataFrame) -> DataFrame:
    """Per day and community: posts, creators, captures and the engagement of each
    post's last reading that day."""
    obs = _observations(captures)
    per_post = obs.groupBy("capture_date", "subreddit_id", "name").agg(
        F.max(F.struct("capture_hour", "score", "num_comments")).alias("r"),
        F.count(F.lit(1)).alias("captures"),
    )
    totals = per_post.groupBy("capture_date", "subreddit_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("r.score").alias("score"),
        F.sum("r.num_comments").alias("comments"),
        F.sum("captures").alias("captures"),
    )
    creators = (
        obs.where(F.col("author_fullname").isNotNull())
        .select("capture_date", "subreddit_id", "author_fullname")
        .distinct()
        .groupBy("capture_date", "subreddit_id")
        .agg(F.count(F.lit(1)).alias("creators"))
    )
    joined = totals.join(creators, ["capture_date", "subreddit_id"], "left")
    return joined.select(
        "capture_date",
        "subreddit_id",
        "posts",
        F.coalesce("creators", F.lit(0)).cast("long").alias("creators"),
        "score",
        "comments",
        "captures",
    )


def top_posts_per_community(captures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest final scores of each community, ties by smaller post id.

    The per-community row limit is applied map-side before the shuffle, so a
    hot community ships only its local top ``k`` rows per task.
    """
    final = final_readings(captures, "title")
    w = Window.partitionBy("subreddit_id").orderBy(F.col("score").desc_nulls_last(), F.col("post_id").asc())
    ranked = final.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "subreddit_id", F.col("rank").cast("int").alias("rank"), "post_id", "title", "score", "num_comments"
    )


def hour_readings(captures: DataFrame) -> DataFrame:
    """One reading per post and capture hour: the largest score, then the most comments."""
    obs = _observations(captures, required=("name",))
    return obs.groupBy("name", "capture_date", "capture_hour").agg(
        F.max(F.struct("score", "num_comments")).alias("r")
    ).select(
        F.col("name").alias("post_id"),
        "capture_date",
        "capture_hour",
        F.col("r.score").alias("score"),
        F.col("r.num_comments").alias("num_comments"),
    )


def post_score_trajectory(captures: DataFrame) -> DataFrame:
    """Hour by hour score and comment changes of every post since its previous captured hour."""
    readings = hour_readings(captures)
    w = Window.partitionBy("post_id").orderBy("capture_date", "capture_hour")
    t = hour_start_epoch("capture_date", "capture_hour")
    with_t = readings.withColumn("_t", t)
    return with_t.select(
        "post_id",
        "capture_date",
        "capture_hour",
        "score",
        "num_comments",
        (F.col("score") - F.lag("score").over(w)).alias("score_delta"),
        (F.col("num_comments") - F.lag("num_comments").over(w)).alias("comments_delta"),
        ((F.col("_t") - F.lag("_t").over(w)) / 3600).cast("int").alias("hours_since_prev"),
    )


def score_drop_alerts(readings: DataFrame, min_previous: int = 20) -> DataFrame:
    """Hour readings whose score fell to half or less of the previous reading of the
    same post, when that previous score was at least ``min_previous``."""
    w = Window.partitionBy("post_id").orderBy("capture_date", "capture_hour")
    prev = readings.withColumn("prev_score", F.lag("score").over(w))
    return prev.where(
        (F.col("prev_score") >= min_previous) & (F.col("score") * 2 <= F.col("prev_score"))
    ).select("post_id", "capture_date", "capture_hour", "prev_score", "score")


def post_sessions(readings: DataFrame, gap_hours: int = 3) -> DataFrame:
    """Each post's captured hours in sessions, split where the next hour is over ``gap_hours`` away."""
    w = Window.partitionBy("post_id").orderBy("t")
    points = readings.select("post_id", hour_start_epoch("capture_date", "capture_hour").alias("t"), "score")
    starts = F.coalesce(F.col("t") - F.lag("t").over(w) > gap_hours * 3600, F.lit(True))
    numbered = points.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(w))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return (
        numbered.groupBy("post_id", "_session")
        .agg(
            F.timestamp_add("SECOND", F.min("t"), epoch).alias("session_start"),
            F.timestamp_add("SECOND", F.max("t") + 3600, epoch).alias("session_end"),
            F.count(F.lit(1)).alias("hours"),
            F.max("score").alias("peak_score"),
        )
        .drop("_session")
    )


def post_velocity(captures: DataFrame, window_hours: int = 24) -> DataFrame:
    """Score gained per hour over the readings within ``window_hours`` after each post's creation.

    Rows are first reduced to one per post and capture hour (partially, before
    the shuffle), so the per-post creation-time window runs over at most one
    row per captured hour, however many copies a post has.
    """
    obs = _observations(captures, required=("name", "created_utc"))
    t = hour_start_epoch("capture_date", "capture_hour").cast("double")
    per_hour = obs.groupBy("name", t.alias("t")).agg(
        F.max("score").alias("score"), F.min("created_utc").alias("first_created")
    )
    created = F.min("first_created").over(Window.partitionBy("name"))
    rows = per_hour.select("name", "t", "score", created.alias("created"))
    within = rows.where((F.col("t") >= F.col("created")) & (F.col("t") <= F.col("created") + window_hours * 3600.0))
    ends = within.groupBy("name", "created").agg(
        F.min(F.struct("t", "score")).alias("first"), F.max(F.struct("t", "score")).alias("last")
    )
    first_h = (F.col("first.t") - F.col("created")) / 3600.0
    last_h = (F.col("last.t") - F.col("created")) / 3600.0
    gain = F.col("last.score") - F.col("first.score")
    return ends.select(
        F.col("name").alias("post_id"),
        first_h.alias("first_hours"),
        last_h.alias("last_hours"),
        gain.alias("score_gain"),
        F.when(last_h != first_h, gain / (last_h - first_h)).alias("velocity"),
    )


def creator_leaderboard(captures: DataFrame) -> DataFrame:
    """Creators by the total final score of their posts; rank = 1 + creators with a larger total.

    Totals are summed in two partial-aggregating steps (creator and community,
    then creator), and the rank runs over distinct totals, never in one task.
    """
    final = final_readings(captures, "author_fullname").withColumn("creator_id", fill_unknown_creator("author_fullname"))
    per_community = final.groupBy("creator_id", "subreddit_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total"), F.max("score").alias("best")
    )
    per_creator = per_community.groupBy("creator_id").agg(
        F.sum("posts").alias("posts"),
        F.sum("total").alias("total_score"),
        F.max("best").alias("best_score"),
        F.count(F.lit(1)).alias("communities"),
    )
    ranked = competition_rank(per_creator, "total_score", out="rank")
    return ranked.select(
        "creator_id",
        F.col("posts").cast("long").alias("posts"),
        "total_score",
        "best_score",
        F.col("communities").cast("long").alias("communities"),
        "rank",
    )


def creator_retention(captures: DataFrame, days: int = 7) -> DataFrame:
    """Per day and community, the creators who posted and those who post there again within ``days``.

    A post's day is the UTC day of its smallest creation time.  ``complete`` tells whether the
    captures span the day and all days in which its creators could return.
    """
    rows = captures.where(F.col("data.name").isNotNull()).select(
        F.col("data.name").alias("name"),
        F.col("data.created_utc").alias("created_utc"),
        F.col("data.subreddit_id").alias("subreddit_id"),
        F.col("data.author_fullname").alias("creator"),
    )
    posted = rows.groupBy("name").agg(epoch_to_date(F.min("created_utc")).alias("day")).where(F.col("day").isNotNull())
    made = rows.where((F.col("creator") != "") & F.col("subreddit_id").isNotNull()).select("name", "subreddit_id", "creator")
    active = made.distinct().join(posted, "name").select("day", "subreddit_id", "creator").distinct()
    following = F.lead("day").over(Window.partitionBy("subreddit_id", "creator").orderBy("day"))
    returned = active.withColumn("returned", F.datediff(following, "day") <= days)
    first, last = captures.agg(F.min("capture_date"), F.max("capture_date")).first()
    spanned = (F.col("day") >= F.to_date(F.lit(first))) & (F.date_add("day", days) <= F.to_date(F.lit(last)))
    return (
        returned.groupBy("day", "subreddit_id")
        .agg(F.count(F.lit(1)).alias("creators"), F.count_if("returned").alias("retained"))
        .withColumns({"share": F.col("retained") / F.col("creators"), "complete": spanned})
    )


def domain_share(captures: DataFrame) -> DataFrame:
    """Share of each community's posts linking to each domain, ranked within the community."""
    final = final_readings(captures, "domain")
    counts = final.groupBy("subreddit_id", "domain").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("subreddit_id"))
    order = Window.partitionBy("subreddit_id").orderBy(F.col("posts").desc(), F.col("domain").asc_nulls_last())
    return counts.select(
        "subreddit_id",
        "domain",
        "posts",
        (F.col("posts") / total).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def community_content_mix(captures: DataFrame) -> DataFrame:
    """Per community, shares of video, adult, self, media and gilded posts by final reading."""
    final = final_readings(captures, "media_type")
    return final.groupBy("subreddit_id").agg(
        F.count(F.lit(1)).alias("posts"),
        _share(F.col("is_video")).alias("video_share"),
        _share(F.col("over_18")).alias("adult_share"),
        _share(F.col("domain").startswith("self.")).alias("self_share"),
        _share(F.col("media_type").isNotNull()).alias("media_share"),
        _share(F.col("gilded") >= 1).alias("gilded_share"),
    )


def weekday_hour_activity(captures: DataFrame) -> DataFrame:
    """Post creations and captures by weekday (Monday = 0) and UTC hour; all 168 cells.

    A post counts once, at its earliest creation time rounded to the second.
    """
    created = (
        captures.where(F.col("data.name").isNotNull() & F.col("data.created_utc").isNotNull())
        .groupBy(F.col("data.name").alias("name"))
        .agg(F.min("data.created_utc").alias("created_utc"))
        .select(epoch_seconds_rounded("created_utc").alias("s"))
        .groupBy(iso_weekday_from_epoch(F.col("s")).alias("weekday"), utc_hour_from_epoch(F.col("s")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("created_posts"))
    )
    captured = captures.groupBy(
        F.weekday(F.to_date("capture_date")).cast("int").alias("weekday"), F.col("capture_hour").alias("hour")
    ).agg(F.count(F.lit(1)).alias("captures"))
    spark = captures.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    joined = grid.join(created, ["weekday", "hour"], "left").join(captured, ["weekday", "hour"], "left")
    return joined.select(
        "weekday",
        "hour",
        F.coalesce("created_posts", F.lit(0)).cast("long").alias("created_posts"),
        F.coalesce("captures", F.lit(0)).cast("long").alias("captures"),
    )


def capture_duplicate_report(captures: DataFrame) -> DataFrame:
    """Per capture day: raw rows, distinct processed rows, repeats, rows without payload and files."""
    raw = captures.groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("data").isNull()).alias("null_data_rows"),
    )
    files = (
        captures.select("capture_date", "source_file")
        .distinct()
        .groupBy("capture_date")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    distinct_rows = (
        processed_posts(captures)
        .groupBy(F.col("date").alias("capture_date"))
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    joined = raw.join(distinct_rows, "capture_date", "left").join(files, "capture_date", "left")
    return joined.select(
        "capture_date",
        "raw_rows",
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.col("raw_rows") - F.coalesce("distinct_rows", F.lit(0))).alias("duplicate_rows"),
        "null_data_rows",
        F.coalesce("files", F.lit(0)).alias("files"),
    )


def capture_coverage(captures: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Hours of each capture day in which each watched community was captured; zero hours included.

    The days present are gathered by a one-row subquery and exploded per
    community, so the day x community grid needs no cross join.
    """
    days = captures.agg(F.array_sort(F.collect_set("capture_date"))).scalar()
    grid = watch_list.select("community").distinct().select("community", F.explode(days).alias("capture_date"))
    seen = (
        captures.where(F.col("data.subreddit").isNotNull())
        .select("capture_date", F.col("data.subreddit").alias("community"), "capture_hour")
        .distinct()
        .groupBy("capture_date", "community")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    joined = grid.join(seen, ["capture_date", "community"], "left")
    hours = F.coalesce("hours", F.lit(0)).cast("int")
    return joined.select("capture_date", "community", hours.alias("hours"), (F.lit(24) - hours).cast("int").alias("missing"))


def capture_latency(captures: DataFrame, before: str = "2022-12-01") -> DataFrame:
    """How many hours after creation posts are first captured, per community of their earliest capture."""
    obs = _observations(captures, required=("name", "subreddit_id", "created_utc"))
    t = hour_start_epoch("capture_date", "capture_hour")
    per_post = obs.groupBy("name").agg(
        F.min("created_utc").alias("created"),
        F.min(F.struct(t.alias("t"), F.col("subreddit_id"))).alias("first"),
    )
    cutoff = F.unix_date(F.to_date(F.lit(before))).cast("double") * 86400.0
    latency = (F.col("first.t") - F.col("created")) / 3600.0
    rows = per_post.select(F.col("first.subreddit_id").alias("subreddit_id"), latency.alias("lat"), "created")
    return rows.groupBy("subreddit_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("lat").alias("avg_latency_hours"),
        F.max("lat").alias("max_latency_hours"),
        F.count_if(F.col("created") < cutoff).alias("prior_posts"),
    )


def raw_capture_quarantine(captures: DataFrame, title_width: int = 500, url_width: int = 2500) -> DataFrame:
    """Raw rows unfit for the warehouse keys or widths, with every rule each breaks.

    This is a report: the rows still flow into processing unchanged.
    """
    data = F.col("data")
    has = data.isNotNull()
    reasons = F.array_compact(
        F.array(
            F.when(~has, F.lit("no_data")),
            F.when(has & F.col("data.name").isNull(), F.lit("no_post_id")),
            F.when(has & F.col("data.subreddit_id").isNull(), F.lit("no_community_id")),
            F.when(has & F.col("data.created_utc").isNull(), F.lit("no_created")),
            F.when(has & (F.octet_length("data.title") > title_width), F.lit("title_width")),
            F.when(has & (F.octet_length("data.url") > url_width), F.lit("url_width")),
        )
    )
    return (
        captures.select(
            "source_file", "capture_date", "capture_hour", F.col("data.name").alias("post_id"), reasons.alias("reasons")
        )
        .where(F.size("reasons") > 0)
    )


def creator_block_changes(snapshot: DataFrame) -> DataFrame:
    """Days on which a creator's set of blocked values changed from its previous snapshot day,
    or held both values."""
    per_day = snapshot.groupBy("creator_id", F.col("snapshot_date").alias("day")).agg(
        F.array_sort(F.collect_set("is_blocked")).alias("current")
    )
    w = Window.partitionBy("creator_id").orderBy("day")
    with_prev = per_day.withColumn("previous", F.lag("current").over(w))
    both = F.size("current") == 2
    changed = F.col("previous").isNotNull() & ~F.col("previous").eqNullSafe(F.col("current"))
    return with_prev.where(both | changed).select("creator_id", "day", "previous", "current")


def daily_engagement_rollup(fact: DataFrame) -> DataFrame:
    """Daily engagement totals from the fact table, each post counted once per day."""
    kept = (
        fact.where(F.col("post_id").isNotNull())
        .groupBy("dt", "post_id")
        .agg(
            F.max(F.struct("score", "num_comments", "event_id", "total_awards_received", "upvote_ratio")).alias("r")
        )
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("r.score").alias("score"),
            F.sum("r.num_comments").alias("comments"),
            F.sum("r.total_awards_received").alias("awards"),
            F.avg("r.upvote_ratio").alias("avg_upvote_ratio"),
        )
    )
    rows = fact.groupBy("dt").agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = rows.join(kept, "dt", "left")
    return joined.select(
        "dt",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "score",
        "comments",
        "awards",
        "avg_upvote_ratio",
        "fact_rows",
    )


def subscriber_history_intervals(snapshot: DataFrame) -> DataFrame:
    """Validity intervals of community states: consecutive snapshot days of a community with
    an equal state merge into one interval; the last one per community is current."""
    state_cols = ["name", "object_type_id", "prefixed_name", "type", "num_subscribers"]
    daily = (
        snapshot.where(F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id", F.col("snapshot_date").alias("day"))
        .agg(F.max(F.struct(*state_cols)).alias("state"))
    )
    w = Window.partitionBy("subreddit_id").orderBy("day")
    prev = F.lag("state").over(w)
    starts = daily.withColumn("_new", F.when(prev.isNull() | ~prev.eqNullSafe(F.col("state")), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = islands.groupBy("subreddit_id", "_island").agg(
        F.first("state").alias("state"), F.min("day").alias("valid_from"), F.max("day").alias("last_day")
    )
    latest = F.max("_island").over(Window.partitionBy("subreddit_id"))
    return intervals.select(
        "subreddit_id",
        *[F.col(f"state.{c}").alias(c) for c in state_cols],
        "valid_from",
        F.date_format(F.date_add(F.to_date("last_day"), 1), "yyyy-MM-dd").alias("valid_to"),
        (F.col("_island") == latest).alias("is_current"),
    )


def subscriber_forecast(captures: DataFrame) -> DataFrame:
    """Least-squares subscriber trend per community and its value at the midnight after the
    last capture day.

    Sums are taken around each community's mean hour, which keeps the fit
    exact in doubles although epoch seconds are large.
    """
    pts = (
        captures.where(F.col("data.subreddit_id").isNotNull() & F.col("data.subreddit_subscribers").isNotNull())
        .select(
            F.col("data.subreddit_id").alias("subreddit_id"),
            hour_start_epoch("capture_date", "capture_hour").alias("t"),
            F.col("data.subreddit_subscribers").alias("y"),
        )
        .distinct()
        .groupBy("subreddit_id", "t")
        .agg(F.avg("y").alias("y"))
    )
    means = pts.groupBy("subreddit_id").agg(
        F.avg("t").alias("mt"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("points")
    ).where(F.col("points") >= 2)
    centered = pts.join(means, "subreddit_id").select(
        "subreddit_id", "mt", "my", "points", (F.col("t") - F.col("mt")).alias("dt"), (F.col("y") - F.col("my")).alias("dy")
    )
    fit = centered.groupBy("subreddit_id", "mt", "my", "points").agg(
        F.sum(F.col("dt") * F.col("dy")).alias("sxy"), F.sum(F.col("dt") * F.col("dt")).alias("sxx")
    )
    horizon = captures.agg(
        (F.unix_date(F.to_date(F.max("capture_date"))).cast("long") + 1) * 86400
    ).scalar()
    slope = F.col("sxy") / F.col("sxx")
    return fit.select(
        "subreddit_id",
        (slope * 86400.0).alias("slope_per_day"),
        (F.col("my") + slope * (horizon.cast("double") - F.col("mt"))).alias("forecast"),
        F.col("points").cast("long").alias("points"),
    )


def holiday_engagement(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Post creation and score on each country's holidays against ordinary days.

    Facts are first reduced to one row per post (latest day, then largest
    score, then largest key).  The calendar is broadcast after a size check.
    """
    latest = (
        fact.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.max(F.struct("dt", "score", "event_id", "created_at")).alias("r"))
        .select(F.col("r.created_at").alias("created_at"), F.col("r.score").alias("score"))
    )
    flags = dates.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(code).alias("country"), F.col(f"is_{stem}_holiday").alias("is_holiday")) for code, stem in COUNTRY_COLUMNS])
        ).alias("f"),
    ).select("date", "f.country", "f.is_holiday")
    cal = broadcast_if_small(flags)
    joined = latest.join(cal, latest["created_at"] == cal["date"])
    stats = joined.groupBy("country", "is_holiday").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("created_at").alias("days"),
        F.avg("score").alias("avg_score"),
    )
    domain = flags.select("country", "is_holiday").distinct()
    out = domain.join(stats, ["country", "is_holiday"], "left")
    posts = F.coalesce("posts", F.lit(0)).cast("long")
    days = F.coalesce("days", F.lit(0)).cast("long")
    return out.select(
        "country",
        "is_holiday",
        posts.alias("posts"),
        days.alias("days"),
        "avg_score",
        F.try_divide(posts.cast("double"), days.cast("double")).alias("posts_per_day"),
    )


def post_sample_by_community(captures: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform sample without replacement of exactly ceil(fraction x posts) posts per community.

    Each post gets a seeded 64-bit hash as its random key; a community keeps
    its posts with the smallest keys.  Positions within a community come from
    range partitioning, so a community holding a third of all posts is still
    split across tasks.
    """
    population = final_readings(captures, "subreddit_id").select("post_id", "subreddit_id")
    keyed = population.withColumn("_key", F.xxhash64(F.col("post_id"), F.lit(seed)))
    sizes = broadcast_if_small(
        population.groupBy("subreddit_id").agg(F.ceil(F.count(F.lit(1)) * F.lit(fraction)).alias("_take"))
    )
    numbered = row_positions(keyed, [F.col("_key").asc(), F.col("post_id").asc()], group="subreddit_id", out="_pos")
    kept = numbered.join(sizes, numbered["subreddit_id"].eqNullSafe(sizes["subreddit_id"])).where(
        F.col("_pos") < F.col("_take")
    )
    return kept.select("post_id", numbered["subreddit_id"])
