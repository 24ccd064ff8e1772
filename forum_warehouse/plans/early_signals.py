"""What can be told early about a post: its score among posts of the same age, and what was known when it was created.

Posts, communities and creators are summed per hour before any window runs over them, so the rows of a
window are bounded by the captured hours or distinct scores, however large a community is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import epoch_seconds_rounded, hour_start_epoch
from forum_warehouse.operators.relational import broadcast_if_small


def _hour(seconds: Column) -> Column:
    """Whole hours since the epoch."""
    return F.floor(seconds / 3600)


def _captured() -> Column:
    """The hour of a capture."""
    return _hour(hour_start_epoch("capture_date", "capture_hour"))


def rising_posts(captures: DataFrame) -> DataFrame:
    """Each post's score hour by hour, compared with all posts of its community at the same age.

    Ages are whole hours from the hour of creation to the hour of capture; captures before it are ignored.
    ``ahead_of`` is the share of the other posts with a lower score, NULL when there are none.
    """
    name = F.col("data.name").alias("post_id")
    posts = captures.where(F.col("data.name").isNotNull()).groupBy(name)
    posts = posts.agg(_hour(epoch_seconds_rounded(F.min("data.created_utc"))).alias("born")).where(F.col("born").isNotNull())
    readings = captures.where(F.col("data.subreddit_id").isNotNull() & F.col("data.score").isNotNull())
    readings = readings.groupBy(F.col("data.subreddit_id").alias("subreddit_id"), name, "capture_date", "capture_hour")
    readings = readings.agg(F.max("data.score").alias("score")).join(posts, "post_id")
    readings = readings.withColumn("age_hours", (_captured() - F.col("born")).cast("int")).where(F.col("age_hours") >= 0)

    age = ["subreddit_id", "age_hours"]
    scores = readings.groupBy(*age, "score").agg(F.count(F.lit(1)).alias("n"))
    same_age = Window.partitionBy(*age)
    scores = scores.withColumn("up_to", F.sum("n").over(same_age.orderBy("score"))).withColumn("all", F.sum("n").over(same_age))
    middle = [F.min(F.when(F.col("up_to") >= place, F.col("score"))).over(same_age) for place in (F.col("all") / 2, F.floor(F.col("all") / 2) + 1)]
    peers = F.col("all") - 1
    standing = scores.select(
        *age,
        "score",
        peers.alias("peers"),
        F.try_divide((F.col("up_to") - F.col("n")).cast("double"), peers).alias("ahead_of"),
        ((middle[0] + middle[1]) / 2).alias("median_score"),
    )
    joined = readings.join(broadcast_if_small(standing), [*age, "score"])
    return joined.select("subreddit_id", "post_id", "capture_date", "capture_hour", "age_hours", "score", "peers", "ahead_of", "median_score")


def post_creation_context(captures: DataFrame) -> DataFrame:
    """Each post with what was known of its creator and community when it was created.

    Only capture hours that had ended by then count, so nothing captured later changes a row: a model trained on these
    columns cannot look ahead.  A post's known score is its largest one in the latest such hour that has any; the post
    itself is left out of the numbers and means of its creator and community.
    """
    named = captures.where(F.col("data.name").isNotNull())
    posts = named.groupBy(F.col("data.name").alias("post_id")).agg(
        F.min("data.created_utc").alias("created"),
        F.min(F.nullif("data.author_fullname", F.lit(""))).alias("creator_id"),
        F.min("data.subreddit_id").alias("subreddit_id"),
    )
    # The last hour that had ended when the post was created.
    posts = posts.withColumn("asked", _hour(F.col("created")) - 1).drop("created")

    scores = named.where(F.col("data.score").isNotNull()).groupBy(F.col("data.name").alias("post_id"), _captured().alias("hour"))
    scores = scores.agg(F.max("data.score").alias("score"))
    before = F.lag("score").over(Window.partitionBy("post_id").orderBy("hour"))
    changes = scores.select("post_id", "hour", "score", before.isNull().cast("long").alias("posts"), (F.col("score") - F.coalesce(before, F.lit(0))).alias("gain"))
    changes = changes.join(posts, "post_id")
    own = changes.where(F.col("hour") <= F.col("asked")).groupBy("post_id").agg(F.max_by("score", "hour").alias("own"))

    subscribers = captures.where(F.col("data.subreddit_id").isNotNull()).groupBy(F.col("data.subreddit_id").alias("subreddit_id"), _captured().alias("hour"))
    subscribers = subscribers.agg(F.max("data.subreddit_subscribers").alias("subscribers"))

    out = posts.where(F.col("asked").isNotNull()).join(own, "post_id", "left")
    for key, prefix, extra in (("creator_id", "creator", None), ("subreddit_id", "community", subscribers)):
        out = out.join(_known_by_hour(changes, posts, key, prefix, extra), [key, "asked"], "left")
    known = F.col("own").isNotNull().cast("long")
    columns = []
    for key, prefix in (("creator_id", "creator"), ("subreddit_id", "community")):
        others = F.when(F.col(key).isNotNull(), F.coalesce(f"{prefix}_posts", F.lit(0)) - known).otherwise(0)
        total = F.col(f"{prefix}_total") - F.coalesce("own", F.lit(0))
        columns += [others.cast("long").alias(f"{prefix}_posts"), F.when(others > 0, total / others).alias(f"{prefix}_avg_score")]
    return out.select("post_id", "creator_id", "subreddit_id", F.col("community_subscribers").alias("subscribers"), *columns)


def _known_by_hour(changes: DataFrame, posts: DataFrame, key: str, prefix: str, subscribers: DataFrame | None) -> DataFrame:
    """For each ``key`` and hour asked about: posts with a known score, their total, and the latest subscriber count."""
    none = F.lit(None).cast("long")
    events = changes.groupBy(key, "hour").agg(F.sum("posts").alias("posts"), F.sum("gain").alias("gain"))
    events = events.select(key, "hour", "posts", "gain", none.alias("subscribers"), F.lit(False).alias("is_asked"))
    asked = posts.select(key, F.col("asked").alias("hour")).distinct()
    events = events.unionByName(asked.select(key, "hour", none.alias("posts"), none.alias("gain"), none.alias("subscribers"), F.lit(True).alias("is_asked")))
    if subscribers is not None:
        events = events.unionByName(subscribers.select(key, "hour", none.alias("posts"), none.alias("gain"), "subscribers", F.lit(False).alias("is_asked")))
    hourly = events.where(F.col(key).isNotNull() & F.col("hour").isNotNull()).groupBy(key, "hour").agg(
        F.sum("posts").alias("posts"), F.sum("gain").alias("gain"), F.max("subscribers").alias("subscribers"), F.max("is_asked").alias("is_asked")
    )
    so_far = Window.partitionBy(key).orderBy("hour")
    return hourly.select(
        key,
        F.col("hour").alias("asked"),
        F.sum("posts").over(so_far).alias(f"{prefix}_posts"),
        F.sum("gain").over(so_far).alias(f"{prefix}_total"),
        F.last("subscribers", ignorenulls=True).over(so_far).alias(f"{prefix}_subscribers"),
        "is_asked",
    ).where("is_asked").drop("is_asked")
