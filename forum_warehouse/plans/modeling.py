"""Models over captured posts, trained and applied with Spark ML.

* :func:`popularity_classifier` predicts from a post's first capture whether
  its final score will be high, with a logistic regression trained on a
  hash-chosen part of the posts and evaluated on the rest.
* :func:`title_topic_clusters` groups post titles into topics with TF-IDF
  vectors and cosine k-means, and reports each topic's leading terms.

Both read whole tables; features are built with DataFrame expressions and
the models train with Spark's distributed optimizers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import hour_start_epoch
from forum_warehouse.plans.engagement import final_readings

# Share of posts, chosen by a hash of the post id, held out to evaluate the classifier.
HOLDOUT_SHARE = 0.2
# A score is high when it reaches this quantile of all final scores.
HIGH_SCORE_QUANTILE = 0.9
# Places that title words are hashed to; cluster centres hold a number for each and pass through the driver.
TITLE_FEATURES = 1 << 14

_FEATURES = [
    "log_score",
    "log_comments",
    "upvote_ratio",
    "age_hours",
    "log_subscribers",
    "title_words",
    "is_video",
    "over_18",
    "is_self",
    "has_media",
    "gilded",
    "awards",
    "hour_of_day",
]


def _flag(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _log1p(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def first_captures(captures: DataFrame) -> DataFrame:
    """Each post's earliest captured observation (earliest hour, then smallest score), flattened."""
    rows = captures.where(F.col("data").isNotNull() & F.col("data.name").isNotNull()).select(
        F.col("data.name").alias("post_id"),
        F.struct(
            hour_start_epoch("capture_date", "capture_hour").alias("t"),
            (-F.coalesce(F.col("data.score"), F.lit(0))).alias("neg_score"),
            F.col("data.score").alias("score"),
            F.col("data.num_comments").alias("num_comments"),
            F.col("data.upvote_ratio").alias("upvote_ratio"),
            F.col("data.created_utc").alias("created_utc"),
            F.col("data.subreddit_subscribers").alias("subscribers"),
            F.col("data.title").alias("title"),
            F.col("data.is_video").alias("is_video"),
            F.col("data.over_18").alias("over_18"),
            F.col("data.domain").alias("domain"),
            F.col("data.media.type").alias("media_type"),
            F.col("data.gilded").alias("gilded"),
            F.col("data.total_awards_received").alias("awards"),
            F.col("capture_hour").alias("capture_hour"),
        ).alias("obs"),
    )
    return rows.groupBy("post_id").agg(F.min("obs").alias("obs")).select("post_id", "obs.*")


def popularity_features(captures: DataFrame, high_score_quantile: float = HIGH_SCORE_QUANTILE) -> DataFrame:
    """One row per post: first-capture features, the final score, the label and the split.

    ``label`` is 1 when the final score reaches the given quantile of all final
    scores; ``holdout`` marks the evaluation share of posts by a hash of the id.
    """
    final = final_readings(captures, "subreddit_id").select("post_id", "subreddit_id", F.col("score").alias("final_score"))
    threshold = final.agg(F.percentile_approx("final_score", high_score_quantile, 10_000)).scalar()
    first = first_captures(captures)
    feats = first.select(
        "post_id",
        _log1p("score").alias("log_score"),
        _log1p("num_comments").alias("log_comments"),
        F.coalesce(F.col("upvote_ratio"), F.lit(0.0)).alias("upvote_ratio"),
        F.coalesce((F.col("t") - F.col("created_utc")) / 3600.0, F.lit(0.0)).alias("age_hours"),
        _log1p("subscribers").alias("log_subscribers"),
        F.coalesce(F.size(F.split(F.trim("title"), r"\s+")), F.lit(0)).cast("double").alias("title_words"),
        _flag("is_video").alias("is_video"),
        _flag("over_18").alias("over_18"),
        F.coalesce(F.col("domain").startswith("self.").cast("double"), F.lit(0.0)).alias("is_self"),
        F.col("media_type").isNotNull().cast("double").alias("has_media"),
        _flag("gilded").alias("gilded"),
        _flag("awards").alias("awards"),
        F.col("capture_hour").cast("double").alias("hour_of_day"),
    )
    labelled = feats.join(final, "post_id").select(
        "*",
        (F.col("final_score") >= threshold).cast("double").alias("label"),
        ((F.abs(F.xxhash64("post_id")) % 1000) < int(HOLDOUT_SHARE * 1000)).alias("holdout"),
    )
    return labelled.where(F.col("final_score").isNotNull())


def popularity_classifier(captures: DataFrame) -> DataFrame:
    """Predicted chance that each post reaches a high final score, from its first capture.

    Trains on the posts outside the holdout and scores every post; the
    ``holdout`` column marks the posts the model never saw.
    """
    data = popularity_features(captures)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)]
    ).fit(data.where(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        "post_id",
        "subreddit_id",
        "holdout",
        F.col("label").cast("int").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def title_topic_clusters(captures: DataFrame, topics: int = 12, seed: int = 7, terms: int = 8) -> DataFrame:
    """Each post's title topic with the topic's leading terms.

    Titles are lower-cased and split on non-letters, common English words are
    removed, and TF-IDF vectors of hashed words are clustered with cosine k-means,
    so every word counts, however rare.  Each word is hashed to two places: a rare word
    that shares one with a common word keeps its weight in the other.  A topic's terms are the words with the
    largest number of its titles, weighted by their rarity among all titles.
    Titles left without any term (only emoji or common words) keep their row with
    a NULL topic.
    """
    posts = final_readings(captures, "title").select("post_id", "subreddit_id", F.coalesce("title", F.lit("")).alias("title"))
    words = Pipeline(
        stages=[
            RegexTokenizer(inputCol="title", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
        ]
    ).fit(posts).transform(posts)
    twice = F.concat("words", F.transform("words", lambda word: F.concat(word, F.lit(" again"))))
    vectors = HashingTF(inputCol="places", outputCol="tf", numFeatures=TITLE_FEATURES).transform(words.withColumn("places", twice))
    with_terms = vectors.where(F.size("words") > 0)
    # A word of every title has no weight; a tiny one keeps titles of such words alone from being zero vectors.
    weights = IDF(inputCol="tf").fit(vectors).idf.toArray().clip(min=1e-9)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="tf", outputCol="tfidf").transform(with_terms)
    kmeans = KMeans(featuresCol="tfidf", predictionCol="topic", k=topics, seed=seed, distanceMeasure="cosine").fit(weighted)
    clustered = kmeans.transform(weighted)
    assigned = clustered.select("post_id", "subreddit_id", "title", "topic")
    without = vectors.where(F.size("words") == 0).select("post_id", "subreddit_id", "title", F.lit(None).cast("int").alias("topic"))
    top_terms = _leading_terms(clustered, posts.count(), terms)
    return assigned.unionByName(without).join(F.broadcast(top_terms), "topic", "left").select(
        "post_id", "subreddit_id", "topic", "topic_terms", "title"
    )


def _leading_terms(clustered: DataFrame, titles: int, terms: int) -> DataFrame:
    """Each topic's words with the largest number of titles times inverse document frequency."""
    counts = clustered.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy("topic", "word").count()
    everywhere = counts.groupBy("word").agg(F.sum("count").alias("in_titles"))
    weight = F.col("count") * F.log((titles + 1) / (F.col("in_titles") + 1))
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    ranked = counts.join(everywhere, "word").select("topic", "word", weight.alias("weight")).withColumn("place", F.row_number().over(order))
    leading = ranked.where(F.col("place") <= terms).groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("leading"))
    return leading.select("topic", F.col("leading.word").alias("topic_terms"))
