"""Models judged on held-out posts and on made-up titles with known topics."""

from __future__ import annotations

from pyspark.sql import functions as F

from forum_warehouse.plans.modeling import popularity_classifier, title_topic_clusters
from forum_warehouse.tables import read_input

from .fixtures import captures, observation


def test_classifier_beats_majority_class_on_holdout(spark, sf001):
    scored = popularity_classifier(read_input(spark, sf001, "post_captures"))
    held = scored.where(F.col("holdout"))
    stats = held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg("actual").alias("positive"),
    ).first()
    assert stats.n > 100
    assert stats.accuracy > max(stats.positive, 1 - stats.positive)
    assert scored.select("post_id").distinct().count() == scored.count()


def test_title_topics_separate_distinct_vocabularies(spark):
    # made-up titles drawn from two unrelated vocabularies
    garden = ["tomato", "compost", "seedling", "trellis", "mulch"]
    engine = ["piston", "gasket", "crankshaft", "turbo", "camshaft"]
    rows = []
    for i in range(60):
        words = garden if i % 2 else engine
        title = " ".join(words[(i + k) % 5] for k in range(3))
        rows.append(("f", "2022-12-01", 0, None, observation(name=f"t3_{i}", subreddit_id="t5_a", title=title, score=i)))
    rows.append(("f", "2022-12-01", 0, None, observation(name="t3_emoji", subreddit_id="t5_a", title="🚀 🎉", score=1)))
    topics = title_topic_clusters(captures(spark, rows), topics=2, seed=3).collect()
    assert len(topics) == 61
    assert [r.topic for r in topics if r.post_id == "t3_emoji"] == [None]
    topics = [r for r in topics if r.post_id != "t3_emoji"]
    by_topic = {}
    for r in topics:
        by_topic.setdefault(r.topic, set()).add(int(r.post_id[3:]) % 2)
    assert sorted(map(sorted, by_topic.values())) == [[0], [1]]
    terms = {r.topic: set(r.topic_terms) for r in topics}
    assert any(t <= set(garden) and t for t in terms.values())


def test_titles_of_words_that_no_other_title_has_get_a_topic(spark):
    # made-up titles without a common word
    titles = ["zeppelin", "quince marmalade", "obsidian", "the"]
    rows = [("f", "2022-12-01", 0, None, observation(name=f"t3_{i}", subreddit_id="t5_a", title=t, score=i)) for i, t in enumerate(titles)]
    found = {r.title: r for r in title_topic_clusters(captures(spark, rows), topics=2, seed=3).collect()}
    assert [found[t].topic is None for t in titles] == [False, False, False, True]
    assert all(set(t.split()) <= set(found[t].topic_terms) for t in titles[:3])
