"""Known outputs of the warehouse builders on a seven-row, two-day fixture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forum_warehouse.plans import calendar, ingest, model
from forum_warehouse.plans.quality import orphan_audit
from forum_warehouse.tables import read_input

from .fixtures import golden


def _until(df, col, day):
    return df.where(F.col(col) <= day)


def test_golden_counts_after_each_day(spark, sf001):
    logs = ingest.captures_to_post_logs(golden(spark))
    expected = {
        "2022-12-01": dict(logs=4, creators=3, posts=4, subs=3, dim_creators=3),
        "2022-12-02": dict(logs=6, creators=5, posts=6, subs=4, dim_creators=4),
    }
    for day, want in expected.items():
        upto = _until(logs, "snapshot_date", day)
        assert upto.count() == want["logs"]
        assert model.creators_snapshot(upto).count() == want["creators"]
        assert model.posts_snapshot(upto).count() == want["posts"]
        assert model.subreddits_snapshot(upto).count() == want["subs"]
        assert model.creators_dim(model.creators_snapshot(upto)).count() == want["dim_creators"]
        assert model.post_fact(upto).count() == want["logs"]


def test_golden_dimension_values(spark, sf001):
    logs = ingest.captures_to_post_logs(golden(spark))
    day1 = _until(logs, "snapshot_date", "2022-12-01")

    creators = {r.creator_id: r for r in model.creators_dim(model.creators_snapshot(day1)).collect()}
    assert creators["t2_unknown"].is_active is False
    assert creators["t2_unknown"].name == "[deleted]"
    posts = {r.post_id: r for r in model.posts_dim(model.posts_snapshot(day1), ds="2022-12-01").collect()}
    assert set(posts) == {"t3_p1", "t3_p2", "t3_p3"}
    assert posts["t3_p1"].gilded == 1
    subs = {r.subreddit_id: r.num_subscribers for r in model.subreddits_dim(model.subreddits_snapshot(day1)).collect()}
    assert subs == {"t5_x": 101, "t5_y": 50}

    creators = {r.creator_id: r for r in model.creators_dim(model.creators_snapshot(logs)).collect()}
    assert creators["t2_a"].is_blocked is True
    posts = {r.post_id for r in model.posts_dim(model.posts_snapshot(logs), ds="2022-12-02").collect()}
    assert posts == {"t3_p1", "t3_p4"}
    assert model.posts_dim(model.posts_snapshot(logs), scope="history").count() == 4
    subs = {r.subreddit_id: r.num_subscribers for r in model.subreddits_dim(model.subreddits_snapshot(logs)).collect()}
    assert subs == {"t5_x": 99, "t5_y": 50}


def test_golden_fact_rounding_and_orphans(spark, sf001):
    logs = ingest.captures_to_post_logs(golden(spark))
    fact = model.post_fact(logs)
    p2 = fact.where(F.col("post_id") == "t3_p2").first()
    assert p2.created_at == dt.date(2022, 12, 1)
    assert p2.created_at_timestamp == dt.datetime(2022, 12, 1, 0, 0, 0)
    assert p2.creator_id == "t2_unknown"
    assert fact.select("event_id").distinct().count() == 6

    dates = calendar.dates_dim(calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, sf001, "holiday_rules"))))
    snap = model.posts_snapshot(logs)
    report = {
        r.fk: r.orphans
        for r in orphan_audit(
            fact,
            model.creators_dim(model.creators_snapshot(logs)),
            model.subreddits_dim(model.subreddits_snapshot(logs)),
            model.posts_dim(snap, ds="2022-12-02"),
            dates,
        ).collect()
    }
    assert report == {"creator_id": 0, "subreddit_id": 0, "post_id": 2, "created_at": 1}
