"""Scores by age, what was known at creation, and the feed of dimension changes, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from forum_warehouse.plans import ingest, model
from forum_warehouse.plans.change_feed import DIMENSIONS, change_summary, read_change_feed, store_change_feeds
from forum_warehouse.plans.early_signals import post_creation_context, rising_posts

from .fixtures import UTC, captures, golden, observation


def _at(day: int, hour: int, minute: int = 0) -> float:
    return dt.datetime(2022, 12, day, hour, minute, tzinfo=UTC).timestamp()


def _seen(day: int, hour: int, name, created, score, creator="t2_a", community="t5_x", subscribers=None):
    data = observation(name=name, created_utc=created, score=score, author_fullname=creator, subreddit_id=community, subreddit_subscribers=subscribers)
    return ("f", f"2022-12-{day:02d}", hour, None, data)


def test_scores_are_compared_at_the_same_age(spark):
    rows = [
        _seen(1, 10, "a", _at(1, 10, 30), 4),
        _seen(1, 10, "a", _at(1, 10, 30), 6),  # the largest score of the hour counts
        _seen(1, 9, "a", _at(1, 10, 30), 99),  # before it was created
        _seen(2, 0, "b", _at(1, 23, 59), 8),  # an hour old after midnight
        _seen(2, 5, "c", _at(2, 5), 6),
        _seen(2, 5, "d", _at(2, 5), 9),
        _seen(2, 5, "e", _at(2, 5), 1, community="t5_y"),
        _seen(2, 5, "f", None, 7),
        _seen(2, 5, "g", _at(2, 5), None),
    ]
    expected = {
        ("t5_x", "a", "2022-12-01", 10, 0, 6, 2, 0.0, 6.0),
        ("t5_x", "b", "2022-12-02", 0, 1, 8, 0, None, 8.0),
        ("t5_x", "c", "2022-12-02", 5, 0, 6, 2, 0.0, 6.0),
        ("t5_x", "d", "2022-12-02", 5, 0, 9, 2, 1.0, 6.0),
        ("t5_y", "e", "2022-12-02", 5, 0, 1, 0, None, 1.0),
    }
    for table in (rows, rows + rows):
        got = rising_posts(captures(spark, table)).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected
    even = rising_posts(captures(spark, [_seen(1, 1, n, _at(1, 1), s) for n, s in (("a", 1), ("b", 2), ("c", 5), ("d", 5))])).collect()
    assert {(r.post_id, r.ahead_of, r.median_score) for r in even} == {("a", 0.0, 3.5), ("b", 1 / 3, 3.5), ("c", 2 / 3, 3.5), ("d", 2 / 3, 3.5)}


def test_context_uses_only_hours_that_had_ended(spark):
    rows = [
        _seen(1, 10, "a", _at(1, 10), 5, subscribers=100),
        _seen(1, 11, "a", _at(1, 10), 9, subscribers=120),
        _seen(1, 10, "b", _at(1, 10), 2, creator="t2_b"),
        _seen(1, 12, "q", _at(1, 11), 50),  # hour 10 ends just as it is created
        _seen(1, 12, "r", _at(1, 11) - 0.5, 50),
        _seen(1, 12, "s", _at(1, 12), 50, creator=None),
        _seen(1, 12, "t", None, 50),
    ]
    expected = {
        ("a", "t2_a", "t5_x", None, 0, None, 0, None),
        ("b", "t2_b", "t5_x", None, 0, None, 0, None),
        ("q", "t2_a", "t5_x", 100, 1, 5.0, 2, 3.5),
        ("r", "t2_a", "t5_x", None, 0, None, 0, None),
        ("s", None, "t5_x", 120, 0, None, 2, 5.5),
    }
    assert set(map(tuple, post_creation_context(captures(spark, rows)).collect())) == expected
    later = [_seen(3, 0, n, _at(1, 12), 1000, creator="t2_b", subscribers=7) for n in ("a", "b", "new")]
    got = {tuple(r) for r in post_creation_context(captures(spark, rows + later)).collect()}
    assert got - {r for r in got if r[0] == "new"} == expected


def test_applying_the_feed_gives_the_last_dimensions(spark, tmp_dir):
    logs = ingest.captures_to_post_logs(golden(spark)).persist()
    store_change_feeds(logs, tmp_dir)
    summary = {tuple(r[:4]): r.changed_columns for r in change_summary(spark, tmp_dir).collect()}
    assert summary["2022-12-02", "creators_d", "t2_a", "update"] == ["is_blocked"]
    assert {k[1:3] for k in summary if k[3] == "delete"} == {("posts_d", "t3_p2"), ("posts_d", "t3_p3")}
    assert all(k[3] == "insert" for k in summary if k[0] == "2022-12-01")

    last = {
        "creators_d": model.creators_dim(model.creators_snapshot(logs)),
        "subreddits_d": model.subreddits_dim(model.subreddits_snapshot(logs)),
        "posts_d": model.posts_dim(model.posts_snapshot(logs)),
    }

    def applied(table: str) -> set:
        copy = {}
        for row in sorted(read_change_feed(spark, tmp_dir, table).collect(), key=lambda r: r.day):
            values = tuple(row[c] for c in DIMENSIONS[table][1].fieldNames())
            copy[values[0]] = None if row.change == "delete" else values
        return {values for values in copy.values() if values}

    before = {table: applied(table) for table in DIMENSIONS}
    assert before == {table: set(map(tuple, df.collect())) for table, df in last.items()}
    # Storing a day again replaces its feed.
    store_change_feeds(logs, tmp_dir, "2022-12-02")
    assert {tuple(r[:4]): r.changed_columns for r in change_summary(spark, tmp_dir).collect()} == summary
    assert change_summary(spark, tmp_dir).count() == len(summary)
