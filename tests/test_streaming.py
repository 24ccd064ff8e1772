"""Streams over small made-up capture files: late files, restarts and replays."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from forum_warehouse.plans import engagement, ingest
from forum_warehouse.schemas import PROCESSED
from forum_warehouse.sources.parquet import read_table
from forum_warehouse.streaming import activity
from forum_warehouse.streaming.ingest import capture_stream, incremental_ingest
from forum_warehouse.streaming.sinks import current_rows

from .fixtures import UTC, captures, observation


def _obs(name, score, sub="t5_a", subscribers=10):
    return observation(name=name, score=score, subreddit_id=sub, subreddit_subscribers=subscribers, author_fullname="t2_a")


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").json(path)


def _files(spark):
    """Three made-up capture files: day 1, day 2, then a late day-1 file repeating a row."""
    day1 = captures(spark, [("a", "2022-12-01", 1, None, _obs("t3_p", 50)), ("a", "2022-12-01", 1, None, _obs("t3_p", 50)),
                            ("a", "2022-12-01", 2, None, _obs("t3_q", 5))])
    day2 = captures(spark, [("b", "2022-12-02", 0, None, _obs("t3_p", 20, subscribers=12)), ("b", "2022-12-02", 5, None, _obs("t3_p", 60, subscribers=13))])
    late = captures(
        spark,
        [("c", "2022-12-01", 3, dt.datetime(2022, 12, 3, 1, tzinfo=UTC), _obs("t3_p", 10, subscribers=99)),
         ("c", "2022-12-01", 1, dt.datetime(2022, 12, 3, 1, tzinfo=UTC), _obs("t3_p", 50))],
    )
    return [day1, day2, late]


def test_incremental_ingest_equals_batch_with_late_file_and_restarts(spark, tmp_dir):
    waves = _files(spark)
    for i, wave in enumerate(waves):
        _land(wave, f"{tmp_dir}/landing/w{i}")
        q = incremental_ingest(capture_stream(spark, f"{tmp_dir}/landing/*"), f"{tmp_dir}/bronze", f"{tmp_dir}/processed", f"{tmp_dir}/ckpt")
        q.awaitTermination()
    got = read_table(spark, f"{tmp_dir}/processed", PROCESSED)
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    want = ingest.processed_posts(everything)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    q = incremental_ingest(capture_stream(spark, f"{tmp_dir}/landing/*"), f"{tmp_dir}/bronze", f"{tmp_dir}/processed", f"{tmp_dir}/ckpt")
    q.awaitTermination()
    assert read_table(spark, f"{tmp_dir}/processed", PROCESSED).count() == want.count()


def _run_update(spark, tmp_dir, build, keys):
    for i, wave in enumerate(_files(spark)):
        _land(wave, f"{tmp_dir}/landing/w{i}")
        activity.start_update_query(build(capture_stream(spark, f"{tmp_dir}/landing/*")), f"{tmp_dir}/sink", f"{tmp_dir}/ckpt").awaitTermination()
    return current_rows(spark, f"{tmp_dir}/sink", keys)


def test_latest_subscribers_ignore_late_older_hours(spark, tmp_dir):
    rows = {r.subreddit_id: (r.subscribers, r.as_of) for r in _run_update(spark, tmp_dir, activity.latest_subscribers, ["subreddit_id"]).collect()}
    assert rows == {"t5_a": (13, dt.datetime(2022, 12, 2, 5))}


def _run_posts(spark, tmp_dir, build, files):
    for i, wave in enumerate(files):
        _land(wave, f"{tmp_dir}/landing/w{i}")
        activity.start_post_query(capture_stream(spark, f"{tmp_dir}/landing/*"), build, tmp_dir, f"{tmp_dir}/sink").awaitTermination()
    return current_rows(spark, f"{tmp_dir}/sink", ["post_id"])


def _all(files):
    return reduce(lambda a, b: a.unionByName(b), files)


def test_sessions_and_alerts_recomputed_when_late_hours_arrive(spark, tmp_dir):
    files = _files(spark)
    sessions = _run_posts(spark, f"{tmp_dir}/s", engagement.post_sessions, files)
    got = sorted((r.post_id, r.session_start, r.session_end, r.hours, r.peak_score) for r in sessions.collect())
    assert got == [
        ("t3_p", dt.datetime(2022, 12, 1, 1), dt.datetime(2022, 12, 1, 4), 2, 50),
        ("t3_p", dt.datetime(2022, 12, 2, 0), dt.datetime(2022, 12, 2, 1), 1, 20),
        ("t3_p", dt.datetime(2022, 12, 2, 5), dt.datetime(2022, 12, 2, 6), 1, 60),
        ("t3_q", dt.datetime(2022, 12, 1, 2), dt.datetime(2022, 12, 1, 3), 1, 5),
    ]
    alerts = _run_posts(spark, f"{tmp_dir}/a", engagement.score_drop_alerts, files).where(F.col("capture_date").isNotNull())
    got = sorted((r.post_id, r.capture_date, r.capture_hour, r.prev_score, r.score) for r in alerts.collect())
    batch = engagement.score_drop_alerts(engagement.hour_readings(_all(files)))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert ("t3_p", "2022-12-01", 3, 50, 10) in got


def _long_after(spark):
    """Made-up files: a post returns after eleven days, then a file for its first day comes last."""
    first = captures(spark, [("a", "2022-12-01", 1, None, _obs("t3_p", 50))])
    later = captures(spark, [("b", "2022-12-12", 0, None, _obs("t3_p", 10))])
    late = captures(spark, [("c", "2022-12-01", 2, dt.datetime(2022, 12, 12, 5, tzinfo=UTC), _obs("t3_p", 40)),
                            ("c", "2022-12-01", 1, dt.datetime(2022, 12, 12, 5, tzinfo=UTC), _obs("t3_p", 50))])
    return [first, later, late]


def test_nothing_is_too_late(spark, tmp_dir):
    files = _long_after(spark)
    sessions = _run_posts(spark, f"{tmp_dir}/s", engagement.post_sessions, files)
    assert sorted((r.session_start.day, r.hours) for r in sessions.collect()) == [(1, 2), (12, 1)]
    alerts = _run_posts(spark, f"{tmp_dir}/a", engagement.score_drop_alerts, files)
    assert [(r.prev_score, r.score) for r in alerts.collect()] == [(40, 10)]
    for i, wave in enumerate(files):
        _land(wave, f"{tmp_dir}/l/landing/w{i}")
        activity.start_update_query(
            activity.late_arrivals(capture_stream(spark, f"{tmp_dir}/l/landing/*")), f"{tmp_dir}/l/sink", f"{tmp_dir}/l/ckpt"
        ).awaitTermination()
    late = current_rows(spark, f"{tmp_dir}/l/sink", ["capture_date", "capture_hour"])
    assert sorted((r.capture_hour, r.late_rows) for r in late.collect()) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("make", [_files, _long_after])
def test_dedup_stream_emits_each_row_once(spark, tmp_dir, make):
    files = make(spark)
    for i, wave in enumerate(files):
        _land(wave, f"{tmp_dir}/landing/w{i}")
        activity.start_dedup_query(capture_stream(spark, f"{tmp_dir}/landing/*"), f"{tmp_dir}/sink", f"{tmp_dir}/ckpt").awaitTermination()
    got = read_table(spark, f"{tmp_dir}/sink", PROCESSED).drop("batch")
    assert sorted(map(str, got.collect())) == sorted(map(str, ingest.processed_posts(_all(files)).collect()))
