"""Daily builds, backfills, daily runs and upserts on storage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forum_warehouse.plans import model
from forum_warehouse.plans import warehouse as wh
from forum_warehouse.tables import read_input

from .fixtures import captures, golden, observation

TABLES = ["creators_snapshot", "posts_snapshot", "subreddits_snapshot", "creators_d", "posts_d", "subreddits_d", "post_fact"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _content(w, table):
    return _rows(w.read(table))


def _days(df):
    return [r[0] for r in df.select("capture_date").distinct().orderBy("capture_date").collect()]


def test_backfill_equals_daily_builds_in_order(spark, sf0001, tmp_dir):
    keyed = F.col("data.name").isNotNull() & F.col("data.subreddit_id").isNotNull()
    caps = read_input(spark, sf0001, "post_captures").where((F.col("capture_date") <= "2022-12-04") & keyed)
    days = _days(caps)
    daily = wh.Warehouse(spark, f"{tmp_dir}/daily")
    wh.load_history(daily, caps)
    for ds in days:
        report = wh.build_warehouse_day(daily, ds).collect()
        assert {r.status for r in report} == {"pass"}
    bulk = wh.Warehouse(spark, f"{tmp_dir}/bulk")
    wh.load_history(bulk, caps)
    counts = wh.backfill(bulk, days[0], days[-1]).collect()
    for table in TABLES:
        assert _content(bulk, table) == _content(daily, table), table
    by = {(r.table_name, r.day): r.rows for r in counts}
    assert by[("post_fact", days[-1])] == bulk.read("post_fact").where(F.col("dt") == days[-1]).count()
    assert by[("creators_d", None)] == bulk.read("creators_d").count()
    rerun = wh.backfill(bulk, days[0], days[-1]).collect()
    assert _rows(spark.createDataFrame(rerun)) == _rows(spark.createDataFrame(counts))


def test_rebuilding_a_day_gives_same_tables(spark, tmp_dir):
    w = wh.Warehouse(spark, tmp_dir)
    wh.load_history(w, golden(spark))
    wh.build_warehouse_day(w, "2022-12-01")
    wh.build_warehouse_day(w, "2022-12-02")
    before = {t: _content(w, t) for t in TABLES}
    wh.build_warehouse_day(w, "2022-12-02")
    assert {t: _content(w, t) for t in TABLES} == before


def test_missing_day_fails_clearly(spark, tmp_dir):
    w = wh.Warehouse(spark, tmp_dir)
    wh.load_history(w, golden(spark))
    with pytest.raises(wh.MissingDay):
        wh.build_warehouse_day(w, "2022-12-05")


def test_failed_dimension_check_stops_the_fact(spark, tmp_dir):
    # made-up day whose only post has no id, so the post dimension gets a NULL key
    rows = captures(spark, [("f", "2022-12-01", 3, None, observation(name=None, subreddit_id="t5_a", author_fullname="t2_a", author="a"))])
    w = wh.Warehouse(spark, tmp_dir)
    wh.load_history(w, rows)
    report = {r.check_name: r for r in wh.build_warehouse_day(w, "2022-12-01").collect()}
    assert report["posts_d_null_keys"].status == "fail"
    assert report["post_fact_rows"].status == "skipped" and report["post_fact_rows"].observed is None
    assert w.read("post_fact").count() == 0


def test_daily_run_reports_each_stage(spark, sf0001, tmp_dir):
    caps = read_input(spark, sf0001, "post_captures")
    files = read_input(spark, sf0001, "landing_files")
    ds = model.latest_day(caps, "capture_date")
    w = wh.Warehouse(spark, tmp_dir)
    report = {r.stage: (r.status, r.rows) for r in wh.daily_run(w, caps, files, ds).collect()}
    assert [report[s][0] for s in ("file_check", "process", "load_logs", "warehouse")] == ["ok"] * 4
    assert report["warehouse"][1] == w.read("post_fact").where(F.col("dt") == ds).count()
    again = {r.stage: (r.status, r.rows) for r in wh.daily_run(w, caps, files, ds).collect()}
    assert again == report
    missing = {r.stage: r.status for r in wh.daily_run(w, caps, files.where(F.lit(False)), ds).collect()}
    assert missing == {"file_check": "failed", "process": "skipped", "load_logs": "skipped", "warehouse": "skipped"}


def test_upsert_in_day_order_equals_full_rebuild(spark, sf0001, tmp_dir):
    caps = read_input(spark, sf0001, "post_captures")
    w = wh.Warehouse(spark, tmp_dir)
    wh.load_history(w, caps)
    wh.snapshot_history(w)
    previous = None
    for ds in _days(caps):
        wh.upsert_creators_dim(w, ds, previous)
        previous = ds
    upserted = _rows(wh.read_creators_version(w, previous))
    full = _rows(model.creators_dim(w.read("creators_snapshot")))
    assert upserted == full
    wh.upsert_creators_dim(w, previous, _days(caps)[-2])
    assert _rows(wh.read_creators_version(w, previous)) == upserted


def test_backfill_reports_days_without_logs(spark, tmp_dir, caplog):
    w = wh.Warehouse(spark, tmp_dir)
    wh.load_history(w, golden(spark))
    counts = wh.backfill(w, "2022-11-30", "2022-12-02")
    assert "2022-11-30" in caplog.text and "2022-12-01" not in caplog.text
    assert {r.day for r in counts.collect()} == {None, "2022-12-01", "2022-12-02"}


def test_a_failed_stage_fails_the_run(spark):
    done = spark.createDataFrame([("file_check", "ok", 1)], wh.STAGE_REPORT)
    wh.require_completed(done)
    with pytest.raises(wh.RunFailed, match="file_check"):
        wh.require_completed(spark.createDataFrame([("file_check", "failed", 0), ("process", "skipped", None)], wh.STAGE_REPORT))


def test_post_states_are_stored_in_one_shuffle(spark, tmp_dir, monkeypatch):
    warehouse = wh.Warehouse(spark, tmp_dir)
    wh.load_history(warehouse, golden(spark))
    write, plans = wh.write_day_partitions, {}

    def watched(df, path, **how):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString(), how.get("in_day_order")
        write(df, path, **how)

    monkeypatch.setattr(wh, "write_day_partitions", watched)
    wh.snapshot_history(warehouse)
    plan, in_day_order = plans["posts_snapshot"]
    assert in_day_order and plan.count("Exchange ") == 1
    want = model.posts_snapshot(warehouse.read("post_logs"))
    assert sorted(map(str, warehouse.read("posts_snapshot").collect())) == sorted(map(str, want.collect()))
