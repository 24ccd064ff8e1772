"""Late files brought in afterwards, and days built under a user's own checks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forum_warehouse.__main__ import run
from forum_warehouse.plans import checked_build, late_days
from forum_warehouse.plans import warehouse as wh
from forum_warehouse.plans.quality import CheckFailed, raise_on_failures
from forum_warehouse.schemas import LAYER_CHECKS

from .fixtures import UTC, captures, golden, observation

DAILY = ["post_logs", "creators_snapshot", "posts_snapshot", "subreddits_snapshot", "post_fact"]
DIMENSIONS = ["creators_d", "posts_d", "subreddits_d"]


def _content(warehouse, table):
    return sorted(map(str, warehouse.read(table).collect()))


def _files(root, table, day):
    return sorted(str(f) for d in Path(root, table).glob(f"*={day}") for f in d.glob("*.parquet"))


def _with_late_files(spark):
    """The golden rows, and made-up files of the first day: two arrive after its run, one just in time."""
    post = observation(author="di", author_fullname="t2_d", subreddit="cx", subreddit_id="t5_x", name="t3_p9", title="late", created_utc=1669852900.0)
    known = golden(spark).where("source_file = 'f1'").first().data.asDict(recursive=True)
    run_time = dt.datetime(2022, 12, 2, 15, tzinfo=UTC)
    late = [
        ("f8", "2022-12-01", 5, run_time + dt.timedelta(microseconds=1), post),
        ("f9", "2022-12-01", 6, run_time + dt.timedelta(days=3), known),
        ("f7", "2022-12-01", 7, run_time, observation(**{**post, "name": "t3_p8"})),
        # A day of which nothing was there in time.
        ("f6", "2022-11-30", 7, run_time, observation(**{**post, "name": "t3_p7"})),
    ]
    return golden(spark).unionByName(captures(spark, late))


def test_only_late_days_are_rebuilt_and_equal_a_backfill(spark, tmp_dir):
    rows = _with_late_files(spark)
    warehouse = wh.Warehouse(spark, f"{tmp_dir}/daily")
    wh.load_history(warehouse, rows.where(late_days.seen_by_run()))
    wh.backfill(warehouse, "2022-12-01", "2022-12-02")
    untouched = {t: _files(warehouse.root, t, "2022-12-02") for t in ["processed", *DAILY]}
    report = late_days.rebuild_late_days(warehouse, rows)
    assert sorted(map(tuple, report.collect())) == [("2022-11-30", 1, 0, 1), ("2022-12-01", 2, 5, 6)]
    assert untouched == {t: _files(warehouse.root, t, "2022-12-02") for t in untouched} and all(untouched.values())

    full = wh.Warehouse(spark, f"{tmp_dir}/full")
    wh.load_history(full, rows)
    wh.backfill(full, "2022-11-30", "2022-12-02")
    for table in DAILY + DIMENSIONS:
        assert _content(warehouse, table) == _content(full, table), table
    late_days.rebuild_late_days(warehouse, rows)
    assert {t: _content(warehouse, t) for t in DAILY} == {t: _content(full, t) for t in DAILY}


def test_only_rows_like_late_ones_are_compared_in_full(spark):
    rows = _with_late_files(spark)
    added = late_days.rows_added_late(rows)
    assert sorted(map(tuple, added.collect())) == [("2022-11-30", 1), ("2022-12-01", 1)]
    plan = added._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("Aggregate") < plan.index("LeftSemi")


def test_without_late_files_nothing_is_written(spark, tmp_dir):
    warehouse = wh.Warehouse(spark, f"{tmp_dir}/none")
    assert late_days.rebuild_late_days(warehouse, golden(spark)).count() == 0
    assert not Path(tmp_dir, "none").exists()


def _checked(spark, tmp_dir, *checks):
    rows = [(i, table, "", query, operation, value) for i, (table, query, operation, value) in enumerate(checks)]
    warehouse = wh.Warehouse(spark, tmp_dir)
    wh.load_history(warehouse, golden(spark))
    report = checked_build.checked_warehouse_build(warehouse, "2022-12-02", spark.createDataFrame(rows, LAYER_CHECKS))
    return warehouse, {r.check_id: (r.observed, r.status) for r in report.collect()}, report


def test_passing_checks_build_every_table(spark, tmp_dir):
    warehouse, found, report = _checked(
        spark,
        tmp_dir,
        ("post_fact", "SELECT count(*) FROM post_fact f JOIN creators_d c USING (creator_id) WHERE dt = :ds", "=", 2),
        ("creators_snapshot", "SELECT count(*) FROM creators_snapshot WHERE snapshot_date = :ds", ">", 1),
    )
    assert found == {0: (2, "pass"), 1: (2, "pass")}
    raise_on_failures(report)
    assert all(warehouse.read(t).count() for t in DAILY + DIMENSIONS)
    # The views of the checks are gone with their session.
    assert not spark.catalog.tableExists("post_fact")


@pytest.mark.parametrize(
    ("check", "status"),
    [
        (("posts_snapshot", "SELECT count(*) FROM posts_snapshot", "=", 0), (2, "fail")),
        (("posts_snapshot", "SELECT count(*) FROM posts_snapshot", ">=", 0), (None, "rejected")),
        (("posts_snapshot", "SELECT count(*) FROM posts_d", ">", 0), (None, "error")),
        (("posts_snapshot", "SELECT max(title) FROM posts_snapshot WHERE snapshot_date > :ds", ">", 0), (None, "fail")),
    ],
)
def test_a_check_that_does_not_pass_stops_what_depends_on_its_table(spark, tmp_dir, check, status):
    warehouse, found, report = _checked(
        spark, tmp_dir, ("post_fact", "SELECT 1", "=", 1), ("posts_d", "SELECT 1", "=", 1), check, ("creators_d", "SELECT 1", "=", 1), ("no_table", "SELECT 1", "=", 1)
    )
    assert found == {0: (None, "skipped"), 1: (None, "skipped"), 2: status, 3: (1, "pass"), 4: (None, "rejected")}
    built = {t for t in DAILY + DIMENSIONS if warehouse.read(t).count()}
    assert built == {*DAILY, *DIMENSIONS} - {"posts_d", "post_fact"}
    with pytest.raises(CheckFailed):
        raise_on_failures(report)


def test_a_failing_dimension_stops_the_fact_alone(spark, tmp_dir):
    warehouse, found, _ = _checked(spark, tmp_dir, ("creators_d", "SELECT 0", "=", 1), ("subreddits_d", "SELECT 1", "=", 1), ("post_fact", "SELECT 1", "=", 1))
    assert found == {0: (0, "fail"), 1: (1, "pass"), 2: (None, "skipped")}
    assert warehouse.read("creators_d").count() and not warehouse.read("post_fact").count()


def test_a_stage_that_raises_is_reported_and_fails_the_run(spark, tmp_dir, monkeypatch):
    files = spark.createDataFrame([("raw-json-logs/forum-2022-12-02-0-0a0b0c0d-00.json", 9, dt.datetime(2022, 12, 2, tzinfo=UTC))], "path string, size_bytes long, modified_at timestamp")
    monkeypatch.setattr(wh, "load_logs", lambda *args: 1 / 0)
    report = wh.daily_run(wh.Warehouse(spark, tmp_dir), golden(spark), files, "2022-12-02")
    assert [tuple(r) for r in report.collect()] == [("file_check", "ok", 1), ("process", "ok", 2), ("load_logs", "failed", None), ("warehouse", "skipped", None)]
    with pytest.raises(wh.RunFailed, match="load_logs"):
        wh.require_completed(report)


def test_the_command_fails_on_a_bad_report(spark, sf0001, capsys):
    # One of the user's checks on these tables names an operation that does not exist.
    with pytest.raises(CheckFailed):
        run(spark, "scalar_checks", sf0001)
    assert "rejected" in capsys.readouterr().out
