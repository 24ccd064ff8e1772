"""Every check can pass and fail; scalar checks report rejected, error and missing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forum_warehouse.plans import ingest, model
from forum_warehouse.plans.quality import CheckFailed, raise_on_failures, scalar_checks, warehouse_checks

from .fixtures import captures, golden, observation


def _checks(spark, rows):
    return spark.createDataFrame(rows, "check_id bigint, description string, query string, operation string, value bigint")


def test_scalar_check_statuses(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    report = {
        r.check_id: (r.observed, r.status)
        for r in scalar_checks(
            spark,
            _checks(
                spark,
                [
                    (1, "zero vs >", "SELECT 0", ">", 0),
                    (2, "zero vs <", "SELECT 0", "<", 0),
                    (3, "zero vs =", "SELECT 0", "=", 0),
                    (4, "unsupported", "SELECT 1", ">=", 0),
                    (5, "no rows", "SELECT id FROM three_rows WHERE id > 10", "=", 0),
                    (6, "null", "SELECT CAST(NULL AS BIGINT)", "=", 0),
                    (7, "broken", "SELECT nope FROM missing_table", "=", 0),
                    (8, "count", "SELECT count(*) FROM three_rows", "=", 3),
                ],
            ),
        ).collect()
    }
    assert report == {
        1: (0, "fail"),
        2: (0, "fail"),
        3: (0, "pass"),
        4: (None, "rejected"),
        5: (None, "fail"),
        6: (None, "fail"),
        7: (None, "error"),
        8: (3, "pass"),
    }


def test_raise_after_report(spark):
    ok = scalar_checks(spark, _checks(spark, [(1, "one", "SELECT 1", "=", 1)]))
    assert raise_on_failures(ok) is ok
    bad = scalar_checks(spark, _checks(spark, [(1, "one", "SELECT 1", "=", 2)]))
    with pytest.raises(CheckFailed):
        raise_on_failures(bad)


def _tables(logs, ds):
    snaps = {
        "creators_snapshot": model.creators_snapshot(logs),
        "posts_snapshot": model.posts_snapshot(logs),
        "subreddits_snapshot": model.subreddits_snapshot(logs),
    }
    return {
        **snaps,
        "creators_d": model.creators_dim(snaps["creators_snapshot"]),
        "posts_d": model.posts_dim(snaps["posts_snapshot"], ds=ds),
        "subreddits_d": model.subreddits_dim(snaps["subreddits_snapshot"]),
        "post_fact": model.post_fact(logs),
    }


def test_standard_checks_pass_on_good_data(spark):
    logs = ingest.captures_to_post_logs(golden(spark))
    report = warehouse_checks(_tables(logs, "2022-12-02"), "2022-12-02").collect()
    assert len(report) == 11
    assert all(r.status == "pass" for r in report)


def test_standard_checks_fail_on_bad_data(spark):
    # made-up observations with missing keys
    rows = captures(
        spark,
        [
            ("f", "2022-12-01", 1, None, observation(name=None, subreddit_id=None, author_fullname="t2_a")),
            ("f", "2022-12-01", 1, None, observation(name="t3_b", subreddit_id="t5_a", author_fullname=None)),
        ],
    )
    logs = ingest.captures_to_post_logs(rows)
    report = {r.check_name: r for r in warehouse_checks(_tables(logs, "2022-12-03"), "2022-12-03").collect()}
    assert report["creators_snapshot_rows"].status == "fail"
    assert report["posts_d_rows"].status == "fail"
    assert report["post_fact_rows"].status == "fail"
    assert report["subreddits_d_null_keys"].observed == 1 and report["subreddits_d_null_keys"].status == "fail"
    assert report["post_fact_null_keys"].observed == 1
    assert report["creators_d_null_keys"].status == "pass"


def test_user_checks_agree_with_duckdb(spark, sf001):
    import duckdb

    from forum_warehouse import jobs

    from .conftest import duck_rows

    report = {r.check_id: (r.observed, r.status) for r in jobs.scalar_checks(spark, sf001).collect()}
    for check in duck_rows(sf001, "SELECT check_id, query, operation, value FROM quality_checks"):
        check_id, query, op, value = check
        if op not in ("=", ">", "<"):
            assert report[check_id] == (None, "rejected")
            continue
        try:
            rows = duck_rows(sf001, query)
        except duckdb.Error:
            continue
        observed = None if not rows or rows[0][0] is None else int(rows[0][0])
        passed = observed is not None and {"=": observed == value, ">": observed > value, "<": observed < value}[op]
        assert report[check_id] == (observed, "pass" if passed else "fail"), check_id


def test_dimension_and_fact_keys_are_unique(spark, sf001):
    from forum_warehouse import jobs

    unique = {r.table_name: r.breaches for r in jobs.constraint_audit(spark, sf001).collect() if r.rule == "unique"}
    assert unique == {"creators_d": 0, "posts_d": 0, "subreddits_d": 0, "post_fact": 0}
