"""Sampling, approximate aggregates and graph-free checks against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from forum_warehouse.plans import approximate, engagement
from forum_warehouse.tables import read_input


def test_sample_is_exact_size_per_community_and_seeded(spark, sf001):
    caps = read_input(spark, sf001, "post_captures")
    population = {r.post_id: r.subreddit_id for r in engagement.final_readings(caps).collect()}
    sizes = {}
    for sub in population.values():
        sizes[sub] = sizes.get(sub, 0) + 1
    a = engagement.post_sample_by_community(caps, 0.05, seed=1).collect()
    assert len({r.post_id for r in a}) == len(a)
    got = {}
    for r in a:
        assert population[r.post_id] == r.subreddit_id
        got[r.subreddit_id] = got.get(r.subreddit_id, 0) + 1
    assert got == {s: math.ceil(0.05 * n) for s, n in sizes.items()}
    again = engagement.post_sample_by_community(caps, 0.05, seed=1).collect()
    assert sorted(r.post_id for r in again) == sorted(r.post_id for r in a)
    other = engagement.post_sample_by_community(caps, 0.05, seed=2).collect()
    assert sorted(r.post_id for r in other) != sorted(r.post_id for r in a)


def test_approx_distinct_creators_within_bounds(spark, sf001):
    caps = read_input(spark, sf001, "post_captures")
    exact = {
        (r.capture_date, r.subreddit_id): r.n
        for r in caps.where(F.col("data.subreddit_id").isNotNull())
        .groupBy("capture_date", F.col("data.subreddit_id").alias("subreddit_id"))
        .agg(F.count_distinct("data.author_fullname").alias("n"))
        .collect()
    }
    est = {(r.capture_date, r.subreddit_id): r.creators for r in approximate.approx_distinct_creators(caps).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 * n if n > 100 else 2)


def test_approx_quantiles_within_rank_error(spark, sf001):
    caps = read_input(spark, sf001, "post_captures")
    final = engagement.final_readings(caps)
    scores = {}
    for r in final.collect():
        if r.score is not None:
            scores.setdefault(r.subreddit_id, []).append(r.score)
    for r in approximate.approx_score_quantiles(caps).collect():
        vals = sorted(scores.get(r.subreddit_id, []))
        if not vals:
            continue
        n = len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, math.ceil(0.01 * n))


def test_top_domains_threshold(spark, sf001):
    caps = read_input(spark, sf001, "post_captures")
    counts = {r.domain: r.n for r in caps.where(F.col("data.domain").isNotNull()).groupBy(F.col("data.domain").alias("domain")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r.domain: r.rows for r in approximate.approx_top_domains(caps).collect()}
    assert set(got) == {d for d, n in counts.items() if n >= 0.01 * total}
    for d, n in got.items():
        assert abs(n - counts[d]) <= 0.005 * total
