"""Sketch-based summaries: distinct creators, score quantiles and heavy-hitter domains.

All run as single partial-aggregating passes whose per-group state has a
fixed size, so they cost the same whatever the skew of communities or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_warehouse.plans.engagement import final_readings

# HyperLogLog++ relative standard deviation for distinct creator counts.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_creators(captures: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL creator ids per capture day and community; the empty id counts."""
    rows = captures.where(F.col("data.subreddit_id").isNotNull())
    return rows.groupBy("capture_date", F.col("data.subreddit_id").alias("subreddit_id")).agg(
        F.approx_count_distinct("data.author_fullname", rsd).alias("creators")
    )


def approx_score_quantiles(captures: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final post scores per community."""
    final = final_readings(captures, "subreddit_id")
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return final.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "subreddit_id", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_domains(captures: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Link domains holding at least ``min_share`` of all captured rows with a domain.

    Counts are per-domain partial aggregates, exact and therefore within any
    error bound; the share threshold compares against the total from the same
    pass through a one-row subquery.
    """
    rows = captures.where(F.col("data.domain").isNotNull()).select(F.col("data.domain").alias("domain"))
    counts = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * F.lit(min_share))
