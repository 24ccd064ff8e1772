"""Data-quality checks: user-defined scalar checks, the standard warehouse checks,
partition presence, declared-constraint audits and foreign-key orphans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.functions.dates import date_spine
from forum_warehouse.operators.relational import broadcast_if_small, join_with_common_key
from forum_warehouse.schemas import UNKNOWN_CREATOR

# Comparisons a scalar check may use; all are strict.
OPERATIONS = ("=", ">", "<")

CHECK_REPORT = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("observed", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class CheckFailed(RuntimeError):
    """Raised after a report in which some check did not pass."""


def _compare(observed, operation: str, expected) -> bool:
    if observed is None:
        return False
    if operation == "=":
        return observed == expected
    if operation == ">":
        return observed > expected
    return observed < expected


def run_check(
    spark: SparkSession, query: str, operation: str, value: int | None, parameters: Mapping[str, object] | None = None
) -> tuple[int | None, str]:
    """First cell of a user's query and the check's status: 'pass', 'fail', 'rejected' or 'error'.

    An unknown operation is 'rejected' without running, a query that cannot run is 'error', no row or
    NULL is 'fail'.  ``parameters`` are bound to ``:name`` markers in the query.
    """
    if operation not in OPERATIONS:
        return None, "rejected"
    try:
        result = spark.sql(query, args=dict(parameters or {})).limit(1)
        result = result.toDF(*[f"_c{i}" for i in range(len(result.columns))])
        first = result.select(F.col("_c0").cast("long")).first()
    except (PySparkException, Py4JJavaError):
        return None, "error"
    observed = None if first is None else first[0]
    return observed, "pass" if _compare(observed, operation, value) else "fail"


def scalar_checks(spark: SparkSession, checks: DataFrame) -> DataFrame:
    """Run each check's SQL over the registered tables and compare its first cell.

    ``checks`` holds (check_id, query, operation, value).  The check
    definitions are a small configuration table read on the driver; each
    query runs as its own Spark job.  Every check is reported with the status that
    :func:`run_check` gives; none stops the others.
    """
    rows = []
    for check in checks.select("check_id", "query", "operation", "value").orderBy("check_id").collect():
        observed, status = run_check(spark, check["query"], check["operation"], check["value"])
        rows.append((check["check_id"], observed, check["operation"], check["value"], status))
    return spark.createDataFrame(rows, CHECK_REPORT)


def raise_on_failures(report: DataFrame, name_col: str = "check_id") -> DataFrame:
    """Raise :class:`CheckFailed` when any report row's status is not 'pass'; else return the report."""
    bad = report.where(F.col("status") != "pass").select(name_col, "status").collect()
    if bad:
        listed = ", ".join(f"{r[0]} ({r[1]})" for r in bad)
        raise CheckFailed(f"checks not passed: {listed}")
    return report


@dataclass(frozen=True)
class CountCheck:
    """One standard count check: a count over a table compared with a constant."""

    name: str
    table: str
    count: Column
    operation: str
    expected: int
    layer: str


WAREHOUSE_REPORT = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

_DIM_KEYS = {"creators_d": "creator_id", "posts_d": "post_id", "subreddits_d": "subreddit_id"}


def warehouse_check_specs(ds: str) -> list[CountCheck]:
    """The eleven standard checks for run day ``ds``, in report order."""
    day = F.col("snapshot_date") == F.lit(ds)
    specs = [
        CountCheck(f"{t}_rows", t, F.count_if(day), ">", 0, "snapshot")
        for t in ("creators_snapshot", "posts_snapshot", "subreddits_snapshot")
    ]
    specs += [
        CountCheck(f"{t}_null_keys", t, F.count_if(F.col(k).isNull()), "=", 0, "dimension")
        for t, k in _DIM_KEYS.items()
    ]
    specs += [CountCheck(f"{t}_rows", t, F.count(F.lit(1)), ">", 0, "dimension") for t in _DIM_KEYS]
    null_key = F.col("creator_id").isNull() | F.col("subreddit_id").isNull() | F.col("post_id").isNull()
    specs += [
        CountCheck("post_fact_null_keys", "post_fact", F.count_if(null_key), "=", 0, "fact"),
        CountCheck("post_fact_rows", "post_fact", F.count_if(F.col("dt") == F.lit(ds)), ">", 0, "fact"),
    ]
    return specs


def _status(observed: Column, operation: str, expected: int) -> Column:
    cmp = {"=": observed == expected, ">": observed > expected, "<": observed < expected}[operation]
    return F.when(cmp, F.lit("pass")).otherwise(F.lit("fail"))


def evaluate_checks(tables: Mapping[str, DataFrame], specs: list[CountCheck]) -> DataFrame:
    """Report rows of the given checks: one aggregate per table, all checks of a table
    merged into it, tables unioned into one job."""
    parts = []
    by_table: dict[str, list[CountCheck]] = {}
    for spec in specs:
        by_table.setdefault(spec.table, []).append(spec)
    for table, checks in by_table.items():
        agg = tables[table].agg(*[c.count.alias(f"_c{i}") for i, c in enumerate(checks)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("check_name"),
                        F.lit(c.table).alias("table_name"),
                        F.col(f"_c{i}").cast("long").alias("observed"),
                        F.lit(c.operation).alias("operation"),
                        F.lit(c.expected).cast("long").alias("expected"),
                        _status(F.col(f"_c{i}"), c.operation, c.expected).alias("status"),
                    )
                    for i, c in enumerate(checks)
                ]
            )
        )
        parts.append(agg.select(rows.alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_checks(tables: Mapping[str, DataFrame], ds: str) -> DataFrame:
    """The eleven standard count checks on snapshots, dimensions and facts for run day ``ds``."""
    return evaluate_checks(tables, warehouse_check_specs(ds))


def table_partition_check(
    spark: SparkSession,
    df: DataFrame,
    start: str,
    end: str,
    dt_field: str = "snapshot_date",
) -> DataFrame:
    """For each day from ``start`` to ``end`` inclusive, whether ``df`` has a row whose
    ``dt_field`` equals the day as ``YYYY-MM-DD`` text."""
    last = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    days = date_spine(spark, start, last, "_d").select(F.date_format("_d", "yyyy-MM-dd").alias("ds"))
    present = df.select(F.col(dt_field).alias("ds")).distinct().withColumn("_hit", F.lit(True))
    joined = days.join(present, "ds", "left")
    return joined.select("ds", F.coalesce("_hit", F.lit(False)).alias("found"))


def day_has_rows(df: DataFrame, ds: str, dt_field: str = "snapshot_date") -> bool:
    """Whether a day-partitioned table has any row for ``ds``; reads at most one row."""
    return len(df.where(F.col(dt_field) == F.lit(ds)).limit(1).take(1)) > 0


def constraint_audit(
    post_logs: DataFrame,
    creators_snapshot: DataFrame,
    posts_snapshot: DataFrame,
    subreddits_snapshot: DataFrame,
    post_fact: DataFrame,
    creators_d: DataFrame,
    posts_d: DataFrame,
    subreddits_d: DataFrame,
) -> DataFrame:
    """Breaches of the declared NOT NULL, width and key rules; nothing is truncated or removed.

    Width rules count values longer than the declared number of UTF-8 bytes;
    key rules count rows whose non-NULL key occurs more than once.
    """
    tables = {
        "post_logs": post_logs,
        "creators_snapshot": creators_snapshot,
        "posts_snapshot": posts_snapshot,
        "subreddits_snapshot": subreddits_snapshot,
        "post_fact": post_fact,
        "creators_d": creators_d,
        "posts_d": posts_d,
        "subreddits_d": subreddits_d,
    }
    scalar_rules: dict[str, list[tuple[str, str, Column]]] = {
        "creators_snapshot": [
            (c, "not_null", F.count_if(F.col(c).isNull()))
            for c in ("creator_id", "object_type_id", "name", "is_blocked", "is_active")
        ],
        "posts_snapshot": [("post_id", "not_null", F.count_if(F.col("post_id").isNull()))],
        "subreddits_snapshot": [("subreddit_id", "not_null", F.count_if(F.col("subreddit_id").isNull()))],
        "post_fact": [
            (c, "not_null", F.count_if(F.col(c).isNull()))
            for c in ("creator_id", "subreddit_id", "post_id", "created_at", "dt")
        ],
        "post_logs": [
            ("title", "width_500", F.count_if(F.octet_length("title") > 500)),
            ("url", "width_2500", F.count_if(F.octet_length("url") > 2500)),
        ],
        "posts_d": [
            ("title", "width_500", F.count_if(F.octet_length("title") > 500)),
            ("url_link", "width_2500", F.count_if(F.octet_length("url_link") > 2500)),
        ],
    }
    parts = []
    for table, rules in scalar_rules.items():
        agg = tables[table].agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"_r{i}").cast("long").alias("breaches"),
                    )
                    for i, (col, rule, _) in enumerate(rules)
                ]
            )
        )
        parts.append(agg.select(rows.alias("r")).select("r.*"))
    for table, key in [("creators_d", "creator_id"), ("posts_d", "post_id"), ("subreddits_d", "subreddit_id"), ("post_fact", "event_id")]:
        dupes = (
            tables[table]
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("breaches"))
        )
        parts.append(
            dupes.select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), "breaches"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_audit(
    fact: DataFrame,
    creators: DataFrame,
    subreddits: DataFrame,
    posts: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Fact rows, over all days, whose foreign key is NULL or finds no dimension row.

    One pass over the fact: each dimension contributes a match marker through
    a left join (calendar and communities broadcast after a size check), then
    one aggregate counts the misses of all four keys.
    """
    def marks(dim: DataFrame, key: str, alias: str) -> DataFrame:
        return dim.select(F.col(key).alias(f"_{alias}_key"), F.lit(True).alias(f"_{alias}_hit")).distinct()

    c = marks(creators, "creator_id", "c")
    s = broadcast_if_small(marks(subreddits, "subreddit_id", "s"))
    p = marks(posts, "post_id", "p")
    d = broadcast_if_small(marks(dates, "date", "d"))
    keys = fact.select("creator_id", "subreddit_id", "post_id", "created_at")
    joined = (
        join_with_common_key(keys, c, "creator_id", "_c_key", UNKNOWN_CREATOR, spread="post_id")
        .join(s, F.col("subreddit_id") == F.col("_s_key"), "left")
        .join(p, F.col("post_id") == F.col("_p_key"), "left")
        .join(d, F.col("created_at") == F.col("_d_key"), "left")
    )
    agg = joined.agg(
        *[F.count_if(F.col(f"_{a}_hit").isNull()).alias(fk) for fk, a in [("creator_id", "c"), ("subreddit_id", "s"), ("post_id", "p"), ("created_at", "d")]]
    )
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).cast("long").alias("orphans")) for fk in ["creator_id", "subreddit_id", "post_id", "created_at"]])
        ).alias("r")
    ).select("r.*")
