"""Building the warehouse on storage: the daily build, backfills, the daily run and upserts.

Tables live under one root folder:

* ``processed/date=<ds>``, ``post_logs/snapshot_date=<ds>``: the ingested days,
* ``creators_snapshot``, ``posts_snapshot``, ``subreddits_snapshot``: by ``snapshot_date``,
* ``creators_d``, ``posts_d``, ``subreddits_d``: whole-table dimensions,
* ``post_fact/dt=<ds>``: engagement facts,
* ``creators_d_versions``: a dimension version per day, written by :func:`upsert_creators_dim`.

Every write replaces whole days or whole tables, so a failed run is repaired
by running the same day again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.plans import model
from forum_warehouse.plans.landing_reports import file_readiness_check
from forum_warehouse.plans.loads import load_logs, process_and_store, store_history
from forum_warehouse.plans.quality import (
    WAREHOUSE_REPORT,
    day_has_rows,
    evaluate_checks,
    warehouse_check_specs,
)
from forum_warehouse.schemas import (
    CREATORS_DIM,
    CREATORS_SNAPSHOT,
    POST_FACT,
    POST_LOGS,
    POSTS_DIM,
    POSTS_SNAPSHOT,
    PROCESSED,
    SUBREDDITS_DIM,
    SUBREDDITS_SNAPSHOT,
)
from forum_warehouse.sources.parquet import (
    publish_table,
    read_published,
    read_table,
    replace_partition,
    replace_table,
    write_day_partitions,
)

TABLES = {
    "processed": (PROCESSED, "date"),
    "post_logs": (POST_LOGS, "snapshot_date"),
    "creators_snapshot": (CREATORS_SNAPSHOT, "snapshot_date"),
    "posts_snapshot": (POSTS_SNAPSHOT, "snapshot_date"),
    "subreddits_snapshot": (SUBREDDITS_SNAPSHOT, "snapshot_date"),
    "creators_d": (CREATORS_DIM, None),
    "posts_d": (POSTS_DIM, None),
    "subreddits_d": (SUBREDDITS_DIM, None),
    "post_fact": (POST_FACT, "dt"),
}

_SNAPSHOTS = {
    "creators_snapshot": (model.creators_snapshot, "creators_d", "creator_id"),
    "posts_snapshot": (model.posts_snapshot, "posts_d", "post_id"),
    "subreddits_snapshot": (model.subreddits_snapshot, "subreddits_d", "subreddit_id"),
}


_log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """A stage of a daily run failed."""


class MissingDay(RuntimeError):
    """The post log has no row for the requested run day."""


@dataclass(frozen=True)
class Warehouse:
    """Paths and typed reads of the warehouse tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        schema, _ = TABLES[table]
        return read_table(self.spark, self.path(table), schema)


def write_snapshots(wh: Warehouse, logs: DataFrame) -> None:
    """Write the three snapshots of every day in ``logs``; other days stay."""
    for snap, (build, _, _) in _SNAPSHOTS.items():
        # Post states are many and never shared by many rows, so they are dealt to days first and need no second shuffle.
        in_day_order = snap == "posts_snapshot"
        rows = logs.repartitionByRange("snapshot_date", "name", "title") if in_day_order else logs
        write_day_partitions(build(rows), wh.path(snap), by="snapshot_date", in_day_order=in_day_order)


def build_history(wh: Warehouse, logs: DataFrame) -> None:
    """Write the snapshots and facts of every day in ``logs``, one partitioned write per table; other days stay."""
    write_snapshots(wh, logs)
    # Numbering leaves the facts in day order.
    write_day_partitions(model.post_fact(logs), wh.path("post_fact"), by="dt", cluster_by=["subreddit_id"], in_day_order=True)


def build_dimensions(wh: Warehouse, ds: str) -> None:
    """Rebuild the three dimensions from the stored snapshots, as of day ``ds``."""
    for _, dim, _ in _SNAPSHOTS.values():
        _build_dimension(wh, dim, ds)


def _build_dimension(wh: Warehouse, dim: str, ds: str) -> None:
    if dim == "creators_d":
        df = model.creators_dim(wh.read("creators_snapshot"))
    elif dim == "subreddits_d":
        df = model.subreddits_dim(wh.read("subreddits_snapshot"))
    else:
        df = model.posts_dim(wh.read("posts_snapshot"), ds=ds, scope="day")
    replace_table(df, wh.path(dim), sort_by=[df.columns[0]])


# The tables of a run day in the order they are built, each with those it is built from.
BUILD_ORDER: dict[str, tuple[str, ...]] = {
    **{snap: () for snap in _SNAPSHOTS},
    **{dim: (snap,) for snap, (_, dim, _) in _SNAPSHOTS.items()},
    "post_fact": (*_SNAPSHOTS, *(dim for _, dim, _ in _SNAPSHOTS.values())),
}


def build_table(wh: Warehouse, table: str, day: DataFrame, ds: str) -> None:
    """Build one warehouse table for run day ``ds``, whose post log rows are ``day``."""
    if table in _SNAPSHOTS:
        replace_partition(_SNAPSHOTS[table][0](day, ds), wh.path(table), "snapshot_date", ds)
    elif table == "post_fact":
        replace_partition(model.post_fact(day, ds), wh.path(table), "dt", ds)
    else:
        _build_dimension(wh, table, ds)


def build_warehouse_day(wh: Warehouse, ds: str) -> DataFrame:
    """Build run day ``ds``: three snapshots, three dimensions and the fact, checked between layers.

    A failed snapshot check keeps its dimension from being rebuilt, and any
    failed dimension check stops the fact load; checks of tables not rebuilt
    are reported as 'skipped'.  Returns the eleven-check report.
    """
    logs = wh.read("post_logs")
    if not day_has_rows(logs, ds):
        raise MissingDay(f"post_logs has no rows for {ds}")
    day = logs.where(F.col("snapshot_date") == F.lit(ds)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        specs = warehouse_check_specs(ds)
        by_name = {s.name: s for s in specs}
        results: dict[str, tuple] = {}

        def run(names: list[str]) -> None:
            chosen = [by_name[n] for n in names]
            tables = {s.table: wh.read(s.table) for s in chosen}
            for r in evaluate_checks(tables, chosen).collect():
                results[r["check_name"]] = tuple(r)

        for snap in _SNAPSHOTS:
            build_table(wh, snap, day, ds)
        run([f"{s}_rows" for s in _SNAPSHOTS])

        dims_ok = True
        for snap, (_, dim, _) in _SNAPSHOTS.items():
            names = [f"{dim}_null_keys", f"{dim}_rows"]
            if results[f"{snap}_rows"][5] != "pass":
                dims_ok = False
                continue
            build_table(wh, dim, day, ds)
            run(names)
            dims_ok = dims_ok and all(results[n][5] == "pass" for n in names)

        if dims_ok:
            build_table(wh, "post_fact", day, ds)
            run(["post_fact_null_keys", "post_fact_rows"])
    finally:
        day.unpersist()

    rows = [results.get(s.name, (s.name, s.table, None, s.operation, s.expected, "skipped")) for s in specs]
    return wh.spark.createDataFrame(rows, WAREHOUSE_REPORT)


def missing_days(wh: Warehouse, start: str, end: str) -> list[str]:
    """The days from ``start`` to ``end`` without a row in the post log."""
    span = wh.spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    logged = wh.read("post_logs").where(F.col("snapshot_date").between(start, end)).select("snapshot_date").distinct()
    days = span.select(F.date_format("day", "yyyy-MM-dd").alias("snapshot_date")).join(logged, "snapshot_date", "left_anti")
    return sorted(r[0] for r in days.collect())


def backfill(wh: Warehouse, start: str, end: str) -> DataFrame:
    """Build snapshots and facts for every day from ``start`` to ``end`` at once.

    The result equals running :func:`build_warehouse_day` for each day in
    order: each history table gets one partitioned write replacing the days
    present, and the dimensions are rebuilt once, as of ``end``.  Before anything
    is written, days without logs are reported to the log and left out; a range
    without any logs fails.  Returns row counts per table and day, and per dimension.
    """
    logs = wh.read("post_logs").where(F.col("snapshot_date").between(start, end))
    if not logs.limit(1).take(1):
        raise MissingDay(f"post_logs has no rows between {start} and {end}")
    missing = missing_days(wh, start, end)
    if missing:
        _log.warning("no post logs for %s; left out of the backfill", ", ".join(missing))
    build_history(wh, logs)
    build_dimensions(wh, end)

    parts = []
    for table, (_, col) in TABLES.items():
        if table == "processed":
            continue
        df = wh.read(table)
        if col is None:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("day"), "rows"
            ))
        else:
            parts.append(
                df.where(F.col(col).between(start, end))
                .groupBy(F.col(col).alias("day"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), "day", "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGE_REPORT = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def daily_run(wh: Warehouse, captures: DataFrame, landing_files: DataFrame, ds: str) -> DataFrame:
    """One run day end to end: check the landing area, process the day's captures,
    load the post log and build the warehouse, reporting each stage.

    Each stage replaces whole days, so rerunning after a stop resumes cleanly.  A stage that finds nothing, whose
    checks do not pass or that raises is 'failed' (an exception goes to the log), and the stages after it are
    'skipped'.  ``rows`` counts what the stage wrote in this run, NULL if it raised or was skipped.
    The report is returned either way; :func:`require_completed` ends the run as failed.
    """

    def file_check() -> tuple[bool, int]:
        readiness = file_readiness_check(wh.spark, landing_files, ds, ds).first()
        return readiness["found"], readiness["files"]

    def process() -> tuple[bool, int]:
        process_and_store(captures, wh.path("processed"), ds)
        return True, wh.read("processed").where(F.col("date") == F.lit(ds)).count()

    def load() -> tuple[bool, int]:
        load_logs(wh.spark, wh.path("processed"), wh.path("post_logs"), ds)
        rows = wh.read("post_logs").where(F.col("snapshot_date") == F.lit(ds)).count()
        return rows > 0, rows

    def build() -> tuple[bool, int]:
        checks = {r["check_name"]: r for r in build_warehouse_day(wh, ds).collect()}
        # The check of the fact's rows counts those of the day; a fact that was not loaded has none.
        return all(r["status"] == "pass" for r in checks.values()), checks["post_fact_rows"]["observed"] or 0

    report: list[tuple] = []
    for stage, run in (("file_check", file_check), ("process", process), ("load_logs", load), ("warehouse", build)):
        if report and report[-1][1] != "ok":
            report.append((stage, "skipped", None))
            continue
        try:
            ok, rows = run()
            report.append((stage, "ok" if ok else "failed", rows))
        except Exception:
            _log.exception("stage %s of run day %s failed", stage, ds)
            report.append((stage, "failed", None))
    return wh.spark.createDataFrame(report, STAGE_REPORT)


def require_completed(report: DataFrame) -> None:
    """Fail if a stage in the report of :func:`daily_run` failed, so that a scheduler sees it."""
    failed = [r.stage for r in report.where(F.col("status") == "failed").collect()]
    if failed:
        raise RunFailed(f"failed stages: {', '.join(failed)}")


def load_history(wh: Warehouse, captures: DataFrame) -> None:
    """Process and load every capture day into the processed table and post log."""
    store_history(captures, wh.path("processed"))
    load_logs(wh.spark, wh.path("processed"), wh.path("post_logs"))


def upsert_creators_dim(wh: Warehouse, ds: str, previous: str | None) -> None:
    """Merge day ``ds``'s creator states into the dimension version of ``previous``.

    Creators seen on ``ds`` take their state of that day (ties broken as in
    the full rebuild), new creators are added, others stay.  The merged table
    is published whole as version ``ds``, so readers see the version's former contents
    or the new ones, never a mix; rerunning the day publishes the same rows again.
    """
    versions = wh.path("creators_d_versions")
    day = wh.read("creators_snapshot").where(F.col("snapshot_date") == F.lit(ds))
    today = model.creators_dim(day)
    if previous is None:
        merged = today
    else:
        old = read_published(wh.spark, versions, previous, CREATORS_DIM)
        kept = old.join(today, old["creator_id"].eqNullSafe(today["creator_id"]), "left_anti")
        merged = kept.unionByName(today)
    publish_table(merged, versions, ds, sort_by=["creator_id"])


def read_creators_version(wh: Warehouse, ds: str) -> DataFrame:
    """The upserted creator dimension as of ``ds``."""
    return read_published(wh.spark, wh.path("creators_d_versions"), ds, CREATORS_DIM)


def snapshot_history(wh: Warehouse) -> None:
    """Write the three snapshot tables for every day of the post log in one write each."""
    write_snapshots(wh, wh.read("post_logs"))
