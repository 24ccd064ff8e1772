"""One run day built under the user's own checks, each table checked before anything is built from it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.plans.quality import day_has_rows, run_check
from forum_warehouse.plans.warehouse import BUILD_ORDER, MissingDay, Warehouse, build_table
from forum_warehouse.session import configure

LAYER_REPORT = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def checked_warehouse_build(wh: Warehouse, ds: str, checks: DataFrame) -> DataFrame:
    """Build run day ``ds`` table by table, running each table's checks before what depends on it.

    ``checks`` has ``check_id``, ``table_name``, ``query``, ``operation`` and ``value``; it is configuration
    and read on the driver.  A query reads the tables built so far in this run by their names, and ``:ds`` is
    the run day.  Its views live in a session of their own, so runs in one application do not meet.

    A check that does not pass stops the tables built from its table: a snapshot's dimension and the fact, or
    the fact.  They keep their earlier contents, and their checks are reported as 'skipped'.  A check on an
    unknown table is 'rejected' and stops nothing.  Every check is reported; pass the report to
    :func:`forum_warehouse.plans.quality.raise_on_failures` to end the run as failed.
    """
    logs = wh.read("post_logs")
    if not day_has_rows(logs, ds):
        raise MissingDay(f"post_logs has no rows for {ds}")
    by_table: dict[str, list] = {}
    for check in checks.select("check_id", "table_name", "query", "operation", "value").orderBy("check_id").collect():
        by_table.setdefault(check.table_name, []).append(check)
    views = Warehouse(configure(wh.spark.newSession()), wh.root)
    day = logs.where(F.col("snapshot_date") == F.lit(ds)).persist(StorageLevel.MEMORY_AND_DISK)
    report, unsound = [], set()
    try:
        for table, sources in BUILD_ORDER.items():
            own = by_table.pop(table, [])
            if unsound.intersection(sources):
                unsound.add(table)
                found = [(None, "skipped") for _ in own]
            else:
                build_table(wh, table, day, ds)
                views.read(table).createOrReplaceTempView(table)
                found = [run_check(views.spark, c.query, c.operation, c.value, {"ds": ds}) for c in own]
                if any(status != "pass" for _, status in found):
                    unsound.add(table)
            report += [(c.check_id, table, seen, c.operation, c.value, status) for c, (seen, status) in zip(own, found)]
    finally:
        day.unpersist()
    report += [(c.check_id, c.table_name, None, c.operation, c.value, "rejected") for own in by_table.values() for c in own]
    return wh.spark.createDataFrame(report, LAYER_REPORT)
