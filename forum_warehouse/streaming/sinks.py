"""Sinks for streaming results on plain Parquet.

Update-mode results are kept as a log of micro-batches: each batch's changed
rows are written to their own ``batch_id=<n>`` folder, overwritten if the
batch is replayed after a failure, so a restart neither loses nor doubles
rows.  The current table is, per key, the rows of the newest batch holding
that key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.sources.parquet import path_exists


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows under its batch id.

    Rewriting the same batch id replaces its folder, so replays are idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """Per key, every row of the newest batch that wrote the key; None before any batch.

    A key's row set is replaced as a whole, which lets one key carry several
    rows (such as all sessions of a post) that a later batch recomputes.
    """
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("_newest"))
    cond = [log[k].eqNullSafe(newest[k]) for k in keys] + [log["batch_id"] == newest["_newest"]]
    return log.join(newest, cond, "left_semi").drop("batch_id")
