"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, ANSI casts and runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the warehouse builders assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs go there, never to a machine-local folder.
    When the setting is absent, the session's table warehouse folder
    (``spark.sql.warehouse.dir``), which a cluster also shares, is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the warehouse tables: ``forum_warehouse.root`` or a folder under the shared dir."""
    root = spark.conf.get("forum_warehouse.root", None)
    return (root or f"{shared_dir(spark)}/forum_warehouse").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the warehouse root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


class IterationStore:
    """Iteration state of an algorithm written as Parquet tables in one fresh shared folder.

    Reading a written table starts a new plan, so an iterative job neither
    keeps nor re-optimizes the lineage of earlier iterations, and a lost
    executor costs at most the current iteration.  ``close`` removes the
    folder this store made, and nothing else.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/iterations/{name}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def pin(self, df):
        self._n += 1
        path = f"{self.root}/{self._n:05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
