"""Parquet tables: day-partitioned history tables and whole-table dimensions.

History tables live in ``<root>/<table>/<col>=<YYYY-MM-DD>/`` directories, so a
day filter prunes to one directory and a day can be replaced on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.schemas import SchemaMismatch


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_columns(spark: SparkSession, path: str, schema: T.StructType, by: str) -> None:
    """Fail if the files of any ``<by>=<value>`` folder of a table lack a declared column.

    Reading with a declared schema fills such a column with NULL, so the files' own schemas are
    compared; that reads one file footer per folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith(f"{by}=")] if fs.exists(hpath) else []
    for folder in folders:
        have = spark.read.parquet(folder.toString()).columns
        missing = [f.name for f in schema.fields if f.name not in have and f.name != by]
        if missing:
            raise SchemaMismatch(f"{folder.getName()} lacks columns: {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; a table not yet created reads as empty.

    Naming the partition column in ``schema`` keeps day values as text instead
    of letting Spark infer them as dates.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_day(spark: SparkSession, path: str, col: str, ds: str, schema: T.StructType) -> DataFrame:
    """Read one ``<col>=<ds>`` directory, without the partition column."""
    day_schema = T.StructType([f for f in schema.fields if f.name != col])
    day_path = f"{path}/{col}={ds}"
    if not path_exists(spark, day_path):
        return spark.createDataFrame([], day_schema)
    missing = [f.name for f in day_schema.fields if f.name not in spark.read.parquet(day_path).columns]
    if missing:
        raise SchemaMismatch(f"{col}={ds} lacks columns: {', '.join(missing)}")
    return spark.read.schema(day_schema).parquet(day_path)


def write_day_partitions(
    df: DataFrame, path: str, by: str = "date", cluster_by: list[str] | None = None, in_day_order: bool = False
) -> None:
    """Write by day, replacing only the days present in ``df``; other days stay.

    An empty input replaces nothing.  Rows are first rebalanced by day, so the number of files
    follows the size of the data: small days get one file, and Spark splits a large day at its
    advisory partition size.  Rows whose partitions already hold few days each, ``in_day_order``, are written
    without that shuffle.  Rows are sorted within each file by ``cluster_by``, for tight min/max statistics.
    """
    placed = df if in_day_order else df.hint("rebalance", F.col(by))
    ordered = placed.sortWithinPartitions(by, *(cluster_by or []))
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, col: str, ds: str, cluster_by: list[str] | None = None) -> None:
    """Replace the ``col = ds`` partition with the rows of ``df`` for that day, even with none.

    Writing the day's own directory in overwrite mode clears it first, so an
    empty day leaves an empty partition rather than yesterday's rows.
    """
    day = df.where(F.col(col) == F.lit(ds)).drop(col)
    if cluster_by:
        day = day.sortWithinPartitions(*cluster_by)
    day.write.mode("overwrite").parquet(f"{path}/{col}={ds}")


def replace_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace all rows of an unpartitioned table, sorted by key within each file."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def publish_table(df: DataFrame, path: str, version: str, sort_by: list[str] | None = None) -> None:
    """Store ``df`` as ``version`` of a table; readers see the former contents or the new ones, never a part.

    Rows go to a folder of their own.  Once they are complete, a small file that names the folder takes the place of
    the version's former one in a single rename.  Folders no longer named stay, for readers still at work.
    """
    folder = f"data-{uuid.uuid4().hex}"
    replace_table(df, f"{path}/{folder}", sort_by)
    context = df.sparkSession.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    new, current = (hadoop.Path(f"{path}/{name}") for name in (f"{folder}.current", f"{version}.current"))
    out = new.getFileSystem(context._jsc.hadoopConfiguration()).create(new)
    out.write(bytearray(folder, "ascii"))
    out.close()
    options = context._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(new.toUri(), context._jsc.hadoopConfiguration()).rename(new, current, options)


def read_published(spark: SparkSession, path: str, version: str, schema: T.StructType) -> DataFrame:
    """The current contents of a version stored by :func:`publish_table`."""
    folder = spark.read.text(f"{path}/{version}.current").first()[0]
    return read_table(spark, f"{path}/{folder}", schema)
