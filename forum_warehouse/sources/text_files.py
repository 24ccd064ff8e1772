"""CSV exports and the staging loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forum_warehouse.schemas import conform
from forum_warehouse.sources.parquet import read_day


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a typed CSV with one header line per file; a bad line, or a header that
    differs from the schema's names or their order, fails the load.

    ``True``/``False`` parse as booleans and empty fields as NULL.
    """
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)


def csv_write(df: DataFrame, path: str, one_file: bool = False) -> None:
    """Export as CSV with one header line per file and no index column.

    ``one_file`` is for tables of bounded size, such as a calendar.
    """
    (df.coalesce(1) if one_file else df).write.mode("overwrite").option("header", True).csv(path)


class UnsupportedFileType(ValueError):
    """Staging only reads ``parquet`` and ``csv``."""


def stage_load(
    spark: SparkSession,
    path: str,
    file_type: str,
    schema: T.StructType,
    partition_col: str | None = None,
    ds: str | None = None,
) -> DataFrame:
    """Stage a source in its declared column order and types.

    ``parquet`` reads one ``<partition_col>=<ds>`` directory when a day is given,
    ``csv`` reads with a header line.  Any other format is an error.
    """
    kind = file_type.lower()
    target = schema
    if kind == "parquet":
        if ds is not None and partition_col is not None:
            df = read_day(spark, path, partition_col, ds, schema)
            target = T.StructType([f for f in schema.fields if f.name != partition_col])
        else:
            df = spark.read.parquet(path)
    elif kind == "csv":
        df = csv_scan(spark, path, schema)
    else:
        raise UnsupportedFileType(f"cannot stage file type {file_type!r}; use parquet or csv")
    return conform(df, target)
