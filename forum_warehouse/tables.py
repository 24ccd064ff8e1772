"""Reading the warehouse's input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forum_warehouse.schemas import INPUT_TABLES


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(source_dir, name))


def register_inputs(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> None:
    """Expose input tables to SQL under their own names."""
    for name in names or list(INPUT_TABLES):
        read_input(spark, source_dir, name).createOrReplaceTempView(name)
