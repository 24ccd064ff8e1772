"""User SQL over the warehouse, with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_transform(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run a user's query with named parameters such as ``:ds`` and ``IDENTIFIER(:schema || '.t')``.

    Values are bound, never pasted into the text, so a run date or schema name
    cannot change the query's meaning.
    """
    return spark.sql(sql, args=params)
