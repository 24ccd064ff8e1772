"""Table inventory, column profiles, counts and previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.operators.relational import count_rows_by, preview
from forum_warehouse.schemas import DECLARED_WIDTHS


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and number of top-level columns; one job for all."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long").alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, widths: Mapping[str, int] = DECLARED_WIDTHS, not_null: frozenset[str] = frozenset()) -> DataFrame:
    """Each column in table order: type name, declared width, nullability, the longest
    value in characters (string columns) and the NULL count, from one aggregate."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(f.name))).alias(f"_m{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_string = isinstance(f.dataType, T.StringType)
        rows.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.lit(widths.get(f.name)).cast("int").alias("declared_width"),
                F.lit(f.name not in not_null).alias("nullable"),
                (F.col(f"_m{i}") if is_string else F.lit(None)).cast("int").alias("max_length"),
                F.col(f"_n{i}").cast("long").alias("nulls"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rows_per_day(captures: DataFrame) -> DataFrame:
    """Raw capture rows per capture day, repeats included, ascending by day."""
    return count_rows_by(captures, "capture_date", alias="rows")


def first_creators(creators_d: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` creators with the smallest ids in binary order, all columns."""
    return preview(creators_d, n, order_by=[F.col("creator_id").asc()])
