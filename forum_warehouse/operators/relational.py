"""Relational building blocks: projections, distinct states, latest rows, numbering.

Everything here is plain DataFrame code.  Two choices matter at scale:

* :func:`latest_per_key` keeps one whole row per key with a ``max`` over a
  struct of the ordering columns.  That is an aggregate with a map-side
  partial step, so a key holding a third of all rows never lands whole in one
  task, unlike a ``row_number`` window over the key.
* :func:`row_positions` numbers rows in a total order without a window over the
  whole order: rows are range-partitioned on the full sort key (which splits a
  hot leading key across tasks), pinned with a reliable checkpoint, counted per
  partition, and each row gets its partition's offset plus its index in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.session import shared_dir

# Largest small side that may be broadcast to every task: a row count, and the bytes of all its values.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Identical rows are expanded from their count in runs of this many.
COPIES_AT_ONCE = 100_000


def stamp_date(df: DataFrame, col: str, ds: str) -> DataFrame:
    """Add the run day as a constant ``YYYY-MM-DD`` string column."""
    return df.withColumn(col, F.lit(ds))


def project_rename(df: DataFrame, mapping: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Pick columns or expressions and give each its output name."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for src, dst in mapping])


def filter_day(df: DataFrame, col: str, ds: str | None) -> DataFrame:
    """Keep one day when ``ds`` is given; prunes directory partitions on that column."""
    return df if ds is None else df.where(F.col(col) == F.lit(ds))


def filter_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where any of the listed keys is NULL."""
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal on every column, NULLs comparing equal."""
    return df.dropDuplicates()


def distinct_states(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the given columns, NULLs comparing equal."""
    return df.select(*cols).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One whole row per key: the first when ordered by ``order_by`` and then the
    remaining columns in schema order, each descending with NULLs last.

    NULL keys form one group.  The maximum of a struct compares field by field
    with NULL lowest, which is exactly that order, and it aggregates partially
    before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) + [c for c in rest if c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in rest])


def sort_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Total ascending sort, range-partitioned by Spark."""
    return df.orderBy(*cols)


def join_with_common_key(df: DataFrame, dimension: DataFrame, key: str, dim_key: str, common: str, spread: str) -> DataFrame:
    """Left join to a dimension when many rows of ``df`` hold the one key ``common``.

    Those rows meet their dimension row as a broadcast of that row alone, so they need no shuffle to one task; in the
    shuffle join for all other keys they, and rows without a key, are dealt out by the column ``spread``.
    """
    attributes = [c for c in dimension.columns if c != dim_key]
    one = F.broadcast(dimension.where(F.col(dim_key) == common).select(F.col(dim_key).alias("_common"), *[F.col(c).alias(f"_common_{c}") for c in attributes]))
    # No key starts with a NUL character.
    apart = F.concat(F.lit("\x00"), F.coalesce(F.col(spread).cast("string"), F.lit("")))
    dealt = F.when(F.col(key) != common, F.col(key)).otherwise(apart)
    joined = df.withColumn("_dealt", dealt).join(dimension.where(F.col(dim_key) != common), F.col("_dealt") == F.col(dim_key), "left")
    joined = joined.join(one, F.col(key) == F.col("_common"), "left")
    return joined.select(*[F.col(c) for c in df.columns], *[F.coalesce(c, f"_common_{c}").alias(c) for c in attributes])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (any ``n`` rows without one)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def concat_listings(*dfs: DataFrame) -> DataFrame:
    """Append listings by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """A table's row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_rows_by(df: DataFrame, col: str, alias: str = "rows") -> DataFrame:
    """Row count per value of one column, ascending by that value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(alias)).orderBy(col)


def count_where(df: DataFrame, predicate: Column, alias: str = "rows") -> DataFrame:
    """Number of rows matching a predicate."""
    return df.agg(F.count_if(predicate).alias(alias))


def _value_bytes(value: Column, dt: T.DataType) -> Column:
    """Measured bytes of one value: fixed widths as they are, texts and collections by their content."""
    if isinstance(dt, T.StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in dt.fields), F.lit(8))
    if isinstance(dt, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(dt, T.MapType):
        keys, values = (F.map_keys(value), T.ArrayType(dt.keyType)), (F.map_values(value), T.ArrayType(dt.valueType))
        return _value_bytes(*keys) + _value_bytes(*values)
    elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.NumericType, T.BooleanType, T.DatetimeType)):
        size = F.size(value) * 8
    elif isinstance(dt, T.ArrayType):
        size = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _value_bytes(x, dt.elementType))
    else:
        return F.lit(8)
    return F.lit(16) + F.coalesce(size.cast("long"), F.lit(0))


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes of all their values, in one scan."""
    row = sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(8))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row)).first()
    return rows, size or 0


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Broadcast ``df`` only after measuring it within ``max_rows`` and ``max_bytes``; else
    leave the join to shuffle.

    Use this on sides expected to be small (calendar, watch list, community
    dimension, per-partition statistics).  Measuring is one scan of that side.
    """
    rows, size = measured_bytes(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def _told_apart(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``_run`` and ``_copy``, which number identical rows.

    Identical rows are counted, then expanded again, so a repeated task gives every row the same
    numbers; no row needs a random mark.
    """
    last = F.col("_times") - 1
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_times"))
    runs = counted.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES_AT_ONCE))))
    left = F.least(last - F.col("_run") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE - 1))
    return runs.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), left))).drop("_times")


def _pinned_in_order(df: DataFrame, sort_cols: Sequence[Column], few_copies: bool = False) -> DataFrame:
    """Range-partition and sort rows, then checkpoint so partition contents stay fixed.

    All other columns and the number of each identical row end the sort key, so the order is
    total and many identical rows spread over several ranges instead of filling one task.
    Where rows have ``few_copies`` these are not numbered, which spares a shuffle; they lie side by side in one range.
    """
    shared_dir(df.sparkSession)
    told, marks = (df, []) if few_copies else (_told_apart(df), ["_run", "_copy"])
    keys = [*sort_cols, *[F.col(c).asc() for c in [*df.columns, *marks]]]
    return told.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*marks).checkpoint(eager=True)


def row_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None = None,
    out: str = "position",
    few_copies: bool = False,
) -> DataFrame:
    """Add the 0-based position of each row in ``order``, restarting per ``group``.

    Rows equal on the whole order get consecutive positions in any order among
    themselves.  Set ``few_copies`` where no row can have very many identical ones;
    it spares a shuffle.  Statistics are one row per (partition, group), so the offsets
    table is bounded by the partition count plus the group count.
    """
    sort_cols = ([F.col(group).asc_nulls_last()] if group else []) + list(order)
    pinned = _pinned_in_order(df, sort_cols, few_copies)
    pid = F.spark_partition_id()
    indexed = pinned.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"),
    )
    keys = ["_pid"] + ([group] if group else [])
    stats = indexed.groupBy(*keys).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*([group] if group else [])).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    offsets = broadcast_if_small(offsets.checkpoint(eager=True))
    joined = indexed.join(offsets, on=[indexed[k].eqNullSafe(offsets[k]) for k in keys], how="inner")
    return joined.select(
        *[indexed[c] for c in df.columns],
        (F.col("_offset") + indexed["_local"] - F.col("_first")).alias(out),
    )


def running_total_before(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    out: str = "before",
) -> DataFrame:
    """Sum of ``weight`` over all rows strictly earlier in ``order``.

    Used for competition ranks over distinct values: with ``weight`` the number
    of rows holding each value, rank = 1 + total before.  Rows are range
    partitioned and checkpointed; each partition is summed on its own and
    partition totals become broadcast offsets.
    """
    pinned = _pinned_in_order(df, list(order))
    pid = F.spark_partition_id()
    indexed = pinned.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"),
    )
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local_sums = indexed.select(
        *[F.col(c) for c in df.columns], "_pid", F.coalesce(F.sum(weight).over(within), F.lit(0)).alias("_in_part")
    )
    totals = indexed.groupBy("_pid").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    offsets = broadcast_if_small(offsets.checkpoint(eager=True))
    return local_sums.join(offsets, "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_in_part")).alias(out)
    )


def competition_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """Rank = 1 + number of rows with a strictly better ``value`` (ties share a rank).

    The ranking runs over distinct values with their multiplicities, so one
    value held by many rows costs one row.  The rank table, one row per
    distinct value, is broadcast back when its counted size allows, so a value
    shared by a third of the rows never skews a shuffle join.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_total_before(counts, [order], "_rows", out="_before")
    ranks = ranked.select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).cast("int").alias("_rank"))
    ranks = broadcast_if_small(ranks.checkpoint(eager=True))
    joined = df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value")), "left")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_rank").alias(out))
