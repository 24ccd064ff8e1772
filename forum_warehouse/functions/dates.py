"""Calendar expressions: a day spine, date parts and holiday date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import date_to_epoch


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, col: str = "date") -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    first, stop = _as_date(start), _as_date(end)
    days = (stop - first).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(col)
    )


def date_parts(c: Column) -> list[Column]:
    """``day``, ``month`` and calendar ``year`` as BIGINT."""
    return [
        F.dayofmonth(c).cast("long").alias("day"),
        F.month(c).cast("long").alias("month"),
        F.year(c).cast("long").alias("year"),
    ]


def day_name(c: Column) -> Column:
    """Full English day name, e.g. ``Sunday``."""
    return F.date_format(c, "EEEE")


def month_name(c: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(c, "MMMM")


def iso_week(c: Column) -> Column:
    """ISO-8601 week number; 2023-01-01 is in week 52."""
    return F.weekofyear(c).cast("long")


def weekday_monday0(c: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(c).cast("long")


def holiday_flag(names: Column) -> Column:
    """True when a day carries a holiday name."""
    return names.isNotNull()


def epoch_key(c: Column) -> Column:
    """The calendar's key: the day's UTC midnight as float epoch seconds."""
    return date_to_epoch(c)


def with_easter_sunday(df: DataFrame, year: str, out: str) -> DataFrame:
    """Add Gregorian Easter Sunday of the ``year`` column, by the anonymous Gregorian computus.

    Each intermediate term is its own projection so the optimizer reuses it
    instead of re-inlining the whole formula into every later term.
    """
    y = F.col(year).cast("int")
    steps = [
        ("_ea", y % 19),
        ("_eb", F.floor(y / 100).cast("int")),
        ("_ec", y % 100),
        ("_ed", F.floor(F.col("_eb") / 4).cast("int")),
        ("_ee", F.col("_eb") % 4),
        ("_ef", F.floor((F.col("_eb") + 8) / 25).cast("int")),
        ("_eg", F.floor((F.col("_eb") - F.col("_ef") + 1) / 3).cast("int")),
        ("_eh", (19 * F.col("_ea") + F.col("_eb") - F.col("_ed") - F.col("_eg") + 15) % 30),
        ("_ei", F.floor(F.col("_ec") / 4).cast("int")),
        ("_ek", F.col("_ec") % 4),
        ("_el", (32 + 2 * F.col("_ee") + 2 * F.col("_ei") - F.col("_eh") - F.col("_ek")) % 7),
        ("_em", F.floor((F.col("_ea") + 11 * F.col("_eh") + 22 * F.col("_el")) / 451).cast("int")),
        ("_en", F.col("_eh") + F.col("_el") - 7 * F.col("_em") + 114),
    ]
    for name, expr in steps:
        df = df.withColumn(name, expr)
    df = df.withColumn(out, F.make_date(y, F.floor(F.col("_en") / 31).cast("int"), (F.col("_en") % 31) + 1))
    return df.drop(*[name for name, _ in steps])


def nth_weekday_of_month(year: Column, month: Column, weekday: Column, n: Column) -> Column:
    """The n-th given weekday (Monday = 0) of a month; ``n = -1`` is the last one."""
    first = F.make_date(year, month, F.lit(1))
    first_hit = F.date_add(first, F.pmod(weekday - F.weekday(first), F.lit(7)).cast("int"))
    last = F.last_day(first)
    last_hit = F.date_sub(last, F.pmod(F.weekday(last) - weekday, F.lit(7)).cast("int"))
    return F.when(n == -1, last_hit).otherwise(F.date_add(first_hit, ((n - 1) * 7).cast("int")))


def weekday_on_or_before(anchor: Column, weekday: Column) -> Column:
    """The latest given weekday (Monday = 0) that is not after ``anchor``."""
    return F.date_sub(anchor, F.pmod(F.weekday(anchor) - weekday, F.lit(7)).cast("int"))


def observe_weekend(date: Column, shift: Column) -> Column:
    """Move a weekend date to its observed weekday.

    ``next_monday`` moves Saturday and Sunday to the following Monday,
    ``nearest_weekday`` moves Saturday to Friday and Sunday to Monday, and a
    NULL shift keeps the date.
    """
    wd = F.weekday(date)
    return (
        F.when((shift == "next_monday") & (wd == 5), F.date_add(date, 2))
        .when((shift == "next_monday") & (wd == 6), F.date_add(date, 1))
        .when((shift == "nearest_weekday") & (wd == 5), F.date_sub(date, 1))
        .when((shift == "nearest_weekday") & (wd == 6), F.date_add(date, 1))
        .otherwise(date)
    )
