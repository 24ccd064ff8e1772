"""Holiday table, day calendar and the date dimension.

Holidays are expanded from a rules table (fixed dates, n-th and last
weekdays, weekday on or before a date, Easter offsets, weekend observance) with
date arithmetic in Spark, so the calendar needs no holiday library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.functions.columns import epoch_to_date
from forum_warehouse.functions.dates import (
    date_parts,
    date_spine,
    day_name,
    epoch_key,
    holiday_flag,
    iso_week,
    month_name,
    nth_weekday_of_month,
    observe_weekend,
    weekday_monday0,
    weekday_on_or_before,
    with_easter_sunday,
)
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.schemas import CALENDAR, COUNTRY_COLUMNS, DATES_DIM, conform
from forum_warehouse.session import shared_dir

# Default calendar range: start inclusive, end exclusive.
CALENDAR_START = "2022-12-01"
CALENDAR_END = "2024-01-01"

# Separator between the names of several holidays of one country on one day.
NAME_SEPARATOR = "; "


def _years(start: str, end: str) -> tuple[int, int]:
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end) - dt.timedelta(days=1)
    return first.year, last.year


def holiday_table(rules: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Dated holidays: one row per rule and year of the calendar range the rule covers.

    Years come from the range's bounds, so each rule is expanded with
    ``sequence`` instead of being joined to a table of years.  Shifted dates
    may fall outside the range.
    """
    y0, y1 = _years(start, end)
    lo = F.greatest(F.col("first_year"), F.lit(y0))
    hi = F.least(F.col("last_year"), F.lit(y1))
    per_year = rules.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("year"))
    per_year = with_easter_sunday(per_year, "year", "_easter")
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    kind, weekday = F.col("kind"), F.col("weekday")
    base = (
        F.when(kind == "fixed", F.make_date(year, month, day))
        .when(kind == "nth_weekday", nth_weekday_of_month(year, month, weekday, F.col("n")))
        .when(kind == "weekday_on_or_before", weekday_on_or_before(F.make_date(year, month, day), weekday))
        .when(kind == "easter", F.col("_easter"))
    )
    dated = per_year.select("country", "name", "rule_id", "weekend_shift", F.date_add(base, F.col("offset_days")).alias("_d"))
    return dated.select(
        "country",
        observe_weekend(F.col("_d"), F.col("weekend_shift")).alias("date"),
        "name",
        "rule_id",
    )


def holiday_names(holidays: DataFrame, countries: list[tuple[str, str]] = COUNTRY_COLUMNS) -> DataFrame:
    """One row per day with a holiday: ``<stem>_holidays`` per country, distinct names sorted
    by code point and joined, NULL where the country has none that day."""
    codes = [code for code, _ in countries]
    joined = (
        holidays.where(F.col("country").isin(codes))
        .groupBy("date", "country")
        .agg(F.array_join(F.array_sort(F.collect_set("name")), NAME_SEPARATOR).alias("names"))
    )
    pivoted = joined.groupBy("date").pivot("country", codes).agg(F.first("names"))
    return pivoted.select("date", *[F.col(code).alias(f"{stem}_holidays") for code, stem in countries])


def calendar_dataset(
    spark: SparkSession,
    holidays: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    countries: list[tuple[str, str]] = COUNTRY_COLUMNS,
) -> DataFrame:
    """The 18-column calendar, one row per day from ``start`` up to, not including, ``end``.

    ``week`` is the ISO week while ``year`` is the calendar year, so
    2023-01-01 is week 52 of year 2023.  Holiday names are bounded by the
    rules times the years; they are pinned with a checkpoint, so the join's
    inferred filters do not re-expand the holiday date arithmetic, and
    broadcast after a size check.
    """
    shared_dir(spark)
    spine = date_spine(spark, start, end, "date")
    names = broadcast_if_small(holiday_names(holidays, countries).checkpoint(eager=True))
    days = spine.join(names, "date", "left")
    d = F.col("date")
    holiday_cols = []
    for _, stem in countries:
        col = F.col(f"{stem}_holidays")
        holiday_cols += [col.alias(f"{stem}_holidays"), holiday_flag(col).alias(f"is_{stem}_holiday")]
    out = days.select(
        epoch_key(d).alias("date_utc"),
        *date_parts(d)[:1],
        day_name(d).alias("day_name"),
        iso_week(d).alias("week"),
        weekday_monday0(d).alias("weekday"),
        date_parts(d)[1],
        month_name(d).alias("month_name"),
        date_parts(d)[2],
        *holiday_cols,
    )
    return conform(out, CALENDAR)


def dates_dim(calendar: DataFrame) -> DataFrame:
    """The date dimension: the epoch key becomes a DATE, the other 17 columns pass through."""
    out = calendar.select(epoch_to_date("date_utc").alias("date"), *[c for c in calendar.columns if c != "date_utc"])
    return conform(out, DATES_DIM)


def holiday_list(calendar: DataFrame, country: str) -> DataFrame:
    """One country's holidays in date order; ``country`` is a calendar stem such as ``germany``."""
    stems = [stem for _, stem in COUNTRY_COLUMNS]
    if country not in stems:
        raise ValueError(f"unknown country {country!r}; use one of {', '.join(stems)}")
    col = F.col(f"{country}_holidays")
    return calendar.where(col.isNotNull()).select("date_utc", col.alias("holidays")).orderBy("date_utc")
