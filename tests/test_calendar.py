"""Calendar laws and holiday date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forum_warehouse.functions.dates import nth_weekday_of_month, with_easter_sunday
from forum_warehouse.plans import calendar
from forum_warehouse.tables import read_input


def test_calendar_laws(spark, sf0001):
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, sf0001, "holiday_rules")))
    assert cal.count() == 396
    assert cal.select("date_utc").distinct().count() == 396
    first = cal.where(F.col("date_utc") == 1672531200.0).first()
    assert (first.day_name, first.month_name, first.weekday, first.week, first.year, first.day, first.month) == (
        "Sunday", "January", 6, 52, 2023, 1, 1,
    )
    last = cal.agg(F.max("date_utc")).first()[0]
    assert dt.datetime.fromtimestamp(last, dt.timezone.utc).date() == dt.date(2023, 12, 31)


def test_nth_and_last_weekday(spark):
    df = spark.createDataFrame([(2023, 11, 3, 4), (2023, 5, 0, -1), (2023, 9, 0, 1)], "y int, m int, wd int, n int")
    got = [r[0] for r in df.select(nth_weekday_of_month(F.col("y"), F.col("m"), F.col("wd"), F.col("n"))).collect()]
    assert got == [dt.date(2023, 11, 23), dt.date(2023, 5, 29), dt.date(2023, 9, 4)]


def test_easter_matches_known_dates(spark):
    known = {2000: (4, 23), 2008: (3, 23), 2019: (4, 21), 2022: (4, 17), 2023: (4, 9), 2024: (3, 31), 2038: (4, 25)}
    df = spark.createDataFrame([(y,) for y in known], "year int")
    got = {r.year: r.easter for r in with_easter_sunday(df, "year", "easter").collect()}
    assert got == {y: dt.date(y, m, d) for y, (m, d) in known.items()}


def test_weekend_shift_and_same_day_names(spark):
    # made-up rules: two holidays of one country on one Saturday, one shifted to Monday
    rules = spark.createDataFrame(
        [
            (1, "US", "B Day", "fixed", 7, 1, None, None, 0, None, 2023, 2023),
            (2, "US", "A Day", "fixed", 7, 1, None, None, 0, None, 2023, 2023),
            (3, "UK", "Shifted", "fixed", 7, 1, None, None, 0, "next_monday", 2023, 2023),
            (4, "AU", "Friday", "fixed", 7, 1, None, None, 0, "nearest_weekday", 2023, 2023),
        ],
        "rule_id bigint, country string, name string, kind string, month int, day int, weekday int, n int, "
        "offset_days int, weekend_shift string, first_year int, last_year int",
    )
    table = {r.rule_id: r.date for r in calendar.holiday_table(rules).collect()}
    assert table == {1: dt.date(2023, 7, 1), 2: dt.date(2023, 7, 1), 3: dt.date(2023, 7, 3), 4: dt.date(2023, 6, 30)}
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(rules))
    day = cal.where(F.col("date_utc") == 1688169600.0).first()
    assert day.united_state_holidays == "A Day; B Day"
    assert day.is_united_state_holiday is True
    assert day.united_kingdom_holidays is None and day.is_united_kingdom_holiday is False
