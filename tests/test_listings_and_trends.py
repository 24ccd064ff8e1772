"""Listings hour by hour, stored files field by field, and new words, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from forum_warehouse.operators.relational import concat_listings, sort_rows
from forum_warehouse.schemas import  LISTING_RESPONSES

from .fixtures import UTC, captures, observation


def _body(*names):
    """A saved listing response; ``None`` stands for a child without a name."""
    return json.dumps({"kind": "Listing", "data": {"children": [{"kind": "t3", "data": {"name": n} if n else {}} for n in names]}})


def _responses(spark, rows):
    columns = [f.name for f in LISTING_RESPONSES.fields]
    return spark.createDataFrame([tuple(dict(zip(("community", "listing_type", "capture_date", "capture_hour", "body"), r))[c] for c in columns) for r in rows], LISTING_RESPONSES)


def test_rows_are_sorted(spark):
    rows = spark.createDataFrame([(i * 7 % 100, i % 3) for i in range(100)], "n int, g int").repartition(6)
    assert [r.n for r in sort_rows(rows, ["n"]).collect()] == list(range(100))
    assert [tuple(r) for r in sort_rows(rows, [F.col("g").desc(), "n"]).collect()] == sorted(map(tuple, rows.collect()), key=lambda r: (-r[1], r[0]))


def _post(name, day, title, **more):
    created = dt.datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp() if day else None
    return ("f", "2022-12-09", 1, None, observation(name=name, created_utc=created, title=title, **more))


def _subscribers(spark, counts):
    return captures(spark, [("f", day, 3, None, observation(subreddit_id=c, subreddit_subscribers=n, name=f"{c}{day}", author_fullname="")) for c, day, n in counts])
