"""Small hand-built capture rows for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forum_warehouse.schemas import CAPTURES, OBSERVATION

FIELDS = [f.name for f in OBSERVATION.fields]
UTC = dt.timezone.utc


def observation(**values) -> dict:
    """An observation with every field NULL except those given."""
    row = {f: None for f in FIELDS}
    row.update(values)
    return row


def captures(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Capture rows from (source_file, capture_date, capture_hour, arrived_at or None, observation)."""
    out = []
    for source_file, day, hour, arrived, data in rows:
        if arrived is None:
            arrived = dt.datetime.fromisoformat(day).replace(tzinfo=UTC) + dt.timedelta(hours=hour, minutes=20)
        out.append((source_file, day, hour, arrived, data))
    return spark.createDataFrame(out, CAPTURES)


def golden(spark: SparkSession) -> DataFrame:
    """Seven observations over two days exercising dedup, ties, the sentinel creator,
    half-second rounding, a pre-calendar post and a day without media."""

    def post(author, fullname, blocked, sub, subscribers, name, created, score, gilded, media=None):
        return observation(
            author=author,
            author_fullname=fullname,
            author_is_blocked=blocked,
            subreddit="c" + sub[-1],
            subreddit_id=sub,
            subreddit_name_prefixed="r/c" + sub[-1],
            subreddit_subscribers=subscribers,
            subreddit_type="public",
            created_utc=created,
            domain="self.c",
            gilded=gilded,
            id=name[3:],
            name=name,
            score=score,
            title="title " + name,
            url="https://example.invalid/" + name,
            media=media,
        )

    return captures(
        spark,
        [
            ("f1", "2022-12-01", 9, None, post("ann", "t2_a", False, "t5_x", 100, "t3_p1", 1669852800.0, 10, 0)),
            ("f1b", "2022-12-01", 9, None, post("ann", "t2_a", False, "t5_x", 100, "t3_p1", 1669852800.0, 10, 0)),
            ("f2", "2022-12-01", 10, None, post("ann", "t2_a", False, "t5_x", 101, "t3_p1", 1669852800.0, 15, 1)),
            ("f2", "2022-12-01", 10, None, post("[deleted]", None, False, "t5_y", 50, "t3_p2", 1669852799.6, 3, 0)),
            ("f2", "2022-12-01", 10, None, post("bob", "t2_b", False, "t5_x", 101, "t3_p3", 1669766400.0, 7, 0, {"type": "embed", "event_id": "e1"})),
            ("f3", "2022-12-02", 0, None, post("ann", "t2_a", True, "t5_x", 99, "t3_p1", 1669852800.0, 40, 1)),
            ("f3", "2022-12-02", 0, None, post("cy", "t2_c", False, "t5_x", 99, "t3_p4", 1669939200.0, 1, 0)),
        ],
    )
