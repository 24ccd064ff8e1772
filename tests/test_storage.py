"""Sinks and sources: day replacement, empty days, reruns, CSV round trips and staging errors."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.plans import calendar, ingest, loads
from forum_warehouse.plans.loads import UnreadableFiles, load_files, load_logs, process_and_store, require_readable, store_processed
from forum_warehouse.plans.warehouse import Warehouse, load_history
from forum_warehouse.schemas import CALENDAR, POST_LOGS, PROCESSED, SchemaMismatch, conform
from forum_warehouse.sources.parquet import publish_table, read_published, read_table, replace_partition, write_day_partitions
from forum_warehouse.sources.text_files import UnsupportedFileType, csv_scan, csv_write, stage_load
from forum_warehouse.streaming.ingest import capture_file_stream, incremental_ingest
from forum_warehouse.tables import read_input

from .fixtures import captures, golden, observation


def test_dynamic_write_replaces_only_days_present(spark, tmp_dir):
    processed = ingest.processed_posts(golden(spark))
    store_processed(processed, tmp_dir)
    store_processed(processed.where(F.col("date") == "2022-12-02").limit(1), tmp_dir)
    back = read_table(spark, tmp_dir, PROCESSED)
    assert back.where(F.col("date") == "2022-12-01").count() == 4
    assert back.where(F.col("date") == "2022-12-02").count() == 1


def test_rerun_gives_same_rows(spark, tmp_dir):
    processed = ingest.processed_posts(golden(spark))
    store_processed(processed, tmp_dir)
    first = sorted(tuple(r) for r in read_table(spark, tmp_dir, PROCESSED).collect())
    store_processed(processed, tmp_dir)
    assert sorted(tuple(r) for r in read_table(spark, tmp_dir, PROCESSED).collect()) == first


def test_raw_captures_are_processed_and_stored_in_one_shuffle(spark, tmp_dir):
    raw = golden(spark)
    process_and_store(raw, tmp_dir)
    columns = PROCESSED.fieldNames()
    stored = read_table(spark, tmp_dir, PROCESSED).select(columns).collect()
    assert sorted(map(str, stored)) == sorted(map(str, ingest.processed_posts(raw).select(columns).collect()))
    plan = ingest.processed_posts(raw, in_day_order=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning(date" in plan


def test_readings_of_a_post_enter_the_shuffle_side_by_side(spark):
    plan = ingest.processed_posts(golden(spark), in_day_order=True)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [subreddit_id" in plan.split("Exchange ")[1]


def test_a_history_is_dealt_to_days_by_counts_without_sampling_it(spark, tmp_dir, monkeypatch):
    stored = {}

    def write(df, path, **how):
        stored[path.rsplit("/", 1)[1]] = df
        write_day_partitions(df, path, **how)

    monkeypatch.setattr(loads, "write_day_partitions", write)
    monkeypatch.setattr(ingest, "CAPTURES_AT_ONCE", 10, raising=False)
    posts = [observation(name=f"t3_{n % 20}", subreddit_id=f"t5_{n % 3}", score=n % 2) for n in range(120)] + [observation()] * 3
    raw = captures(spark, [("f", f"2022-12-0{1 + n % 2}", 1, None, post) for n, post in enumerate(posts)])
    load_history(Warehouse(spark, tmp_dir), raw)
    processed = stored["processed"]
    plan = processed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 1 and "rangepartitioning" not in plan
    places = processed.select("date", F.spark_partition_id().alias("part")).distinct().collect()
    assert len({p.part for p in places}) == len(places) > len({p.date for p in places})
    columns = PROCESSED.fieldNames()
    rows = read_table(spark, f"{tmp_dir}/processed", PROCESSED).select(columns).collect()
    assert sorted(map(str, rows)) == sorted(map(str, ingest.processed_posts(raw).select(columns).collect()))


def test_empty_input_keeps_days_in_dynamic_write_but_clears_named_partition(spark, tmp_dir):
    logs = ingest.captures_to_post_logs(golden(spark))
    write_day_partitions(logs, tmp_dir, by="snapshot_date")
    empty = logs.where(F.lit(False))
    write_day_partitions(empty, tmp_dir, by="snapshot_date")
    assert read_table(spark, tmp_dir, POST_LOGS).count() == 6
    replace_partition(empty, tmp_dir, "snapshot_date", "2022-12-01")
    back = read_table(spark, tmp_dir, POST_LOGS)
    assert back.where(F.col("snapshot_date") == "2022-12-01").count() == 0
    assert back.count() == 2


def test_load_logs_one_day_from_processed(spark, tmp_dir):
    store_processed(ingest.processed_posts(golden(spark)), f"{tmp_dir}/processed")
    load_logs(spark, f"{tmp_dir}/processed", f"{tmp_dir}/logs", "2022-12-02")
    logs = read_table(spark, f"{tmp_dir}/logs", POST_LOGS)
    assert logs.count() == 2
    assert {r.snapshot_date for r in logs.collect()} == {"2022-12-02"}


def test_stage_rejects_other_formats_and_missing_columns(spark, tmp_dir):
    with pytest.raises(UnsupportedFileType):
        stage_load(spark, tmp_dir, "json", PROCESSED)
    with pytest.raises(SchemaMismatch):
        conform(spark.range(1), POST_LOGS)


def test_calendar_csv_round_trip(spark, sf0001, tmp_dir):
    cal = calendar.calendar_dataset(spark, calendar.holiday_table(read_input(spark, sf0001, "holiday_rules")))
    csv_write(cal, tmp_dir, one_file=True)
    back = csv_scan(spark, tmp_dir, CALENDAR)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cal.collect())
    header = spark.read.text(tmp_dir).where(F.col("value").startswith("date_utc")).count()
    assert header == 1


def test_bad_csv_line_fails_the_load(spark, tmp_dir):
    with open(f"{tmp_dir}/bad.csv", "w") as fh:
        # made-up calendar file with a value that is not a number
        fh.write("date_utc,day\nnot-a-number,1\n")
    from pyspark.sql import types as T

    with pytest.raises(Exception):
        csv_scan(spark, tmp_dir, T.StructType(CALENDAR.fields[:2])).collect()


def test_csv_with_swapped_columns_fails(spark, tmp_dir):
    spark.createDataFrame([(1, 2)], "weekday int, week int").write.option("header", True).csv(f"{tmp_dir}/swapped")
    schema = spark.createDataFrame([], "week int, weekday int").schema
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, f"{tmp_dir}/swapped", schema).collect()


def test_a_missing_column_fails_the_load(spark, tmp_dir):
    processed = ingest.processed_posts(golden(spark))
    store_processed(processed.where("date = '2022-12-01'"), f"{tmp_dir}/processed")
    processed.where("date = '2022-12-02'").drop("url", "date").write.parquet(f"{tmp_dir}/processed/date=2022-12-02")
    for day in ("2022-12-02", None):
        with pytest.raises(SchemaMismatch, match="url"):
            load_logs(spark, f"{tmp_dir}/processed", f"{tmp_dir}/logs", day)


def _stored(spark, tmp_dir, cut: bool):
    """Made-up capture files: two hours, one of them stored twice, a whole day, a leftover, a cut-off one."""
    post = '{"kind": "t3", "data": {"name": "t3_%s", "score": 1, "media": {"oembed": {}}, "edited": false}}'
    files = {
        "forum-2022-12-01-3-0a0b0c0d-00.json": f"[{post % 'a'}, {post % 'b'}]",
        "forum-2022-12-01-4-0a0b0c0d-00.json": f"[{post % 'a'}]",
        "forum-2022-12-02-0a0b0c0d-00.json": f'[{post % "a"}, {{"data": null}}]',
        "forum-2022-12-02-5-0a0b0c0d-00.json": "[]",
        "forum-2022-12-01-3-0a0b0c0d-00.json.tmp": f"[{post % 'x'}]",
    }
    if cut:
        files["forum-2022-12-02-6-0a0b0c0d-00.json"] = f"[{post % 'y'}, {{"
        files["forum-2022-12-02-7-0a0b0c0d-00.json"] = f"[{post % 'z'}] and more"
    folder = Path(tmp_dir, "raw-json-logs")
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)
    return spark.createDataFrame([(f"raw-json-logs/{n}", c) for n, c in files.items()], "path string, content string")


def test_capture_files_load_by_key_at_once_and_as_a_stream(spark, tmp_dir):
    load_files(_stored(spark, tmp_dir, cut=False), f"{tmp_dir}/batch", f"{tmp_dir}/files")
    require_readable(spark, f"{tmp_dir}/files")
    rows = read_table(spark, f"{tmp_dir}/batch", PROCESSED)
    want = [("2022-12-01", "t3_a"), ("2022-12-01", "t3_b"), ("2022-12-02", None), ("2022-12-02", "t3_a")]
    assert sorted(((r.date, r.name) for r in rows.collect()), key=str) == sorted(want, key=str)
    stream = capture_file_stream(spark, f"{tmp_dir}/raw-json-logs")
    incremental_ingest(stream, f"{tmp_dir}/bronze", f"{tmp_dir}/stream", f"{tmp_dir}/ckpt").awaitTermination()
    streamed = read_table(spark, f"{tmp_dir}/stream", PROCESSED)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, rows.collect()))


def test_unreadable_capture_files_are_reported(spark, tmp_dir):
    load_files(_stored(spark, tmp_dir, cut=True), f"{tmp_dir}/batch", f"{tmp_dir}/files")
    assert read_table(spark, f"{tmp_dir}/batch", PROCESSED).count() == 4
    with pytest.raises(UnreadableFiles, match="^2 "):
        require_readable(spark, f"{tmp_dir}/files")


def test_a_stream_lists_unreadable_capture_files_and_goes_on(spark, tmp_dir):
    _stored(spark, tmp_dir, cut=True)
    stream = capture_file_stream(spark, f"{tmp_dir}/raw-json-logs")
    query = incremental_ingest(stream, f"{tmp_dir}/bronze", f"{tmp_dir}/stream", f"{tmp_dir}/ckpt", unreadable_root=f"{tmp_dir}/unreadable")
    query.awaitTermination()
    assert read_table(spark, f"{tmp_dir}/stream", PROCESSED).count() == 4
    found = sorted(r.source_file for r in spark.read.parquet(f"{tmp_dir}/unreadable").collect())
    assert found == [f"raw-json-logs/forum-2022-12-02-{hour}-0a0b0c0d-00.json" for hour in (6, 7)]


def test_a_published_version_is_replaced_as_a_whole(spark, tmp_dir):
    schema = T.StructType([T.StructField("n", T.LongType())])
    publish_table(spark.range(3).toDF("n"), tmp_dir, "2022-12-01")
    reader = read_published(spark, tmp_dir, "2022-12-01", schema)
    publish_table(spark.range(5).toDF("n"), tmp_dir, "2022-12-01")
    # A reader that began before the switch still finds the rows it opened.
    assert reader.count() == 3
    assert read_published(spark, tmp_dir, "2022-12-01", schema).count() == 5


def test_files_per_day_follow_the_data_not_the_tasks(spark, tmp_dir):
    rows = spark.range(4000).selectExpr("id", "concat('2022-12-', 10 + id % 4) AS date").repartition(20)
    write_day_partitions(rows, f"{tmp_dir}/days")
    files = [len(list(day.glob("*.parquet"))) for day in Path(tmp_dir, "days").glob("date=*")]
    assert files == [1, 1, 1, 1]
    assert spark.read.parquet(f"{tmp_dir}/days").count() == 4000
