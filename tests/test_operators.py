"""Operators against brute-force versions on small rows, ties and NULLs included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.functions import columns as cols
from forum_warehouse.operators.relational import (
    broadcast_if_small,
    competition_rank,
    join_with_common_key,
    latest_per_key,
    measured_bytes,
    row_positions,
)


def test_object_type_id_cases(spark):
    df = spark.createDataFrame([("t3_a_b",), ("abc",), ("",), (None,)], "id string")
    got = [r[0] for r in df.select(cols.object_type_id("id")).collect()]
    assert got == ["t3", "abc", "", None]


def test_epoch_rounding_half_to_even(spark):
    df = spark.createDataFrame([(1669852799.5,), (1669852800.5,), (1669852799.6,), (None,)], "x double")
    got = [r[0] for r in df.select(cols.epoch_seconds_rounded("x")).collect()]
    assert got == [1669852800, 1669852800, 1669852800, None]


def test_fill_and_active_flag(spark):
    df = spark.createDataFrame([(None,), ("",), ("t2_a",), ("t2_unknown",)], "id string")
    rows = df.select(cols.fill_unknown_creator("id").alias("c"), cols.active_flag("id").alias("a")).collect()
    assert [(r.c, r.a) for r in rows] == [("t2_unknown", True), ("", True), ("t2_a", True), ("t2_unknown", False)]


def _brute_latest(rows, key_idx, order_idx):
    best = {}
    for r in rows:
        k = r[key_idx]
        rest = tuple(r[i] for i in order_idx)
        sort_key = tuple((x is not None, x) for x in rest)
        if k not in best or sort_key > best[k][0]:
            best[k] = (sort_key, r)
    return sorted((v[1] for v in best.values()), key=lambda r: (r[key_idx] is None, r[key_idx]))


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.choice(["a", "b", "c", None]), rnd.choice(["2022-12-01", "2022-12-02"]), rnd.choice([None, "x", "y"]), rnd.choice([None, 1, 2]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, d string, s string, n bigint").repartition(5)
    got = latest_per_key(df, ["k"], ["d"]).select("k", "d", "s", "n").collect()
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0] is None, r[0]))
    assert got == _brute_latest(rows, 0, [1, 2, 3])


def test_row_positions_number_each_group_from_zero(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["d1", "d2", "d3"]), rnd.choice(["a", "b", None]), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, s string, n int").repartition(7)
    order = [F.col("s").asc_nulls_last(), F.col("n").asc_nulls_last()]
    got = row_positions(df, order, group="g", out="pos").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: r.pos)
        assert [r.pos for r in items] == list(range(len(items)))
        keys = [((r.s is None), r.s or "", r.n) for r in items]
        assert keys == sorted(keys)


def test_positions_do_not_depend_on_input_partitioning(spark):
    rows = [(f"d{i % 3}", f"s{i % 11}", i % 4) for i in range(400)]
    order = [F.col("s").asc(), F.col("n").asc()]
    a = row_positions(spark.createDataFrame(rows, "g string, s string, n int").repartition(3), order, "g", "p")
    b = row_positions(spark.createDataFrame(rows, "g string, s string, n int").repartition(11), order, "g", "p")
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"c{i}", rnd.choice([None, 5, 10, 10, 20, 30])) for i in range(200)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.LongType())]))
    got = {r.id: r.rank for r in competition_rank(df.repartition(4), "v").collect()}
    for rid, v in rows:
        if v is None:
            expected = 1 + sum(1 for _, w in rows if w is not None)
        else:
            expected = 1 + sum(1 for _, w in rows if w is not None and w > v)
        assert got[rid] == expected


def test_identical_rows_spread_over_ranges_and_number_uniquely(spark):
    from forum_warehouse.operators.relational import _pinned_in_order

    rows = [("d", "hot", 1)] * 1000 + [("d", f"s{i}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s string, n int").repartition(6)
    order = [F.col("s").asc(), F.col("n").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pinned = _pinned_in_order(df, [F.col("g").asc()] + order)
        biggest = pinned.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert biggest < 1000
    got = row_positions(df, order, group="g", out="pos")
    assert sorted(r.pos for r in got.collect()) == list(range(3000))


def test_join_with_a_common_key_equals_a_left_join(spark):
    fact = spark.createDataFrame([(i, None if i % 7 == 0 else "common" if i % 2 else f"k{i % 5}") for i in range(100)], "id int, k string")
    dim = spark.createDataFrame([("common", 1, None), ("k0", None, "b"), ("k1", 3, "c"), ("other", 4, "d")], "key string, a int, b string")
    got = join_with_common_key(fact, dim, "k", "key", "common", spread="id")
    plain = fact.join(dim, fact["k"] == dim["key"], "left").select("id", "k", "a", "b")
    assert got.columns == plain.columns and sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


def test_a_side_is_broadcast_by_its_measured_size(spark):
    wide = spark.range(100).selectExpr("id", "sequence(1, 100000) AS numbers", "map('k', array(repeat('x', 100))) AS texts")
    rows, size = measured_bytes(wide)
    assert rows == 100 and 80_000_000 < size < 81_000_000
    assert measured_bytes(wide.limit(0)) == (0, 0)
    for df, hinted in ((wide, False), (wide.select("id", "texts"), True)):
        assert ("broadcast" in broadcast_if_small(df)._jdf.queryExecution().logical().toString().lower()) == hinted


def test_positions_of_rows_with_few_copies_need_no_count_of_them(spark, monkeypatch):
    rows = spark.createDataFrame([(f"g{i % 2}", i % 5) for i in range(40)], "g string, n int").repartition(3)
    want = row_positions(rows, [F.col("n").desc()], group="g", out="pos").collect()
    monkeypatch.setattr("forum_warehouse.operators.relational._told_apart", lambda df: 1 / 0)
    got = row_positions(rows, [F.col("n").desc()], group="g", out="pos", few_copies=True).collect()
    assert sorted(got) == sorted(want)
