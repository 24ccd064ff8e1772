"""Shards of equal length and equal mixture."""

from __future__ import annotations

from collections import Counter

from forum_warehouse.llm.sharding import interleaved_shards, write_shards

SCHEMA = "doc_id long, text string, source string, slot string, `_key` long"


def _rows():
    """A source with a third of all rows, small ones, a null one, repeated rows, and clashing column names."""
    sources = ["big"] * 200 + [f"s{i % 10}" for i in range(390)] + [None] * 7
    rows = [(i, f"text {i}" if i % 50 else None, s, "old", i) for i, s in enumerate(sources)]
    return rows + [rows[0]] * 3 + [(None, "no id", "big", "old", 0)] * 2


def _plain(df):
    return sorted((r.doc_id, r.text, r.source, r._key, r.shard, r.slot) for r in df.fillna(-1, ["doc_id"]).fillna("", ["text", "source"]).collect())


def test_every_shard_has_the_mixture_of_all_documents(spark):
    rows = _rows()
    got = _plain(interleaved_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=7))
    # No row is lost or doubled, and slots have no gaps.
    assert Counter(r[:4] for r in got) == Counter((-1 if i is None else i, t or "", s or "", k) for i, t, s, _, k in rows)
    sizes = Counter(r[4] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sorted(sizes) == list(range(7))
    assert sorted((r[4], r[5]) for r in got) == [(s, i) for s in range(7) for i in range(sizes[s])]
    mixture = Counter((r[4], r[2]) for r in got)
    for source, count in Counter(r[2] for r in got).items():
        assert all(abs(mixture[shard, source] - count / 7) < 2 for shard in range(7)), source


def test_the_seed_alone_decides_the_order(spark):
    rows = _rows()
    one = _plain(interleaved_shards(spark.createDataFrame(rows, SCHEMA).repartition(2), shards=4))
    two = _plain(interleaved_shards(spark.createDataFrame(rows[::-1], SCHEMA).repartition(9), shards=4))
    assert one == two
    assert one != _plain(interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards=4, seed=1))


def test_written_shards_hold_their_texts_in_order(spark, tmp_dir):
    sharded = interleaved_shards(spark.createDataFrame(_rows(), SCHEMA), shards=3)
    write_shards(sharded, f"{tmp_dir}/shards")
    assert _plain(spark.read.parquet(f"{tmp_dir}/shards")) == _plain(sharded)
    slots = [r.slot for r in spark.read.parquet(f"{tmp_dir}/shards/shard=1").coalesce(1).collect()]
    assert sorted(slots) == list(range(len(slots)))


def test_sources_of_one_document_are_spread(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'t' AS text", "if(id < 500, 'big', string(id)) AS source")
    single = interleaved_shards(docs, shards=5).where("source <> 'big'").groupBy("shard").count().collect()
    assert len(single) == 5 and all(70 < r["count"] < 130 for r in single)


def test_few_documents_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "x", "", 0), (2, "b", "y", "", 0)], SCHEMA)
    assert interleaved_shards(docs, shards=5).where("slot = 0").count() == 2
    assert interleaved_shards(docs.limit(0), shards=5).columns == ["doc_id", "text", "source", "_key", "shard", "slot"]
    assert interleaved_shards(docs.limit(0), shards=5).count() == 0
