"""The whole corpus pipeline on small tables that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ke") for b in ("lo", "mi", "nu", "pe", "ra", "si", "to", "vu")]
ITEM = "which of the seven rivers named here reaches the northern sea first"


def _prose(rnd: np.random.Generator) -> str:
    sentences = [" ".join(rnd.choice(WORDS, 12)).capitalize() + "." for _ in range(10)]
    return " ".join(sentences)


def _junk(rnd: np.random.Generator) -> str:
    return " ".join(f"$${n}!!! ###" for n in rnd.integers(10_000, 99_999, 40))


def _write(spark, folder: str, documents: list[tuple[int | None, str | None]], labels: list[tuple], items: list[tuple]) -> None:
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture()
def corpus(spark, tmp_dir):
    """Prose (0-39), junk (100-139), and prose with a near copy (200), a test item (201) and an address (202)."""
    rnd = np.random.default_rng(5)
    documents = [(i, _prose(rnd)) for i in range(40)] + [(100 + i, _junk(rnd)) for i in range(40)]
    labels = [(i, int(i < 100), 0) for i, _ in documents if i % 4]
    documents.append((200, documents[3][1] + " Balo."))
    documents.append((201, f"{_prose(rnd)} {ITEM} {_prose(rnd)}"))
    # An invented address.
    documents.append((202, f"{_prose(rnd)} Write to jane.roe@example.com soon. {_prose(rnd)}"))
    _write(spark, tmp_dir, documents, labels, [(1, ITEM)])
    return tmp_dir


def test_each_stage_takes_effect_and_clean_documents_are_packed_whole(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).groupBy("doc_id").agg(F.sum("length").alias("packed"), F.first("doc_tokens").alias("tokens"))
    found = pieces.collect()
    assert {r.doc_id for r in found} == {*range(40), 202}
    assert all(r.packed == r.tokens for r in found)


def test_surrogates_keep_the_columns_and_the_length_right(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("replaced", F.lit("mine"))
    new = corpus_pipeline.pseudonymous_documents(spark, docs, corpus)
    assert new.columns == docs.columns
    rows = {r.doc_id: r for r in new.collect()}
    assert "jane.roe@example.com" not in rows[202].text
    assert all(r.n_chars == len(r.text) and r.replaced == "mine" for r in rows.values())
    assert rows[0] == docs.where("doc_id = 0").first()


def test_empty_tables_and_null_rows_pass_through(spark, tmp_dir):
    _write(spark, f"{tmp_dir}/empty", [], [], [])
    assert corpus_pipeline.run(spark, f"{tmp_dir}/empty").count() == 0
    _write(spark, f"{tmp_dir}/odd", [(None, None), (1, None), (2, ""), (3, "one"), (3, "one")], [(None, None, None)], [(None, None)])
    found = sorted(r.doc_id or 0 for r in corpus_pipeline.run(spark, f"{tmp_dir}/odd").collect())
    assert found == [0, 1, 2, 3]
