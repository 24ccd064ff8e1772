"""Filter interactions against documents removed one by one, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from forum_warehouse.llm.filter_audit import filter_interactions
from forum_warehouse.llm.queries import text_conditions

SCHEMA = "doc_id long, text string, lang string, key string, bits int"


def _failures(rows):
    """The letters each row fails, worked out on plain strings."""
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            letter
            for letter, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search("[#$%&*|]", text),
                "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows),
            }.items()
            if failed
        }


def _expected(rows, quality, toxic):
    failures, found, removals = list(_failures(rows)), {}, Counter()
    for part in {lang or "" for _, _, lang, *_ in rows}:
        own = [(r[0], f) for r, f in zip(rows, failures) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            kept = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in kept if letter in d[1]]
                earlier = sum(letter in f for _, f in own) - len(gone)
                kept = [d for d in kept if letter not in d[1]]
                only = sum(f == {letter} for _, f in own)
                losses = [sum(i in ids for i, _ in gone) for ids in (quality, toxic)]
                found[part, order, step] = (len(kept), len(gone), earlier, only, *losses)
                removals[part, letter] += len(gone)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_matches_removing_documents_one_by_one(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, "short", "short", "SHORT $", None, "", long + " #", "again " * 150, "again " * 150, "LOUD " * 120, "a b " * 60]
    rows = [(i, t, "en" if i % 3 else None, "x", 1) for i, t in enumerate(texts)]
    rows += [(20, long, "de", "x", 1), (20, long, "de", "x", 1), (None, long, "de", "x", 1), (3, "short", "en", "x", 1)]
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, 0, 1), (9, 1, 1), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = filter_interactions(docs, text_conditions(F.col("text")), "E", labels)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in got.collect()}
    assert found == _expected(rows, {1, 9}, {3, 9})


def test_a_common_text_is_found_in_every_copy(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"), F.lit("en").alias("lang"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_interactions(docs, {"D": F.lit(False)}, "E", labels).collect()
    assert {(r.filter_order, r.filter): (r.removed, r.kept) for r in got} == {
        ("DE", "D"): (0, 3000), ("DE", "E"): (2999, 1), ("ED", "E"): (2999, 1), ("ED", "D"): (0, 1)
    }


def test_an_empty_table_has_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], SCHEMA), text_conditions(F.col("text")), "E", labels).count() == 0
