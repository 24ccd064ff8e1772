"""Surrogates of names and numbers.  All persons and numbers here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from forum_warehouse.llm import pseudonyms
from forum_warehouse.llm.pseudonyms import with_surrogates

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "ha", "li", "mo", "nu", "re"]


def _new(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in with_surrogates(docs, "key", **options).orderBy("doc_id").collect()]


def test_a_thousand_bare_given_names_stay_apart(spark):
    names = [(a + b + c).capitalize() for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]
    table = spark.createDataFrame([(n, "female", "latin") for n in names], "name string, gender string, script string")
    new = _new(spark, [f"{n} left" for n in names], names=table)
    assert len(set(new)) == 1000 and all(re.fullmatch(r"[^\W\d_]+ left", t) for t in new)
    assert not any(t == f"{n} left" for n, t in zip(names, new))


def test_common_names_alone_in_their_documents_end(spark):
    names = "Olivia Anna Emma Laura Maria Sophie Claire Julia Sarah Carmen Ingrid Peter Thomas Hans".split()
    new = _new(spark, [f"{n} left" for n in names * 12])
    assert len(set(new)) == len(names) and not re.search(r"\d", " ".join(new))


def test_a_person_keeps_each_name_part_and_a_number_its_digits(spark):
    full, given, family = _new(spark, ["Olivia Brown came", "Olivia came", "so Anna Brown came"])
    assert given == full.split()[0] + " came"
    assert family.split()[2] == full.split()[1] != "Brown"
    phones = _new(spark, ["+1 (076) 555-8046", "+1 076 555 8046", "+1 076.555.8046", "076-555-8046", "(076) 555-8046"])
    digits = [re.sub(r"\D", "", p) for p in phones]
    assert digits[0] == digits[1] == digits[2] != "10765558046" and digits[3] == digits[4]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phones[0]) and re.fullmatch(r"\+1 \d{3} \d{3} \d{4}", phones[1])


def test_columns_in_another_case_and_with_clashing_names(spark):
    row = (1, "mail a.b1@mail.example now", "r", "n", "t", {"k": 1})
    docs = spark.createDataFrame([row], "id int, Text string, row string, names string, __text string, found map<string,int>")
    new = with_surrogates(docs, "key", text="text", count="Names").first()
    assert new.__fields__ == ["id", "Text", "row", "__text", "found", "Names"]
    assert (new.id, new.row, new["__text"], new.found, new.Names) == (1, "r", "t", {"k": 1}, 1)
    assert re.fullmatch(r"mail [a-z]\.[a-z]\d@[a-z]{4}\.[a-z]{7} now", new.Text) and "a.b1@" not in new.Text


def test_short_names_grow_until_all_differ(spark):
    # More families than there are words of two letters.
    families = [f"{a}{b}{c}".capitalize() for a in "abcdefghijkl" for b in "mnopqrstuvwxyz" for c in ("", "x", "é")]
    new = _new(spark, [f"Peter {f}" for f in families] + ["Peter Éé", "mail é@é.example"])
    assert len(set(new[:-1])) == len(families) + 1
    assert "é" not in new[-1] and new[-2] != "Peter Éé"


def test_used_up_numbers_stop_with_an_error(spark, monkeypatch):
    monkeypatch.setattr(pseudonyms, "MOST_DRAWS", 1)
    monkeypatch.setattr(pseudonyms, "_ALPHABETS", ["1", *pseudonyms._ALPHABETS[1:]])
    with pytest.raises(RuntimeError, match="no free surrogates"):
        _new(spark, ["121-11-1111", "111-12-1111"])


def test_long_texts_and_what_follows_a_number(spark):
    text = "word " * 50_000 + "+1 (843) 555-7672 170.106.12.13 " + "word " * 50_000
    (new,) = _new(spark, [text])
    assert re.fullmatch(r"(?:word ){50000}\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+ (?:word ){50000}", new)
    assert "555-7672" not in new and "170.106.12.13" not in new
