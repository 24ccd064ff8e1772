"""The corpus operators on small rows made up for the tests, against brute force where a result is fixed."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forum_warehouse.llm.backoff_scores import backoff_scores
from forum_warehouse.llm.decontamination import contained_items, without_contaminated
from forum_warehouse.llm.language import page_languages
from forum_warehouse.llm.near_duplicates import near_duplicates, without_near_duplicates
from forum_warehouse.llm.packing import packed_sequences, word_tokenizer
from forum_warehouse.llm.pseudonyms import with_surrogates
from forum_warehouse.llm.quality import fit_quality, isotonic
from forum_warehouse.llm.shingles import shingle_sets
from forum_warehouse.llm.toxicity import fit_severity
from forum_warehouse.llm.url_filter import url_verdicts
from forum_warehouse.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, node string, n long"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lo", "mi", "nu", "pe", "ra", "si", "to")]


def _text(rnd: np.random.Generator, words: int) -> str:
    return " ".join(rnd.choice(WORDS, words))


def _docs(spark, texts: list[str | None]):
    """Documents with extra columns named like columns the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def _shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_shingle_sets_have_the_sizes_of_plain_sets():
    texts = ["a b c d e", "A b\tC d e", "a b", "", None, "é É é É é É", "x " * 5000, "\n a\x0bb \r"]
    sets = list(shingle_sets(pa.array(texts), 4))
    assert [len(s) for s in sets] == [len(_shingles(t, 4)) for t in texts]
    assert sets[0].tolist() == sets[1].tolist()


def test_near_duplicates_match_all_pairs(spark):
    rnd = np.random.default_rng(1)
    texts: list[str | None] = [None, "", "one word", "One  word"]
    for _ in range(8):
        base = _text(rnd, 120).split()
        for edits in range(6):
            new = list(base)
            for place in rnd.choice(120, edits, replace=False):
                new[place] = "changed"
            texts.append(" ".join(new))
    sets = [_shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_a_large_group_of_near_copies_needs_few_pairs(spark, monkeypatch):
    from forum_warehouse.llm import near_duplicates as module

    rnd = np.random.default_rng(7)
    base, texts = _text(rnd, 300).split(), []
    for _ in range(400):
        copy = list(base)
        # About as many edits as a link between two copies allows.
        for place in rnd.choice(300, 6, replace=False):
            copy[place] = "".join(rnd.choice(list("xyz"), 8))
        texts.append(" ".join(copy))
    sets = [_shingles(t, 5) for t in texts]
    links = sum(100 * len(a & b) >= 80 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    pairs, confirmed = [], module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda found, *rest: (pairs.append(found.count()), confirmed(found, *rest))[1])
    got = near_duplicates(_docs(spark, texts)).collect()
    group = list(range(400))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert sum(pairs) < 12 * len(texts), (pairs, links)


def test_short_texts_with_one_word_more_are_linked(spark):
    # The low bits of these few shingles' minima hardly ever agree by chance.
    longer = ["gupe gusi dira gumi gumi bara gulo fora", "balo dipe cera hato dira folo cesi dinu", "hami bato dipe disi dilo celo gusi hasi"]
    docs = _docs(spark, longer + [t.rsplit(" ", 1)[0] for t in longer])
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, width=4, percent=80).collect()}
    assert found == {i: i % 3 for i in range(6)}


def test_one_of_repeated_rows_and_of_rows_without_id_stays(spark):
    text = _text(np.random.default_rng(2), 30)
    rows = [(1, text, "x", 1), (1, text, "x", 1), (None, text, "y", 2), (None, "other", "y", 2), (5, None, None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "n"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_contained_items_match_sets(spark):
    rnd = np.random.default_rng(3)
    items = [_text(rnd, n) for n in (6, 12, 40, 80)]
    cut = " ".join(items[2].split()[:20])
    texts = [_text(rnd, 400) + " " + items[i] + " " + _text(rnd, 300) for i in range(4)]
    texts += [_text(rnd, 50) + " " + cut, items[1].upper(), None, "", "one two"]
    table = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.shared for r in contained_items(_docs(spark, texts), table).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            shared = len(_shingles(text, 5) & _shingles(item, 5))
            if 100 * shared >= 80 * len(_shingles(item, 5)):
                expected[d, i] = shared
    assert found == expected and len(found) == 5
    clean = without_contaminated(_docs(spark, texts), table)
    assert sorted(r.doc_id for r in clean.collect()) == [4, 6, 7, 8]


def test_surrogates_keep_type_distinctness_and_mentions(spark):
    # All personal data here is invented.
    text = "Anna Berg, a.b1@mail.example or +1 (076) 555-8046 from 89.63.108.71, card 4466865973537603."
    rows = with_surrogates(_docs(spark, [text, "Again: " + text, None, "", "nothing 12"]), "key", count="found").collect()
    new = {r.doc_id: r.text for r in rows}
    assert [r.found for r in sorted(rows)] == [5, 5, 0, 0, 0]
    assert new[1] == "Again: " + new[0]
    assert (new[2], new[3], new[4]) == (None, "", "nothing 12")
    for old in ("Anna", "Berg", "a.b1@", "555-8046", "89.63.108.71", "4466865973537603"):
        assert old not in new[0]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} from \d+\.\d+\.\d+\.\d+, card 4\d{15}\.$", new[0])
    digits = [int(c) for c in re.search(r"card (\d+)", new[0])[1][::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_secrets_are_replaced_however_they_are_written(spark):
    # All secrets here are invented.
    token = "9233A8EC51B07D46" * 2
    forms = ['TOKEN = "{}"', "token={}", "see {} there", "Api_Key  =  '{}'", "'secret' ={}", "DB_PASSWORD" + " " * 20 + "= {}"]
    texts = [form.format(token) for form in forms] + ['Password = "correct horse, battery"', "pwd = hunter2x; next = lesson"]
    new = [r.text for r in with_surrogates(_docs(spark, texts), "key").orderBy("doc_id").collect()]
    changed = re.search("[0-9A-F]{32}", new[0])[0]
    assert changed != token and new[:6] == [form.format(changed) for form in forms]
    assert re.fullmatch('Password = "[a-z]{7} [a-z]{5}, [a-z]{7}"', new[6]) and not re.search("correct|horse|battery", new[6])
    assert re.fullmatch(r"pwd = [a-z]{6}\d[a-z]; next = lesson", new[7]) and "hunter2x" not in new[7]


def test_persons_are_found_by_the_name_table_with_all_family_names(spark):
    # All persons here are invented.
    people = ["Olivia Brown", "Carmen Ruiz Ortega", "Peter Lang-Moser", "Jean-Luc O'Neill", "Zebedia McTest"]
    docs = _docs(spark, [f"so {p}'s letter" for p in people])
    new = [r.text for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    for person, text in zip(people[:4], new):
        assert text.startswith("so ") and text.endswith("'s letter")
        assert not any(part in text for part in re.split("[ -]", person))
    assert new[4] == "so Zebedia McTest's letter"
    names = spark.createDataFrame([("Zebedia", "female", "latin")], "name string, gender string, script string")
    found = [r.n_found for r in with_surrogates(docs, "key", count="n_found", names=names).orderBy("doc_id").collect()]
    assert found == [0, 0, 0, 0, 1]


def test_clashing_surrogates_are_drawn_again(spark):
    # Two-letter families leave few surrogates, so many of these invented people clash at first.
    people = [f"Ελένη {a}{b}" for a in "ΑΒΓΔΕΖΗΘ" for b in "αβγδεζηθικλμνξοπρστυ"]
    new = [r.text for r in with_surrogates(_docs(spark, people), "key").orderBy("doc_id").collect()]
    assert len(set(new)) == len(people) and not set(new) & set(people)


def test_packing_keeps_every_token_once(spark):
    rnd = np.random.default_rng(5)
    texts = [None, "", "Don't stop <|endoftext|> café ÉTÉ   x"] + [_text(rnd, n) for n in (3, 50, 70, 400, 1000)]
    rows = packed_sequences(_docs(spark, texts), capacity=128).collect()
    whole = word_tokenizer(None)._whole
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128


def test_isotonic_is_the_best_rising_fit():
    assert isotonic(np.array([1.0, 3, 2, 4, 0]), np.array([1.0, 1, 1, 1, 2])).tolist() == [1, 1.8, 1.8, 1.8, 1.8]


def test_quality_of_unseen_texts(spark):
    rnd = np.random.default_rng(6)
    texts = [_text(rnd, 80) if i % 3 else _text(rnd, 80).upper().replace(" ", "!! ") for i in range(120)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (7, None)], "doc_id long, quality int")
    docs = _docs(spark, texts)
    rows = docs.select("doc_id", fit_quality(docs, labels).score(F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    assert all((r.s >= 0.3) == (r.doc_id % 3 > 0) for r in rows if 60 <= r.doc_id < 120)
    none = fit_quality(docs, labels.limit(0))
    assert {r.s for r in docs.select(none.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_severity_rises_with_marked_words(spark):
    rnd = np.random.default_rng(7)
    # "vrax" and "zolk" stand for insults.
    texts = [_text(rnd, 60) + (" vrax" if i % 4 == 0 else "") + (" zolk" if i % 16 == 0 else "") for i in range(400)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, (i % 4 == 0) + (i % 16 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = docs.select("doc_id", fit_severity(docs, labels).severity(F.col("text")).alias("s")).collect()
    grades = {r.doc_id: r.s for r in found}
    assert all((grades[i].toxic >= 0.5) == (i % 4 == 0) for i in range(200, 400))
    assert grades[208].expected > grades[204].expected > grades[201].expected
    assert grades[400].grade == grades[401].grade == 0


def test_longest_url_rule_decides(spark):
    urls = ["https://A.example.com/en/1?q", "http://www.example.com/en/", "http://x.com", "no address", None, "http://b.net/es/#t", "http://c.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_verdicts(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"], trees=2).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("x.com", "", None),
        ("", "", None), ("", "", None), ("b.net", "/es/", "net/es/"), ("c.org", "/en/1", None),
    ]
    assert [rows[i].verdict for i in (0, 1, 5)] == ["block", "allow", "block"]
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_trees_learn_from_rules_to_judge_other_urls(spark):
    # Made-up addresses: blocked ones have deep numeric paths, allowed ones a single word.
    deep, plain = "http://{}/x/{}/7/1/9/4/2/8?a=1&b=2", "http://{}/x/word{}"
    urls = [(deep if i % 2 else plain).format(("bad.net" if i % 2 else "good.net") if i < 400 else "other.net", i) for i in range(440)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_verdicts(pages, ["good.net/"], ["bad.net/"], trees=2).collect()}
    assert all(found[i].rule is None for i in range(400, 440))
    assert [found[i].verdict for i in range(400, 440)] == ["allow", "block"] * 20


def test_given_grades_each_get_a_threshold(spark):
    rnd = np.random.default_rng(12)
    # Made-up words that mark how severe a text is.
    marks = [[], ["vexing"], ["vexing", "vicious", "hateful"]]
    texts = [" ".join([_text(rnd, 40), *marks[i % 3]]) for i in range(600)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 3) for i in range(300)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", model.severity(F.col("text")).alias("s")).collect()}
    assert len(model.thresholds) == 2 and [found[i].grade for i in range(300, 600)] == [i % 3 for i in range(300, 600)]
    assert found[300].expected < found[301].expected < found[302].expected
    assert found[600] == found[601]
    assert len(fit_severity(docs, labels.where("toxic < 2")).thresholds) == 1
    assert not docs.limit(0).select(model.severity(F.col("text"))).collect()


def test_no_language_is_too_rare(spark):
    rnd = np.random.default_rng(13)
    # 300 made-up languages, each with letters of its own.
    alphabets = [[chr(0x4E00 + 20 * i + j) for j in range(20)] for i in range(300)]
    texts = [[" ".join("".join(rnd.choice(letters, 4)) for _ in range(30)) for _ in range(2)] for letters in alphabets]
    docs = spark.createDataFrame([(t[0], f"l{i:03}") for i, t in enumerate(texts) for _ in range(1 + i % 2)], "text string, lang string")
    pages = spark.createDataFrame([(i, None, f"<p>{t[1]}</p>") for i, t in enumerate(texts)], "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in page_languages(pages, docs).collect()}
    assert found == {i: f"l{i:03}" for i in range(300)}


def test_page_language_fuses_text_markup_and_host(spark):
    docs = spark.createDataFrame([("the cat and the hat", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    rows = [(i, "http://a.example/1", "<html><body>der hund und die katze ist hier</body></html>") for i in range(6)]
    rows += [(6, "http://a.example/2", None), (7, "http://b.test/", '<html lang="en"></html>'), (8, None, "<p>the cat and the hat</p>")]
    found = page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()
    assert {r.page_id: r.lang for r in found} == dict.fromkeys(range(7), "de") | {7: "en", 8: "en"}


def test_backoff_scores_match_plain_counts(spark):
    rnd = np.random.default_rng(4)
    # "only" stands in one text, after ten different words.
    lonely = " only ".join(WORDS[:10]) + " only"
    texts = ["a b a b c", "a\tB\n", "c d", "alone", None, "", *(_text(rnd, n) for n in (1, 40, 300)), lonely]
    docs = _docs(spark, texts)
    own = [Counter(zip([None, *words], words)) for words in ((t or "").lower().split() for t in texts)]
    pairs = sum(own, Counter())
    words = Counter()
    for (_, w), n in pairs.items():
        words[w] += n
    expected = {}
    for i, counts in enumerate(own):
        score = 0.0
        inside = Counter((texts[i] or "").lower().split())
        for (v, w), n in counts.items():
            others = pairs[v, w] - n
            if v is not None and others:
                score += n * math.log(others / (words[v] - inside[v]))
            else:
                score += n * math.log(0.4 * max(words[w] - inside[w], 0.5) / words.total())
        expected[i] = (counts.total(), pytest.approx(score), pytest.approx(score / counts.total()) if counts else None)
    # A repeated row changes nothing.
    for table in (docs, docs.union(docs.where("doc_id in (0, 8)"))):
        assert {r.doc_id: (r.words, r.score, r.per_word) for r in backoff_scores(table).collect()} == expected


@pytest.mark.parametrize("k", [1, 5, 100])
def test_top_inner_products_match_all_scores(spark, k):
    rnd = np.random.default_rng(k)
    vectors = rnd.integers(-3, 4, (60, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (70, [1.0] * 5 + [None]), (80, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in top_inner_products(table, F.col("vec_id") % 10 == 0, scale=4, k=k).collect()}
    whole = np.floor(4 * vectors).astype(int)
    expected = set()
    for q in range(0, 60, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:k]
        expected |= {(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)}
    assert found == expected


def test_vector_search_broadcasts_no_blocks(spark):
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(50)], "vec_id long, embedding array<float>")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert top_inner_products(table, F.col("vec_id") % 10 == 0, k=3).count() == 15
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates(docs), contained_items(docs, items), with_surrogates(docs, "key"), packed_sequences(docs),
        backoff_scores(docs), top_inner_products(vectors, F.lit(True)), url_verdicts(pages, [], []),
        page_languages(pages, docs.withColumn("lang", F.lit("en"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
