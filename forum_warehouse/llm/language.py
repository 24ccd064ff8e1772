"""Language of web pages by Bayesian fusion of text, markup and address.

The posterior of a language is proportional to three factors: the likelihood of the visible
text under byte trigrams, the likelihood of the language that the markup declares, and a prior
from the address.  The prior is a hierarchy of grouped counts over all pages, each level
smoothed by the one above it: all pages, address suffix, domain, host.  A page's own text is
taken out of these counts, so it is not used twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.llm.url_filter import url_host
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

BUCKETS = 1 << 14
# Neighbouring trigrams overlap, so each counts for a third; a long text counts as this many.
MOST_TRIGRAMS = 200
# Chance that markup declares the right language, if it declares a known one.
DECLARED_RIGHT = 0.9
# Pages that the level above weighs in a prior.
LEVEL_WEIGHT = 5.0

_HIDDEN = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def trigrams(text: bytes) -> np.ndarray:
    """Hashed byte trigrams; all that is no letter is one blank."""
    letters = _LETTERS[np.frombuffer(text, dtype=np.uint8)]
    letters = letters[(letters != 32) | (np.roll(letters, 1) != 32)]
    if len(letters) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(18)).astype(np.int64)


def fit_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities.

    About ``max_rows`` labelled texts are read in all, as many of each language as there are or as its share of them allows.
    Counts are summed as rows, a language and a trigram each.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    # Rare languages are read whole, so that none is missed.
    share = F.least(F.lit(1.0), F.lit(max_rows / max(1, len(sizes))) / F.col("size"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for name in sorted(set(names)):
                found = np.concatenate([trigrams(text.encode()) for own, text in zip(names, texts) if own == name])
                buckets, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(buckets)), pa.array(buckets), pa.array(times)], ["lang", "bucket", "n"])

    counted = docs.sparkSession.createDataFrame(list(sizes.items()), "lang string, size long")
    picked = known.join(F.broadcast(counted), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * (1 << 40))
    sums = picked.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.full((len(languages), BUCKETS), 0.1)
    row = {name: i for i, name in enumerate(languages)}
    total[np.array([row[name] for name in sums["lang"].to_pylist()], dtype=np.int64), sums["bucket"].to_numpy()] += sums["n"].to_numpy()
    return languages, np.log(total / total.sum(axis=1, keepdims=True))


def _at(array: str, i: int) -> Column:
    return F.get(array, F.lit(i))


def page_languages(
    pages: DataFrame, docs: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """One row per page: ``page_id``, ``lang``, its ``posterior``, ``declared`` and ``text_lang``.

    ``docs`` has labelled texts (``text``, ``lang``).  A page without text is judged by markup and
    address; one without these too gets the most common language.  ``text_lang`` is null without
    text, ``lang`` if there are no labelled texts.  Ties go to the first language by name.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    languages, chances = fit_trigrams(docs)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select(F.col(page_id).alias("page_id"), none.alias("lang"), F.lit(None).cast("double").alias("posterior"), none.alias("declared"), none.alias("text_lang"))
    store = IterationStore(pages.sparkSession, "page-languages")

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), len(languages)))
        for i, text in enumerate(texts.to_pylist()):
            found = trigrams(_HIDDEN.sub(b" ", (text or "").encode()))
            if len(found):
                rows[i] = chances[:, found].mean(axis=1) * min(len(found), MOST_TRIGRAMS) / 3
        return pa.array(list(rows - rows.max(axis=1, keepdims=True)), pa.list_(pa.float64()))

    host = url_host(F.col(url))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(
        F.col(page_id).alias("page_id"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.when(declared.isin(languages), declared).alias("declared"),
        likelihoods(F.col(html)).alias("text"),
    )
    odds = F.transform("text", F.exp)
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    read = read.withColumn("odds", odds).withColumn("own", F.transform("odds", lambda p: p / total)).drop("odds")
    read = store.pin(read)

    size = len(languages)
    sums = [F.sum(_at("own", i)) for i in range(size)]
    hosts = store.pin(read.groupBy("suffix", "domain", "host").agg(F.array(*sums).alias("own")))
    overall = hosts.agg(F.array(*sums)).first()[0] or [1.0] * size
    prior = F.array(*[F.lit((n + 1.0) / (sum(overall) + size)) for n in overall])
    joined = read
    for level in ("suffix", "domain", "host"):
        counts = hosts.groupBy(level).agg(F.array(*sums).alias(f"{level}_pages"))
        joined = joined.join(broadcast_if_small(counts), level)
    joined = joined.withColumn("prior", prior)
    for level in ("suffix", "domain", "host"):
        others = F.zip_with(f"{level}_pages", "own", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        joined = joined.withColumn("others", others)
        pages_there = F.aggregate("others", F.lit(0.0), lambda a, b: a + b)
        smoothed = F.zip_with("others", "prior", lambda n, p: (n + LEVEL_WEIGHT * p) / (pages_there + LEVEL_WEIGHT))
        joined = joined.withColumn("prior", smoothed)

    wrong = (1 - DECLARED_RIGHT) / max(1, size - 1)
    weights = [
        _at("own", i) * _at("prior", i)
        * F.when(F.col("declared").isNull(), 1.0).when(F.col("declared") == name, DECLARED_RIGHT).otherwise(wrong)
        for i, name in enumerate(languages)
    ]
    names = F.array(*map(F.lit, languages))
    fused = joined.withColumn("weights", F.array(*weights))
    fused = fused.withColumn("best", F.array_max("weights"))
    silent = F.array_min("text") == 0
    result = fused.select(
        "page_id",
        F.get(names, F.array_position("weights", F.col("best")).cast("int") - 1).alias("lang"),
        (F.col("best") / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("posterior"),
        "declared",
        F.when(~silent, F.get(names, F.array_position("text", F.array_max("text")).cast("int") - 1)).alias("text_lang"),
    ).checkpoint(eager=True)
    store.close()
    return result
