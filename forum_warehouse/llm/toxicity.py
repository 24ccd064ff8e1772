"""Toxicity as an ordered severity grade, by cumulative-link regression on words.

A text's evidence is the sum of the weights of its distinct words.  One set of weights serves
all grades; only the thresholds between grades differ: ``P(grade <= k) = logistic(t_k - evidence)``.
Only words that clearly favour toxic texts are features, and an L1 penalty thins them out
further, so ordinary words of long texts add up to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.llm.quality import labelled_texts
from forum_warehouse.llm.shingles import PUNCTUATION, text_chunks, word_hashes

PENALTY, STEPS = 2e-5, 4000
# A feature is a word held by this many times the share of toxic texts as of clean ones, and
# by enough toxic texts: their number times the logarithm of that ratio.
LEAST_RATIO, LEAST_SUPPORT = 4.0, 14.0


def distinct_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct word hashes of each text; punctuation ends words."""
    for count, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets, PUNCTUATION)
        for i in range(count):
            yield np.unique(words[at[i] : at[i + 1]])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def grade_probabilities(evidence: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade, a row per text."""
    below = _logistic(thresholds[None, :] - evidence[:, None])
    edges = np.column_stack([np.zeros(len(evidence)), below, np.ones(len(evidence))])
    return np.diff(edges, axis=1)


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, size: int, grades: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and the ``count - 1`` rising thresholds between grades.

    Text ``rows[i]`` has feature ``features[i]``.  Accelerated proximal gradient steps; each
    feature's step is scaled to how many texts hold it.
    """
    n = len(grades)
    held = np.bincount(features, minlength=size)
    longest = np.bincount(rows, minlength=n).max(initial=1)
    step = 4.0 / (np.sqrt(np.maximum(held, 1)) * np.sqrt(longest)) * n / np.sqrt(n)
    step = np.minimum(step, 4.0 * n / np.maximum(held, 1))
    weights = ahead = np.zeros(size)
    shares = np.cumsum(np.bincount(grades, minlength=count))[:-1] / n
    shares = np.clip(shares, 0.5 / n, 1 - 0.5 / n)
    thresholds = np.log(shares / (1 - shares)) + 1e-3 * np.arange(count - 1)
    pace = 1.0
    for _ in range(STEPS):
        evidence = np.bincount(rows, ahead[features], minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _logistic(edges[grades] - evidence), _logistic(edges[grades + 1] - evidence)
        chance = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = np.bincount(features, (slope_high - slope_low)[rows], minlength=size) / n
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - weights)
        weights, pace = moved, following
        push = [slope_high[grades == k].sum() - slope_low[grades == k + 1].sum() for k in range(count - 1)]
        thresholds = np.maximum.accumulate(thresholds + 2.0 * np.array(push) / n)
        thresholds = thresholds + 1e-6 * np.arange(count - 1)
    return weights, thresholds


@dataclass
class SeverityModel:
    """Word weights and thresholds; few enough to travel with the tasks that apply them."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        found = []
        for words in distinct_words(texts):
            at = np.searchsorted(words, self.words)
            held = at < len(words)
            held[held] = words[at[held]] == self.words[held]
            found.append(self.weights[held].sum())
        return np.array(found, dtype=float)

    def severity(self, text: Column) -> Column:
        """Struct of the most likely ``grade``, the ``expected`` grade and the chance of being ``toxic``."""

        @F.arrow_udf("grade int, expected double, toxic double")
        def graded(texts: pa.Array) -> pa.Array:
            chances = grade_probabilities(self.evidence(texts), self.thresholds)
            columns = [
                pa.array(chances.argmax(axis=1).astype(np.int32)),
                pa.array(chances @ np.arange(chances.shape[1], dtype=float)),
                pa.array(1 - chances[:, 0]),
            ]
            return pa.StructArray.from_arrays(columns, ["grade", "expected", "toxic"])

        return graded(text)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    max_rows: int = 20_000,
) -> SeverityModel:
    """Fit on at most about ``max_rows`` labelled documents, gathered as word hashes.

    Labels are grades from 0, clean, upwards, and each grade seen gets a threshold; labels that only tell toxic
    from clean give two grades.  Without labelled texts of both kinds nothing is toxic.  Null and empty texts
    have no evidence and are graded by the thresholds alone.

    Words are chosen by a grouped count over the labelled texts, so only the telling words of each
    text, not whole texts, reach the driver.
    """

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(distinct_words(batch["text"]))
            toxic = np.repeat(batch["label"].to_numpy(zero_copy_only=False) > 0, [len(t) for t in texts])
            flat = np.concatenate([*texts, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(toxic)], ["word", "toxic"])

    sample = labelled_texts(docs, labels, label, doc_id, text, max_rows)
    sizes = sample.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    if not sizes.toxic or not sizes.clean:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0]))
    counts = sample.mapInArrow(words_of, "word long, toxic boolean").groupBy("word")
    counts = counts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (sizes.toxic + 1) / ((F.col("clean") + 0.5) / (sizes.clean + 1))
    telling = counts.where((ratio >= LEAST_RATIO) & (F.col("toxic") * F.log(ratio) >= LEAST_SUPPORT)).select("word").toArrow()
    words = np.sort(telling["word"].to_numpy().view(np.uint64))

    def telling_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.flatnonzero(np.isin(words, own, assume_unique=True)).tolist() for own in distinct_words(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int64())), batch["label"]], ["features", "label"])

    texts = sample.mapInArrow(telling_words, "features array<long>, label double").toArrow()
    # Grades without a text would leave their thresholds open.
    grades = np.unique(texts["label"].to_numpy(), return_inverse=True)[1]
    features = texts["features"].to_pylist()
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    weights, thresholds = fit_ordinal(rows, np.array([x for f in features for x in f], dtype=np.int64), len(words), grades, int(grades.max()) + 1)
    used = weights != 0
    return SeverityModel(words[used], weights[used], thresholds)
