"""Text quality scores: random Fourier features, ridge regression and isotonic calibration.

Random cosines of a text's statistics approximate a Gaussian kernel, so a linear model on them
bends as a kernel machine would.  Every partition of the labelled rows sums its part of the
normal equations; only these sums, of fixed size, meet on the driver.  Raw scores are then mapped
to probabilities by the best non-decreasing step function over a fixed number of score bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.llm.text_statistics import STATISTICS, text_statistics
from forum_warehouse.session import IterationStore

FEATURES, KERNEL_WIDTH, RIDGE = 256, 10.0, 0.01
BINS, SUMMING_TASKS = 1024, 16


@dataclass
class QualityModel:
    """A fitted model; small enough to travel with the tasks that apply it."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        random = np.random.default_rng(8)
        turns = random.normal(size=(len(STATISTICS), FEATURES)) / KERNEL_WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.cos(scaled @ turns + shifts) * np.sqrt(2 / FEATURES), np.ones(len(scaled))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return np.interp(self.raw(text_statistics(texts)), self.knots, self.levels)

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is of good quality."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts), pa.float64())

        return quality(text)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + size
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _sampled(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled ids, picked by a hash of the id."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, max_rows: int) -> DataFrame:
    """(text, label) of a bounded sample of labelled documents.

    Of several labels of one id the highest counts; null ids and labels are left out.
    """
    marks = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    marks = marks.groupBy(F.col(doc_id).alias("label_id")).agg(F.max(label).cast("double").alias("label"))
    source = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    # The sample is bounded by ``max_rows``, so every task can hold it.
    return source.join(F.broadcast(_sampled(marks, max_rows)), F.col("_id") == F.col("label_id")).select("text", "label")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_rows: int = 20_000,
) -> QualityModel:
    """Fit the model on at most about ``max_rows`` labelled documents.

    Only texts enter a score.  Without any labelled document every score is 0.5; with labels
    of one kind only, scores are that label.  Null and empty texts are scored like any other,
    by their statistics, which are all zero.
    """
    store = IterationStore(docs.sparkSession, "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.FixedSizeListArray.from_arrays(pa.array(text_statistics(batch["text"]).ravel()), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([found.cast(pa.list_(pa.float64())), batch["label"]], ["x", "y"])

    rows = labelled_texts(docs, labels, label, doc_id, text, max_rows).mapInArrow(measure, "x array<double>, y double")
    rows = store.pin(rows.repartition(SUMMING_TASKS))
    wanted = [f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    count, *moments = rows.agg(F.count(F.lit(1)), *wanted).first()
    if not count:
        store.close()
        size = len(STATISTICS)
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, spread = np.array(moments).reshape(2, -1)
    model = QualityModel(mean, spread + 1e-6, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["x"].flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(matrix(batch))
            total += features.T @ np.column_stack([features, batch["y"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.coalesce(SUMMING_TASKS).mapInArrow(sums, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.floor(model.raw(matrix(batch)) * BINS / 2 + BINS / 4), 0, BINS - 1)
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int64)), batch["y"]], ["bin", "y"])

    binned = rows.mapInArrow(raw, "bin long, y double").groupBy("bin").agg(F.avg("y"), F.count("y")).orderBy("bin")
    bins, averages, counts = np.array(binned.collect(), dtype=float).T
    model.knots = (bins + 0.5 - BINS / 4) * 2 / BINS
    model.levels = isotonic(averages, counts)
    store.close()
    return model
