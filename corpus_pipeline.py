"""Documents to training sequences: the stages of the corpus pipeline, and a run of them all.

Each stage takes the session, the documents that its predecessor kept and the folder of the
input tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.llm.decontamination import without_contaminated
from forum_warehouse.llm.near_duplicates import without_near_duplicates
from forum_warehouse.llm.packing import packed_sequences
from forum_warehouse.llm.pseudonyms import with_surrogates
from forum_warehouse.llm.quality import fit_quality
from forum_warehouse.llm.queries import GOOD_QUALITY, SURROGATE_KEY
from forum_warehouse.session import new_run_dir
from forum_warehouse.tables import input_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, spark.read.parquet(input_path(sf_dir, "labels")))
    return docs.where(model.score(F.col("text")) >= GOOD_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, spark.read.parquet(input_path(sf_dir, "benchmark")))


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and secrets in them replaced; ``n_chars`` follows the text."""
    number = "replaced"
    while number in docs.columns:
        number += "_"
    new = with_surrogates(docs, SURROGATE_KEY, count=number)
    length = F.when(F.col(number) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return new.withColumn("n_chars", length).drop(number)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the documents' tokens lie in sequences of 2048 tokens."""
    return packed_sequences(docs, capacity=2048)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("surrogates", pseudonymous_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages, each written to a new shared folder and read again for the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
