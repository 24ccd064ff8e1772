"""The operators of this package applied to whole tables: each takes (spark, source_dir)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_warehouse.llm.backoff_scores import backoff_scores
from forum_warehouse.llm.clustering import centroid_clusters
from forum_warehouse.llm.decontamination import contained_items
from forum_warehouse.llm.filter_audit import filter_interactions
from forum_warehouse.llm.language import page_languages
from forum_warehouse.llm.near_duplicates import near_duplicates
from forum_warehouse.llm.packing import packed_sequences
from forum_warehouse.llm.pseudonyms import with_surrogates
from forum_warehouse.llm.quality import fit_quality
from forum_warehouse.llm.sharding import interleaved_shards
from forum_warehouse.llm.toxicity import fit_severity
from forum_warehouse.llm.url_filter import url_verdicts
from forum_warehouse.llm.vector_search import top_inner_products
from forum_warehouse.tables import input_path

# Documents with a lower quality score are rejected.
GOOD_QUALITY = 0.3
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]
# Decides the surrogates of personal data; a secret of your own belongs in its place.
SURROGATE_KEY = "surrogates of the sample corpus"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(source_dir, name))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its near-duplicate component over sets of four-word shingles."""
    found = near_duplicates(_table(spark, source_dir, "documents"), width=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    found = contained_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "item_shingles", "containment")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packed_sequences(_table(spark, source_dir, "documents"), capacity=2048)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return top_inner_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, scale=256, k=5)


def _fold(doc_id: str) -> Column:
    """One of five folds by a checksum of the id; fold 0 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fifth."""
    docs, labels = (_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(_fold("doc_id") != 0))
    scored = docs.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity grade of every document, and whether it is more likely toxic than not."""
    docs, labels = (_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = fit_severity(docs, labels.where(_fold("doc_id") != 0))
    graded = docs.select("doc_id", model.severity(F.col("text")).alias("found"))
    return graded.select(
        "doc_id",
        (F.col("found.toxic") >= 0.5).alias("toxic"),
        F.col("found.grade").alias("grade"),
        F.col("found.expected").alias("expected_severity"),
    )


def page_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page from its text, markup and address."""
    return page_languages(_table(spark, source_dir, "pages"), _table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each web page may be used, by its URL."""
    return url_verdicts(_table(spark, source_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def document_backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely the rest of the corpus makes each document's words."""
    return backoff_scores(_table(spark, source_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates, and their number."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, SURROGATE_KEY, count="replaced")


def text_conditions(text: Column) -> dict[str, Column]:
    """When a text fails the common filters: A too short, B repetitive, C in capitals, D with code-like signs."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def document_filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What four text filters and the removal of repeated texts (E) take away in every order, per language."""
    docs, labels = (_table(spark, source_dir, t) for t in ("documents", "labels"))
    return filter_interactions(docs, text_conditions(F.col("text")), "E", labels)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal length and equal mixture of sources."""
    sharded = interleaved_shards(_table(spark, source_dir, "documents"), shards=40)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster of eight, after ten rounds."""
    shuffled = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found = centroid_clusters(_table(spark, source_dir, "embeddings"), k=8, rounds=10, dims=64, scale=1024, first=shuffled)
    sums = {r.cluster: r.total for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = [
        (i, sums.get(i, 0), sum(sums.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for i, centroid in enumerate(found.centroids)
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.assigned.join(F.broadcast(spark.createDataFrame(clusters, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
