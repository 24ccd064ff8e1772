"""URL verdicts from host and path rules, and from boosted trees where no rule fits.

A rule such as ``example.com/en/`` fits its host and all subdomains, for paths that start as
the rule's.  URLs that a rule decides are the labelled examples for gradient-boosted trees over
lexical features; the trees judge the others.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

# Weight, in URLs, of the overall share of blocked URLs in the share of one suffix.
SUFFIX_SMOOTHING = 20.0
# Partitions of the bounded training sample, read again for every level of every tree.
SAMPLE_TASKS = 4


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == F.lit(name)) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def lexical_features(urls: pa.Array) -> pa.Array:
    """Length, path depth, share of digits, entropy, parameters, host labels, hyphens, longest part."""
    rows = []
    for url in urls.to_pylist():
        url = url or ""
        address, _, query = url.partition("?")
        _, _, address = address.partition("://")
        host, _, path = address.partition("/")
        shares = np.array(list(Counter(url).values()), dtype=float) / max(1, len(url))
        rows.append([
            float(len(url)),
            float(sum(map(bool, path.split("/")))),
            sum(c.isdigit() for c in url) / max(1, len(url)),
            float(-(shares * np.log2(shares)).sum()) if url else 0.0,
            float(sum(map(bool, query.split("&")))),
            float(len(host.split("."))),
            float(url.count("-")),
            float(max(map(len, path.split("/")))),
        ])
    return pa.array(rows, pa.list_(pa.float64()))


def url_verdicts(
    pages: DataFrame,
    allow: list[str],
    block: list[str],
    page_id: str = "page_id",
    url: str = "url",
    max_rows: int = 20_000,
    trees: int = 10,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, and ``verdict``.

    The longest fitting rule decides.  The trees are fitted on at most about ``max_rows`` URLs
    with a rule, picked by a hash; statistics of host suffixes cover all of them.  If rules
    decide no URL, or all alike, that leaves nothing to learn: other URLs are then allowed, or
    judged as the rest.  A null URL or one without ``://`` has an empty host and path and is judged by
    the trees.  Repeated rows stay repeated; an empty table gives no rows.
    """
    store = IterationStore(pages.sparkSession, "url-verdicts")
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    parts = parts.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(block).cast("double")))
    parts = parts.withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
    parts = store.pin(parts.withColumn("lexical", lexical_features("url")))

    labelled = parts.where(F.col("blocked").isNotNull())
    count, share = labelled.agg(F.count(F.lit(1)), F.avg("blocked")).first()
    share = share or 0.0
    if share in (0.0, 1.0):
        guess = F.lit(share)
        judged = parts.withColumn("prediction", guess)
    else:
        suffixes = labelled.groupBy("suffix").agg(F.count(F.lit(1)).alias("urls"), F.sum("blocked").alias("bad"))
        smoothed = (F.col("bad") + SUFFIX_SMOOTHING * share) / (F.col("urls") + SUFFIX_SMOOTHING)
        suffixes = store.pin(suffixes.select("suffix", smoothed.alias("bad_suffix"), F.log1p("urls").alias("suffix_urls")))
        known = parts.join(broadcast_if_small(suffixes), "suffix", "left")
        statistics = F.array(F.coalesce("bad_suffix", F.lit(share)), F.coalesce("suffix_urls", F.lit(0.0)))
        known = known.withColumn("features", array_to_vector(F.concat("lexical", statistics)))
        picked = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) < F.lit(int(min(1.0, max_rows / count) * (1 << 40)))
        sample = store.pin(known.where(F.col("blocked").isNotNull() & picked).select("features", "blocked").coalesce(SAMPLE_TASKS))
        kinds = sample.agg(F.countDistinct("blocked")).first()[0]
        if kinds < 2:
            judged = parts.withColumn("prediction", F.lit(float(share > 0.5)))
        else:
            model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, stepSize=0.3, seed=3).fit(sample)
            judged = model.transform(known)
    bad = F.coalesce("blocked", "prediction") > 0.5
    result = judged.select("page_id", "host", "path", "rule", F.when(bad, "block").otherwise("allow").alias("verdict"))
    result = result.checkpoint(eager=True)
    store.close()
    return result
