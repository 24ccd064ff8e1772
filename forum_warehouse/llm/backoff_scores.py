"""Stupid-backoff language model scores of documents, as joins and grouped sums.

Counts of words and word pairs over the whole corpus are partitioned by the hash of the
n-gram.  Each document's n-grams are joined to them and summed per document.
A pair seen in other documents too scores ``c(v w) / c(v)``; one that no other document has
backs off to ``0.4 * c(w) / N``, with ``N`` the words of the whole corpus.  What a document
adds itself to the counts of a pair and of its two words is left out, so a text is judged by
what the rest of the corpus says.

Most texts have more n-grams than bytes to spare for a row each, so they travel in blocks:

1. Documents are dealt into batches of about ``BATCH_BYTES`` of text.
2. A batch sends each n-gram once, with its count, in one block per hash range.
3. A hash range adds up the counts of all batches and answers each block with the counts that
   the other batches have.  A frequent word comes once per batch, so no range is hot.
4. The answers meet their batch again, which scores its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_warehouse.llm.shingles import mix64, text_chunks, word_hashes
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

BACKOFF = 0.4
# Text of a batch and, in n-grams of as much text, the size of a hash range.
BATCH_BYTES = 8 << 20
# Bytes sent of an n-gram's hash, after the bits that its range tells.
_SENT = 6
_NEXT = np.uint64(0xD6E8FEB86659FD93)
_BLOCKS = pa.schema([("batch", pa.int64()), ("part", pa.int64()), ("grams", pa.binary()), ("times", pa.binary())])
_ANSWERS = pa.schema([("batch", pa.int64()), ("part", pa.int64()), ("others", pa.binary())])


def _pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of each value, all first bytes first: equal high bytes compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(column: pa.ChunkedArray, width: int = 8) -> list[np.ndarray]:
    found = []
    for block in column.to_pylist():
        planes = np.frombuffer(block, dtype=np.uint8).reshape(width, -1)
        values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
        values[:, :width] = planes.T
        found.append(values.view("<u8").ravel())
    return found


def _batch_grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The document of each word of a batch, the batch's sorted n-grams, and which of them each word and its pair are."""
    words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in texts["_text"].chunks:
        for _, data, offsets in text_chunks(chunk):
            hashes, at = word_hashes(data, offsets)
            words.append(hashes)
            lengths.append(np.diff(at))
    own, lengths = np.concatenate(words), np.concatenate(lengths)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    before = np.concatenate([np.zeros(1, np.uint64), own[:-1]])[: len(own)]
    before[_first(doc)] = 0
    grams, which = np.unique(np.concatenate([own, mix64(before * _NEXT + own)]), return_inverse=True)
    return doc, grams, which[: len(own)], which[len(own) :]


def _first(doc: np.ndarray) -> np.ndarray:
    """Whether each word is the first of its document."""
    return np.diff(doc, prepend=-1) != 0


def _other_batches(blocks: pa.Table) -> pa.Table:
    """For each block of a hash range, how often the other batches have its n-grams."""
    grams, times = _unpack(blocks["grams"], _SENT), _unpack(blocks["times"])
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    times = np.concatenate(times).astype(np.int64)
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(which, weights=times).astype(np.int64)[which] - times
    answers = pa.array([_pack(o) for o in np.split(others, cuts)], pa.binary())
    return pa.table([blocks["batch"], blocks["part"], answers], schema=_ANSWERS)


def _batch_scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Words, words backed off, and the sum of log scores without ``N`` of each document of a batch."""
    doc, grams, w, vw = _batch_grams(texts)
    # Ranges are in the order of the hashes, so their answers laid end to end follow ``grams``.
    others = np.concatenate([np.zeros(0, np.uint64), *_unpack(answers.sort_by("part")["others"])]).astype(np.int64)
    total = others + np.bincount(np.concatenate([w, vw]), minlength=len(grams))

    def elsewhere(gram: np.ndarray) -> np.ndarray:
        _, which, own = np.unique(doc * len(grams) + gram, return_inverse=True, return_counts=True)
        return total[gram] - own[which]

    word, pair = elsewhere(w), elsewhere(vw)
    context = np.concatenate([np.zeros(1, np.int64), word[:-1]])[: len(word)]
    seen = (pair > 0) & ~_first(doc)
    direct = np.maximum(pair, 1) / np.maximum(np.maximum(context, pair), 1)
    score = np.log(np.where(seen, direct, BACKOFF * np.maximum(word, 0.5)))
    sums = [np.bincount(doc, minlength=len(texts)), np.bincount(doc, ~seen, len(texts)), np.bincount(doc, score, len(texts))]
    words, backed_off, known = sums
    columns = [pa.array(words, pa.int64()), pa.array(backed_off.astype(np.int64)), pa.array(known, pa.float64())]
    return pa.table([texts["doc_id"], *columns], names=["doc_id", "words", "backed_off", "known"])


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``words``, ``score`` (sum of log scores) and ``per_word``.

    Words are compared with A-Z lower-cased and end at ASCII white space; the first word scores as
    a single word.  Words that no other document has count as seen half a time.  Null and empty
    texts have no words, score 0 and a null ``per_word``.  Rows of equal id and text are one document
    counted once; an empty table gives no rows.
    """
    store = IterationStore(docs.sparkSession, "backoff-scores")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"), F.col(text).alias("_text"))
    size = source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = max(1, (size // BATCH_BYTES).bit_length())

    # Only repeated rows are grouped to one each; all others go straight to their batch.
    repeats = source.groupBy("doc").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select("doc")
    repeats = broadcast_if_small(store.pin(repeats))
    once = source.join(repeats, "doc", "left_anti")
    once = once.unionByName(source.join(repeats, "doc", "left_semi").dropDuplicates(["doc"]))
    texts = once.select(F.expr(f"pmod(doc, {1 << bits})").alias("batch"), "doc_id", "_text")

    def blocks(batch: pa.Table) -> pa.Table:
        _, grams, w, vw = _batch_grams(batch)
        times = np.bincount(np.concatenate([w, vw]), minlength=len(grams))
        parts, begin = np.unique(grams >> np.uint64(64 - bits), return_index=True)
        sent = (grams << np.uint64(bits)) >> np.uint64(64 - 8 * _SENT)
        cuts = begin[1:]
        rows = [[batch["batch"][0].as_py()] * len(parts), parts.astype(np.int64)]
        rows += [[_pack(g, _SENT) for g in np.split(sent, cuts)], [_pack(t) for t in np.split(times, cuts)]]
        return pa.table(rows if len(grams) else [[], [], [], []], schema=_BLOCKS)

    sent = texts.groupBy("batch").applyInArrow(blocks, "batch long, part long, grams binary, times binary")
    answers = sent.groupBy("part").applyInArrow(_other_batches, "batch long, part long, others binary")
    fields = [T.StructField("words", T.LongType()), T.StructField("backed_off", T.LongType()), T.StructField("known", T.DoubleType())]
    scored = texts.groupBy("batch").cogroup(answers.groupBy("batch"))
    scored = store.pin(scored.applyInArrow(_batch_scores, T.StructType([source.schema["doc_id"], *fields])))

    total = scored.agg(F.sum("words")).first()[0] or 1
    score = F.col("known") - F.col("backed_off") * F.log(F.lit(float(total)))
    result = scored.select("doc_id", "words", score.alias("score"), F.when(F.col("words") > 0, score / F.col("words")).alias("per_word"))
    result = result.checkpoint(eager=True)
    store.close()
    return result
