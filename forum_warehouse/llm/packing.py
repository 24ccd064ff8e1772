"""Cost-balanced packing of tokenized documents into training sequences of fixed length.

Each task tokenizes its documents and packs them in windows of about a million tokens, so
nothing is shuffled and memory stays bounded.  The cost of a piece of ``n`` tokens is
``n + n**2 / QUADRATIC``: linear layers plus attention within the piece.  In each window the
pieces go, longest first, to the sequence of lowest cost that still has room.  Pieces that fit
nowhere as a whole are cut to fill the room left; what remains moves to the next window.  Only
a task's last sequence is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_TOKENS = 1 << 20
# Tokens at which attention costs as much as the linear layers of a model of width 1024.
QUADRATIC = 6 * 1024
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words and word parts kept per Python worker, about 100 MB each at most.
CACHED = 500_000

_ASCII_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")


class WordTokenizer(dict):
    """Token ids, as little-endian 32-bit integers, of white-space separated words.

    The vocabulary's tokenizer drops white space and never joins words across it, so the ids
    of a text are those of its words; each word is encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable() and "<|" not in word:
            ids = b"".join(map(self._part, _ASCII_PARTS.findall(word.lower())))
        else:
            ids = np.array(self._whole.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) >= CACHED:
            self.clear()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= CACHED:
                self._parts.clear()
            ids = np.array([t.id for t in self._whole.model.tokenize(part)], dtype="<u4").tobytes()
            self._parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str | None) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process; by default from ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def piece_cost(tokens: np.ndarray | int) -> np.ndarray | float:
    return tokens + tokens * tokens / QUADRATIC


def assign(lengths: list[int], sequences: int, capacity: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Distribute pieces over sequences; all are filled if the pieces suffice.

    Returns each sequence's (piece, start, length) triples, and the (piece, start) from which
    pieces found no room.
    """
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    placed: list[list[tuple[int, int, int]]] = [[] for _ in range(sequences)]
    rest = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = np.where(room >= lengths[piece], cost, np.inf)
        best = int(fits.argmin()) if sequences else 0
        if not sequences or fits[best] == np.inf:
            rest.append((piece, 0))
            continue
        placed[best].append((piece, 0, lengths[piece]))
        room[best] -= lengths[piece]
        cost[best] += piece_cost(lengths[piece])
    for sequence in np.flatnonzero(room):
        while room[sequence] and rest:
            piece, start = rest.pop()
            taken = min(int(room[sequence]), lengths[piece] - start)
            placed[sequence].append((piece, start, taken))
            room[sequence] -= taken
            if start + taken < lengths[piece]:
                rest.append((piece, start + taken))
    return placed, rest


_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class _Packer:
    """Open pieces of one task and the rows of its finished sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: list[tuple[object, int, int, bytes]] = []  # id, start, document's tokens, ids
        self.tokens = 0
        self.ids: list[object] = []
        self.rows: list[tuple[int, ...]] = []

    def _emit(self, doc: tuple[object, int, int, bytes], start: int, length: int, offset: int) -> None:
        crc = zlib.crc32(memoryview(doc[3])[4 * start : 4 * (start + length)])
        self.ids.append(doc[0])
        self.rows.append((doc[1] + start, length, crc, doc[2], self.sequence, offset))

    def add(self, doc_id: object, ids: bytes) -> None:
        total = len(ids) // 4
        doc = (doc_id, 0, total, ids)
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit(doc, start, self.capacity, 0)
            self.sequence += 1
        if whole < total:
            self.open.append((doc_id, whole, total, ids[4 * whole :]))
            self.tokens += total - whole
        if self.tokens >= WINDOW_TOKENS:
            self.pack(self.tokens // self.capacity)

    def pack(self, sequences: int) -> None:
        docs = self.open
        placed, rest = assign([len(d[3]) // 4 for d in docs], sequences, self.capacity)
        for pieces in placed:
            offset = 0
            for piece, start, length in pieces:
                self._emit(docs[piece], start, length, offset)
                offset += length
            self.sequence += 1
        self.open = [(docs[i][0], docs[i][1] + start, docs[i][2], docs[i][3][4 * start :]) for i, start in rest]
        self.tokens = sum(len(d[3]) // 4 for d in self.open)

    def take(self, id_type: pa.DataType) -> pa.RecordBatch:
        columns = np.array(self.rows, dtype=np.int64).reshape(len(self.rows), len(_COLUMNS))
        arrays = [pa.array(self.ids, id_type), *[pa.array(np.ascontiguousarray(c)) for c in columns.T]]
        self.ids, self.rows = [], []
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", *_COLUMNS])


def packed_sequences(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, tokenizer: str | None = None
) -> DataFrame:
    """Where each document's tokens lie in sequences of at most ``capacity`` tokens.

    Tokens are those of the vocabulary file ``tokenizer`` (read on every machine; by default
    found through ``TOKENIZER_DIR``) followed by the end id.  Returns a row per piece: ``doc_id``,
    ``start`` and ``length`` in the document, ``ids_crc32`` of its ids as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Each token lies in exactly one
    piece.  A null or empty text is the end id alone; repeated rows and rows without an id are
    packed like others; an empty table gives no rows.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = np.array([END_ID], dtype="<u4").tobytes()
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        id_type = None
        for batch in batches:
            id_type = batch["doc_id"].type
            for i in range(batch.num_rows):
                packer.add(batch["doc_id"][i].as_py(), words.encode(batch["text"][i].as_py() or "") + end)
            yield packer.take(id_type)
        if packer.open:
            packer.pack(-(-packer.tokens // capacity))
            yield packer.take(id_type)

    longs = ", ".join(f"{c} long" for c in _COLUMNS)
    return source.mapInArrow(pack, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {longs}")
