"""Hashed word shingles of whole texts, computed on Arrow buffers with numpy.

Words are maximal runs of bytes other than ASCII white space (``\\t \\n \\v \\f \\r``
and space), compared with A-Z lower-cased; other scripts are compared as written.
A text with fewer than ``width`` words has its whole word sequence as its only
shingle; an empty or null text has none.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return values, space


_VALUES, _SPACE = _byte_values()
# White space, control and punctuation characters of ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, dtype=np.uint64))])
                for base in (_BASE, _INVERSE)
            )
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts laid end to end, and where each text's words begin.

    ``data`` holds the UTF-8 bytes, ``offsets`` each text's start and the end of the last; ``between``
    marks the bytes that end a word.
    """
    n = len(data)
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    starts[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _POWERS.to(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix64((sums[last + 1] - sums[first]) * down[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for piece, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            joined = joined * _STEP + words[i : len(words) - width + 1 + i] if len(joined) else joined
        joined = mix64(joined)
        for i in range(piece):
            begin, end = at[i], at[i + 1]
            if end - begin >= width:
                yield np.unique(joined[begin : end - width + 1])
            elif end == begin:
                yield np.zeros(0, dtype=np.uint64)
            else:
                whole = np.uint64(end - begin)
                for word in words[begin:end]:
                    whole = mix64(np.array([whole], dtype=np.uint64) * _STEP + word)[0]
                yield np.array([whole], dtype=np.uint64)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (count, bytes, offsets) with about ``CHUNK_BYTES`` bytes; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield end - begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end
