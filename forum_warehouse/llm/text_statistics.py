"""Statistics of whole texts, computed on Arrow buffers with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from forum_warehouse.llm.shingles import text_chunks, word_hashes

_CLASSES = ["lower", "upper", "digit", "space", "newline", "stop", "comma", "bar", "mark", "quote", "other", "accent"]
STATISTICS = [
    "log_bytes", "log_words", "bytes_per_word", "distinct_words", "distinct_pairs", "top_word", "words_per_line",
    *_CLASSES,
]


def _byte_classes() -> np.ndarray:
    found = np.full(256, _CLASSES.index("other"), dtype=np.int64)
    found[128:] = _CLASSES.index("accent")
    members = {
        "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "newline": b"\n\r",
        "stop": b".!?", "comma": b",;:", "bar": b"|", "mark": b"*#$%&@^~+=<>_", "quote": b"\"'`()[]{}",
    }
    for name, values in members.items():
        found[list(values)] = _CLASSES.index(name)
    return found


_CLASS_OF = _byte_classes()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text has zeros throughout."""
    rows = []
    for count, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        classes = _CLASS_OF[data]
        for i in range(count):
            size, own = offsets[i + 1] - offsets[i], words[at[i] : at[i + 1]]
            if not len(own):
                rows.append(np.zeros(len(STATISTICS)))
                continue
            shares = np.bincount(classes[offsets[i] : offsets[i + 1]], minlength=len(_CLASSES))
            _, times = np.unique(own, return_counts=True)
            pairs = np.unique(own[1:] * np.uint64(3) + own[:-1])
            head = [
                np.log1p(size), np.log1p(len(own)), size / len(own), len(times) / len(own),
                (len(pairs) + 1) / len(own), times.max() / len(own), np.log(len(own) / (shares[4] + 1)),
            ]
            rows.append(np.concatenate([head, shares / size]))
    return np.array(rows).reshape(len(rows), len(STATISTICS))
