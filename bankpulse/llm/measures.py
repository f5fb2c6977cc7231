"""Counts that describe how a text is written, for all texts of a slice at once."""

from __future__ import annotations

import numpy as np

from bankpulse.llm.words import _BYTE_VALUE, Words, mix, span_hashes

REPEAT_WINDOW = 3
#: Classes of bytes; a letter outside ASCII counts by its first byte.
BYTE_CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other_mark", "beyond_ascii", "inner")


def _byte_classes() -> np.ndarray:
    table = np.full(256, 6, dtype=np.uint8)
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[32, 9, 10, 11, 12, 13]] = 3
    table[list(b".,;:!?'\"")] = 4
    table[list(b"#*$%&|<>")] = 5
    table[128:192], table[192:] = 8, 7
    return table


BYTE_CLASS = _byte_classes()


def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of flags between consecutive edges."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[edges[1:]] - sums[edges[:-1]]


def class_counts(words: Words) -> np.ndarray:
    """Characters of each class in each text, without the inner bytes of characters."""
    found = BYTE_CLASS[words.data]
    return np.stack([per_text(found == i, words.offsets) for i in range(len(BYTE_CLASSES) - 1)], axis=1)


def times_seen(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how often its owner has it, and whether it had it before."""
    if len(values) == 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    keys = mix(values + owner.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(fresh) - 1
    seen, again = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    seen[order] = np.bincount(group)[group]
    again[order] = ~fresh
    return seen, again


def word_characters(words: Words) -> np.ndarray:
    """Code points inside the words of each text."""
    begins = BYTE_CLASS[words.data] != 8
    begins &= BYTE_CLASS[words.data] != 3
    return per_text(begins, words.offsets)


def repeated_words(words: Words, hashes: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Whether each word lies in a window of ``width`` words that its text has twice or more."""
    starts = words.windows(width)
    seen, _ = times_seen(span_hashes(hashes, starts, starts + width), words.doc[starts])
    twice = starts[seen > 1]
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + width, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    begins = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(words.data)]
    doc = np.searchsorted(words.offsets, begins, side="right") - 1
    after = np.searchsorted(breaks, begins)
    stops = np.append(breaks, len(words.data))[after]
    stops = np.minimum(stops, words.offsets[doc + 1])
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    begins, stops, doc = begins[filled], stops[filled], doc[filled]
    _, again = times_seen(span_hashes(_BYTE_VALUE[words.data], begins, stops), doc)
    return np.bincount(doc[again], minlength=len(words.offsets) - 1)
