"""Words and word-window hashes of whole Arrow columns, without per-word Python.

A word is a run of bytes other than space and \\x09-\\x0D; since those bytes never
occur inside a multi-byte UTF-8 character, words are cut on the encoded text.
Hashes are 64-bit and the same on every machine: a polynomial over the bytes of
a word, then over the words of a window, taken from prefix sums, so a window of
any width costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7919).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo 2**64, kept for the process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(1 << 16, 1 << (size - 1).bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span; equal sequences get equal hashes."""
    size = len(values)
    if size == 0 or len(starts) == 0:
        return np.zeros(len(starts), dtype=np.uint64)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, size), out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, size + 1)[starts] + lengths)


@dataclass
class Words:
    """All words of a slice of texts, in order. doc is the row of each word."""

    data: np.ndarray  # bytes of the texts, one after another
    offsets: np.ndarray  # where each text starts in data; one more than texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each text; one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = _LOWER[self.data] if lower else self.data
        return span_hashes(_BYTE_VALUE[data], self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Numbers of the words at which a window of so many words of one text starts."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(room >= width)


def split_words(texts: pa.Array) -> Words:
    """The words of a string column; null texts have none."""
    binary = texts.cast(pa.binary()) if texts.type != pa.binary() else texts
    if binary.null_count:
        binary = binary.fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int32)[binary.offset : binary.offset + len(binary) + 1].astype(np.int64)
    body = binary.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] |= inside[1:-1][edges]
    last = edges[1:] - 1
    stops[last] |= inside[1:-1][last]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about max_bytes, one text at least."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if batch.num_rows == 0:
            continue
        sizes = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + batch.num_rows + 1].astype(np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def shingle_sets(words: Words, width: int = SHINGLE_WORDS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word windows of each text: sorted hashes, and where each text's begin.

    A text with fewer words than a window has its whole sequence as its only one.
    """
    hashes, counts = words.hashes(lower), words.counts
    starts = words.windows(width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    begins = np.concatenate([starts, words.first[short]])
    ends = np.concatenate([starts + width, words.first[short + 1]])
    values = span_hashes(hashes, begins, ends)
    docs = np.concatenate([words.doc[starts], short])
    edges = np.searchsorted(docs[: len(starts)], np.arange(len(counts) + 1))
    for row in range(len(counts)):
        values[edges[row] : edges[row + 1]].sort()
    if len(short):
        order = np.argsort(docs, kind="stable")
        values, docs = values[order], docs[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    values, docs = values[fresh], docs[fresh]
    return values, np.searchsorted(docs, np.arange(len(counts) + 1))
