"""Compress vectors to one codebook index for each part, with exact whole-number arithmetic.

A vector is cut into equal parts, and each part position has a codebook of a few
entries. The distinct parts of a slice of rows form a trie in lexicographic order,
one component a level. A depth-first walk gives each node the squared distances of
its prefix to all entries, so parts that begin alike share that work, and copies
count as one leaf. At the leaves, the nearest entry is chosen and the part's
components are added up for it, weighted by its copies.

Tries are built once, where the rows are, and stored; a round of training reads them
and returns one sum for each component of each entry. Rows are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.store import store
from bankpulse.llm.vectors import keep_usable, scaled
from bankpulse.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
NODES_AT_ONCE = 4096


@dataclass
class PartTrie:
    """Distinct parts in lexicographic order. A node is the run of leaves with its prefix."""

    leaves: np.ndarray  # one row a distinct part
    copies: np.ndarray  # rows that have each

    @classmethod
    def build(cls, parts: np.ndarray) -> tuple[PartTrie, np.ndarray]:
        """The trie of all rows' parts, and the leaf of each row."""
        order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
        fresh = np.append(True, (parts[order][1:] != parts[order][:-1]).any(axis=1))[: len(parts)]
        leaf = np.empty(len(parts), np.int64)
        leaf[order] = np.cumsum(fresh) - 1
        return cls(parts[order][fresh], np.bincount(leaf)), leaf

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf, the nearest entry (the first of equally near ones) and its squared distance."""
        count, depth = self.leaves.shape
        # First leaf of each node, level by level; the root is one node over all leaves.
        changes = np.append(np.ones((1, depth), bool), np.logical_or.accumulate(self.leaves[1:] != self.leaves[:-1], axis=1), axis=0)
        firsts = [np.zeros(1, np.int64), *[np.flatnonzero(changes[:, level]) for level in range(depth)]]
        code, error = np.zeros(count, np.int64), np.zeros(count, np.int64)
        stack = [(0, 0, 1, np.zeros((1, len(entries)), np.int64))]
        while stack:
            level, begin, end, distances = stack.pop()
            if level == depth:  # the deepest nodes are the leaves
                at = firsts[level][begin:end]
                code[at] = distances.argmin(axis=1)
                error[at] = distances[np.arange(end - begin), code[at]]
                continue
            below, starts = firsts[level + 1], np.append(firsts[level][begin:end], firsts[level][end] if end < len(firsts[level]) else count)
            edges = np.searchsorted(below, starts)
            parent = np.repeat(np.arange(end - begin), np.diff(edges))
            runs = range(edges[0], edges[-1], NODES_AT_ONCE)
            for run in reversed(runs):  # the first run is on top of the stack
                stop = min(run + NODES_AT_ONCE, edges[-1])
                step = self.leaves[below[run:stop], level][:, None] - entries[:, level]
                stack.append((level + 1, run, stop, distances[parent[run - edges[0] : stop - edges[0]]] + step * step))
        return code, error


def _store_tries(rows: DataFrame, parts: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tries = [PartTrie.build(part)[0] for part in _cut(scaled(batch.column(0), scale), parts)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(parts), pa.int32()),
                    pa.array([t.leaves.astype(np.int32).tobytes() for t in tries], pa.binary()),
                    pa.array([t.copies.astype(np.int32).tobytes() for t in tries], pa.binary()),
                ],
                names=["part", "leaves", "copies"],
            )

    return store(rows.select("vector").mapInArrow(run, "part int, leaves binary, copies binary"), "part_tries")


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
    return np.split(vectors, parts, axis=1)


def _sums(tries: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Copies and sum of each component for each entry: (part, entry, place, copies, total)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in codebooks]
        for batch in batches:
            for part, leaves, copies in zip(*[column.to_pylist() for column in batch.columns]):
                copies = np.frombuffer(copies, np.int32).astype(np.int64)
                trie = PartTrie(np.frombuffer(leaves, np.int32).astype(np.int64).reshape(len(copies), -1), copies)
                code, _ = trie.nearest(codebooks[part])
                np.add.at(found[part], code, np.column_stack([copies, trie.leaves * copies[:, None]]))
        rows = [
            (part, entry, place, int(sums[0]), int(total))
            for part, book in enumerate(found) for entry, sums in enumerate(book) if sums[0] for place, total in enumerate(sums[1:])
        ]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "entry", "place", "copies", "total"])

    sums = tries.mapInArrow(run, "part int, entry int, place int, copies long, total long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("copies").alias("copies"), F.sum("total").alias("total"))


def train_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> list[np.ndarray]:
    """One codebook for each part position, from rows of (vec_id, vector); none if there are no rows.

    They start as the parts of the smallest keys. In each round, an entry becomes the
    mean of the parts nearest to it, rounded down; one that no part is nearest to stays.
    """
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).toArrow().combine_chunks()
    if not first.num_rows:
        return []
    codebooks = [part.copy() for part in _cut(scaled(first.column("vector").combine_chunks(), scale), parts)]
    tries = _store_tries(rows, parts, scale)
    for _ in range(rounds):
        for row in _sums(tries, codebooks).collect():  # one row for each component of the codebooks
            codebooks[row.part][row.entry, row.place] = row.total // row.copies
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def encode_vectors(rows: DataFrame, codebooks: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """Codes of rows with (vec_id, vector, label): (vec_id, label, code, error).

    ``code`` has the index of the nearest entry of each part, two hex digits each;
    ``error`` is the sum of the squared distances.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = np.zeros((batch.num_rows, len(codebooks)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for i, part in enumerate(_cut(scaled(batch.column(2), scale), len(codebooks))):
                trie, leaf = PartTrie.build(part)
                code, error = trie.nearest(codebooks[i])
                codes[:, i] = code[leaf]
                errors += error[leaf]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"],
            )

    kind = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {kind}, code string, error long")


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """Train codebooks on all vectors and encode each: (key, code, error, label_error, codebooks_sha256).

    Components are taken as floor(scale * x). Rows whose key or vector is null, or
    whose vector holds null or non-finite components, are left out. Repeated rows stay
    and weigh as often. ``label_error`` is the error of all rows with the same label;
    null labels count as one. An empty table gives an empty result. Vectors must have
    one length that ``parts`` divides, and scaled components must stay below 2**28.
    At most 256 entries.
    """
    rows = keep_usable(vectors, key, vector, F.col(label).alias("label"))
    codebooks = train_codebooks(rows, parts, entries, rounds, scale)
    coded = store(encode_vectors(rows, codebooks, scale), "vector_codes")
    # Stored, so that its size is known: a few labels are broadcast, very many are joined by a shuffle.
    totals = store(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    found = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return found.select(F.col("vec_id").alias(key), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings and how well they fit."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
