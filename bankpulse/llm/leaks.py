"""Benchmark decontamination: find test items inside training documents.

Items are grouped by size, and each keeps the smallest hashes of its word
shingles as a signature, as many as its size group needs so that a document
holding the wanted share of an item must hold one of them. A document looks all
its shingles up in the signatures and is then compared with the whole shingle
set of each item it met, so the size of the document doesn't matter and no leak
above the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.store import store
from bankpulse.llm.words import SHINGLE_WORDS, Words, shingle_sets, slices, span_hashes, split_words
from bankpulse.sources.tables import read_table

MIN_CONTAINMENT = 0.75
BLOCK_SHINGLES = 2_000_000


@dataclass
class ItemIndex:
    """Shingle sets of a block of distinct items and the signatures that lead to them."""

    set_ids: np.ndarray
    sets: list[np.ndarray]
    signature: np.ndarray  # sorted hashes
    owner: np.ndarray  # item of each hash
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # for each width below a shingle's, sorted hashes of whole items and their places

    @classmethod
    def build(cls, rows: list, share: float) -> ItemIndex:
        sets = [np.frombuffer(row.shingles, dtype=np.uint64) for row in rows]
        places, parts, short = [], [], {}
        for place, (row, found) in enumerate(zip(rows, sets)):
            if row.n_words < SHINGLE_WORDS:
                short.setdefault(row.n_words, []).append((found[0], place))
                continue
            top = (1 << len(found).bit_length()) - 1  # largest size in the item's size group
            parts.append(found[: top - int(np.ceil(share * top)) + 1])
            places.append(place)
        owner = np.repeat(np.array(places, dtype=np.int64), [len(p) for p in parts])
        values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        whole = {width: tuple(map(np.array, zip(*sorted(items)))) for width, items in short.items()}
        return cls(np.array([row.set_id for row in rows], dtype=np.int64), sets, values[order], owner[order], whole)

    def _short_matches(self, words: Words) -> set[tuple[int, int]]:
        """Texts that hold all words of a short item in a row."""
        pairs = set()
        for width, (wanted, places) in self.short.items():
            starts = words.windows(width)
            values = span_hashes(words.hashes(), starts, starts + width)
            at = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
            hit = wanted[at] == values
            pairs.update(zip(words.doc[starts[hit]].tolist(), places[at[hit]].tolist()))
        return pairs

    def matches(self, texts: pa.Array, min_containment: float) -> list[np.ndarray]:
        """Rows of texts with the items they hold: row, set id of the item, its size, shingles shared."""
        words = split_words(_normal(texts))
        hashes, first = shingle_sets(words, lower=False)
        at = np.searchsorted(self.signature, hashes)
        upto = np.searchsorted(self.signature, hashes, side="right")
        pairs = set()
        for place in np.flatnonzero(upto > at):
            row = int(np.searchsorted(first, place, side="right")) - 1
            pairs.update((row, int(item)) for item in self.owner[at[place] : upto[place]])
        found = [(row, int(self.set_ids[item]), 1, 1) for row, item in self._short_matches(words)]
        for row, item in pairs:
            wanted = self.sets[item]
            shared = int(np.isin(wanted, hashes[first[row] : first[row + 1]], assume_unique=True).sum())
            if shared >= min_containment * len(wanted):
                found.append((row, int(self.set_ids[item]), len(wanted), shared))
        return list(np.array(sorted(found), dtype=np.int64).reshape(-1, 4).T.copy())


def _normal(texts: pa.Array) -> pa.Array:
    """Lower case, without punctuation."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[!-/:-@\[-`{-~]+", "")


def item_sets(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Shingle set of every item with words: (item_id, n_words, shingles, set_id). Equal sets have one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(_normal(batch.column(1)))
            values, first = shingle_sets(words, lower=False)
            sets = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts, pa.int64()), pa.array(sets, pa.binary())], names=["item_id", "n_words", "shingles"])

    source = items.select(F.col(key).cast("long").alias("item_id"), F.coalesce(text, F.lit("")).alias("text"))
    sets = source.mapInArrow(run, "item_id long, n_words long, shingles binary").filter("n_words > 0")
    width = F.least("n_words", F.lit(SHINGLE_WORDS)).alias("n_words")
    return store(sets.select("item_id", width, "shingles", F.xxhash64(width, "shingles").alias("set_id")), "items")


def item_blocks(sets: DataFrame, min_containment: float, block_shingles: int = BLOCK_SHINGLES) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold every distinct set; one at least."""
    distinct = store(sets.groupBy("set_id").agg(F.first("n_words").alias("n_words"), F.first("shingles").alias("shingles")), "item_sets")
    total = distinct.agg(F.coalesce(F.sum(F.octet_length("shingles") / 8), F.lit(0))).first()[0]
    blocks = max(1, -(-int(total) // block_shingles))
    for block in range(blocks):
        yield ItemIndex.build(distinct.filter(F.pmod("set_id", F.lit(blocks)) == block).collect(), min_containment)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Test items of which a document holds at least ``min_containment``.

    Returns one row per document and item: (doc_key, item_id, item_shingles,
    shared_shingles). Case and ASCII punctuation are ignored. An item of fewer than
    five words counts as one shingle and is found where all its words stand in a row.
    Null and empty texts and items match nothing. Repeated documents or items are
    reported each. Distinct items are sent to the executors in blocks of about
    ``block_shingles`` shingles, and every document is searched for every block.
    """
    source = documents.select(F.col(doc_key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                columns = index.matches(batch.column(1), min_containment)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0])), *[pa.array(column) for column in columns[1:]]],
                    names=["key", "set_id", "item_shingles", "shared_shingles"],
                )

        return source.mapInArrow(run, f"key {key_type}, set_id long, item_shingles long, shared_shingles long")

    sets = item_sets(items, item_key, text)
    parts = [search(index) for index in item_blocks(sets, min_containment, block_shingles)]
    found = parts[0] if len(parts) == 1 else reduce(DataFrame.unionAll, [store(part, "leaks") for part in parts])
    return found.join(sets.select("set_id", "item_id"), "set_id").select(F.col("key").alias(doc_key), "item_id", "item_shingles", "shared_shingles")


def drop_leaking(documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT, text: str = "text") -> DataFrame:
    """Only the documents that hold no test item, all columns kept.

    Items of fewer than five words are left out here: any text may hold them by
    chance. Null and empty texts stay, and repeated rows are judged alike.
    """
    sets = item_sets(items, text=text).filter(F.col("n_words") >= SHINGLE_WORDS)
    for index in item_blocks(sets, min_containment):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                leaking = index.matches(batch.column(batch.schema.get_field_index(text)), min_containment)[0]
                stay = np.ones(batch.num_rows, dtype=bool)
                stay[leaking] = False
                yield batch.filter(pa.array(stay))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the share of each item found."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
