"""Remove passages that an earlier document already has.

A passage repeats if at least ``WINDOW`` words in a row also start earlier: in a
document with a smaller id, or sooner in the same one. Every document is cut into
blocks of ``BLOCK`` words that don't overlap, and these anchors are looked up by
every rolling window of the same width. As ``WINDOW`` is twice ``BLOCK``, each
repeated passage holds a whole anchor of its first copy. Around the hits, windows
of full width are compared by 128-bit hashes; neighbouring matches join to maximal
repeats, whose words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.exchange import BUCKETS_PER_TASK, PACKED, bucket_count, by_owner, pack, task_count, unpack
from bankpulse.llm.words import mix, slices, span_hashes, split_words
from bankpulse.sources.tables import read_table

BLOCK = 10
WINDOW = 2 * BLOCK
_ANCHOR, _KNOWN = np.uint64(1), np.uint64(2)
# A window meets others by its bucket and 30 bits more. Buckets grow with the corpus, so chance
# meetings stay as rare; they cost a comparison of full windows, which is exact.
_KEY_SHIFT = np.uint64(34)


def _bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return (values & np.uint64(buckets - 1)).astype(np.int64)


def _send_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """Each rolling window of a slice once, marked if it is an anchor somewhere in the slice.

    Windows that the slice has several times are known hits. They go to a bucket
    of their document, and only one of each to where the window's others meet,
    so a passage of very many documents stays small there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            starts = words.windows(BLOCK)
            if not len(starts):
                continue
            hashes = span_hashes(words.hashes(), starts, starts + BLOCK)
            doc = words.doc[starts]
            anchor = (starts - words.first[doc]) % BLOCK == 0
            order = np.argsort(hashes, kind="stable")
            fresh = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
            is_anchor = np.maximum.reduceat(anchor[order], fresh)
            several = np.diff(np.append(fresh, len(order))) > 1
            ids = batch.column(0).to_numpy()[doc]
            known = np.sort(order[np.repeat(several, np.diff(np.append(fresh, len(order))))])
            sent = order[fresh]
            in_text = np.argsort(sent)
            sent, is_anchor = sent[in_text], is_anchor[in_text]
            yield _pack_anchors(_bucket_of(hashes[sent], buckets), hashes[sent], is_anchor * _ANCHOR, ids[sent])
            if len(known):
                target = _bucket_of(mix(ids[known].astype(np.uint64)), buckets)
                yield _pack_anchors(target, hashes[known], np.full(len(known), _KNOWN), ids[known])

    return rows.mapInArrow(run, PACKED)


def _pack_anchors(target: np.ndarray, hashes: np.ndarray, flags: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    value = (hashes >> _KEY_SHIFT << np.uint64(2)) | flags.astype(np.uint64)
    return pack(target, [value.astype(np.uint32), ids], rising=1)


def _to_documents(ids: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack numbers for the buckets of their documents, each once and those of a document together."""
    order = np.lexsort((values, ids))
    ids, values = ids[order], values[order]
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (values[1:] != values[:-1]))[: len(ids)]
    ids, values = ids[fresh], values[fresh]
    return pack(_bucket_of(mix(ids.astype(np.uint64)), buckets), [ids, values], rising=0)


def _by_document(packed: DataFrame, tasks: int) -> DataFrame:
    """One row for each document, with its 32-bit numbers: (id, found)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, (ids, values) = unpack(batches, ["int64", "uint32"], rising=0)
        if len(ids):
            yield pa.RecordBatch.from_arrays(list(by_owner(ids, values)), names=["id", "found"])

    return packed.repartition(tasks, "bucket").mapInArrow(run, "id long, found binary")


def _find_hits(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    """Keys of windows that two slices have and that are an anchor in one of them, for the buckets of their documents."""
    buckets, (value, ids) = unpack(batches, ["uint32", "int64"], rising=1)
    if not len(ids):
        return
    value = value.astype(np.uint64)
    keys = (value >> np.uint64(2) << np.uint64(20)) | buckets.astype(np.uint64)
    order = np.argsort(keys)
    keys, value, ids = keys[order], value[order], ids[order]
    fresh = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(fresh, len(keys)))
    hit = np.repeat((sizes > 1) & (np.bitwise_or.reduceat(value, fresh) & _ANCHOR).astype(bool), sizes)
    hit |= (value & _KNOWN).astype(bool)
    yield _to_documents(ids[hit], (value[hit] >> np.uint64(2)).astype(np.uint32), targets)


def _send_windows(rows: DataFrame, buckets: int) -> DataFrame:
    """Full windows around the hits; of equal ones in a slice only the earliest goes out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            blocks = words.windows(BLOCK)
            starts = words.windows(WINDOW)
            if not len(starts):
                continue
            hashes = words.hashes()
            short = span_hashes(hashes, blocks, blocks + BLOCK)
            keys, doc = short >> _KEY_SHIFT, words.doc
            hit = np.zeros(len(words.starts) + 1, dtype=np.int64)
            edges = np.searchsorted(blocks, words.first)
            for row, found in enumerate(batch.column(2).to_pylist()):
                if found:
                    own = slice(edges[row], edges[row + 1])
                    wanted = np.frombuffer(found, dtype=np.uint32)
                    hit[blocks[own][np.isin(keys[own], wanted)]] = 1
            sums = np.append(0, np.cumsum(hit))
            starts = starts[sums[starts + BLOCK + 1] > sums[starts]]
            if not len(starts):
                continue
            first, second = (span_hashes(h, starts, starts + WINDOW) for h in (hashes, mix(hashes + np.uint64(1))))
            ids, place = batch.column(0).to_numpy()[doc[starts]], (starts - words.first[doc[starts]]).astype(np.uint32)
            order, later = _later(first, second, ids, place)
            # Windows that the slice itself shows to repeat go to a bucket of their document, with zero hashes as mark.
            sent, known = np.sort(order[~later]), np.sort(order[later])
            yield pack(_bucket_of(first[sent], buckets), [first[sent], second[sent], ids[sent], place[sent]], rising=2)
            if len(known):
                zero = np.zeros(len(known), np.uint64)
                target = _bucket_of(mix(ids[known].astype(np.uint64)), buckets)
                yield pack(target, [zero, zero, ids[known], place[known]], rising=2)

    return rows.mapInArrow(run, PACKED)


def _later(first: np.ndarray, second: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by window, id and place, and which entries come after the earliest place of their window."""
    order = np.lexsort((place, ids, second, first))
    a, b, i, p = first[order], second[order], ids[order], place[order]
    fresh = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    leader = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    return order, (i != i[leader]) | (p != p[leader])


def _find_later(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    _, (first, second, ids, place) = unpack(batches, ["uint64", "uint64", "int64", "uint32"], rising=2)
    if not len(ids):
        return
    known = (first == 0) & (second == 0)
    rest = np.flatnonzero(~known)
    order, later = _later(first[rest], second[rest], ids[rest], place[rest])
    gone = np.concatenate([np.flatnonzero(known), rest[order[later]]])
    yield _to_documents(ids[gone], place[gone], targets)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word of a passage that starts earlier in the corpus.

    Returns (key, n_words, n_removed, kept): the words left, joined by one space.
    Windows are judged on the input, not on what is left. Null, empty and short
    texts lose nothing. ``key`` orders the documents and should be unique; equal
    rows with one key keep equal words, and a null key comes before all others.
    """
    smallest = F.lit(-(2**63) + 1).cast("long")
    rows = documents.select(F.coalesce(F.col(key).cast("long"), smallest).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    tasks = task_count(rows)
    buckets = bucket_count(tasks)
    owners = buckets // BUCKETS_PER_TASK  # documents are few entries, so they need fewer buckets
    hits = _send_anchors(rows, buckets).repartition(tasks, "bucket").mapInArrow(lambda batches: _find_hits(batches, owners), PACKED)
    hits = _by_document(hits, tasks)

    placed = rows.repartition(tasks, "id")  # one shuffle of the texts serves both joins
    near = _send_windows(placed.join(hits, "id", "left"), buckets)
    later = near.repartition(tasks, "bucket").mapInArrow(lambda batches: _find_later(batches, owners), PACKED)
    later = _by_document(later, tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            texts, removed, kept = batch.column(1).cast(pa.binary()), [], []
            for row, found in enumerate(batch.column(2).to_pylist()):
                own = texts[row].as_py().split()
                if found:
                    starts = np.frombuffer(found, dtype=np.uint32).astype(np.int64)
                    change = np.zeros(len(own) + WINDOW + 1, dtype=np.int64)
                    starts = starts[starts < len(own)]
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW, -1)
                    stay = np.cumsum(change)[: len(own)] == 0
                    left = [word for word, ok in zip(own, stay) if ok]
                else:
                    left = own
                removed.append(len(own) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept"],
            )

    result = placed.join(later, "id", "left").mapInArrow(run, "id long, n_words long, n_removed long, kept string")
    return result.select(F.nullif("id", smallest).alias(key), "n_words", "n_removed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once repeated passages are gone."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
