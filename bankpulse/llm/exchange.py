"""Send very many small numbers between tasks as packed columns.

A corpus has about as many word windows as words. As single rows they would cost
more to handle than to compute, so a task packs the entries for each bucket into
one binary value: column by column, byte plane by byte plane, compressed.
Entries with equal keys meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, payload binary"
BYTES_PER_TASK = 16 << 20
BUCKETS_PER_TASK = 8


def task_count(documents: DataFrame, text: str = "text") -> int:
    """Tasks for an exchange of this corpus: one for each ``BYTES_PER_TASK`` of text, at least the session's number."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_TASK))


def bucket_count(tasks: int) -> int:
    """A power of two, several times the tasks, so that they get even shares."""
    return 1 << (tasks * BUCKETS_PER_TASK - 1).bit_length()


def pack(buckets: np.ndarray, columns: list[np.ndarray], rising: int | None = None) -> pa.RecordBatch:
    """One row for each bucket with the columns' values for it.

    The column ``rising`` is kept as differences, which are small if the entries come
    in its order. ``unpack`` must name the same column.
    """
    order = np.argsort(buckets, kind="stable")
    names, starts = np.unique(buckets[order], return_index=True)
    stops = np.append(starts[1:], len(order))
    columns = [np.ascontiguousarray(column[order]) for column in columns]
    if rising is not None and len(order):
        steps = np.diff(columns[rising], prepend=columns[rising][:1])
        steps[starts] = columns[rising][starts]
        columns[rising] = steps
    planes = [column.view(np.uint8).reshape(len(order), column.itemsize).T for column in columns]
    rows = [_squeeze(b"".join([part[:, a:b].tobytes() for part in planes])) for a, b in zip(starts, stops)]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(rows, pa.binary())], names=["bucket", "payload"])


def _squeeze(data: bytes) -> bytes:
    """Compressed data after its length."""
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(payload: bytes) -> pa.Buffer:
    return pa.decompress(payload[4:], int.from_bytes(payload[:4], "little"), codec="zstd")


def unpack(batches: Iterator[pa.RecordBatch], types: list[str], rising: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """All entries that reached a task: the bucket of each, and its columns."""
    width = sum(np.dtype(t).itemsize for t in types)
    buckets, parts = [], []
    for batch in batches:
        for bucket, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
            planes = np.frombuffer(_expand(payload.as_py()), np.uint8).reshape(width, -1)
            buckets.append(np.full(planes.shape[1], bucket, dtype=np.int64))
            parts.append(planes)
    if not parts:
        return np.zeros(0, np.int64), [np.zeros(0, t) for t in types]
    sizes = np.array([part.shape[1] for part in parts])
    joined, at, columns = np.concatenate(parts, axis=1), 0, []
    del parts
    for i, t in enumerate(types):
        size = np.dtype(t).itemsize
        column = np.ascontiguousarray(joined[at : at + size].T).view(t).ravel()
        if i == rising:  # sums within each payload; all arithmetic wraps around
            sums = np.cumsum(column, dtype=column.dtype)
            before = np.append(np.zeros(1, column.dtype), sums)[np.cumsum(sizes) - sizes]
            column = sums - np.repeat(before, sizes)
        columns.append(column)
        at += size
    return np.concatenate(buckets), columns


def by_owner(owners: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Values gathered for each owner, as bytes."""
    order = np.argsort(owners, kind="stable")
    names, starts = np.unique(owners[order], return_index=True)
    stops = np.append(starts[1:], len(order))
    values = values[order]
    return pa.array(names, pa.int64()), pa.array([values[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary())
