"""Mine hard negatives: rows of another label that score almost as high as a positive.

Every row stores its norm and its angles to a few reference directions. By the
triangle inequality, the angle between two vectors lies between the difference and
the sum of their angles to any one direction; times the norms, that bounds their
inner product. Rows lie ordered by direction and angle and are read in windows. A
window's scores with an anchor are computed only where its bounds, widened for
rounding, overlap the scores that the anchor still looks for: above its positives so
far in the first pass, between the limits of its positives in the second.

Anchors are a stated set of rows. They are sent out in blocks of bounded size, and
each block meets all rows; a task returns only the best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.llm.store import store
from bankpulse.llm.vectors import keep_usable, scaled

POSITIVES = 5
NEGATIVES = 5
LOWEST_PERCENT = 80
SCALE = 256
REFERENCES = 16
REFERENCE_SAMPLE = 1_000
WINDOW_ROWS = 256
BLOCK_ANCHORS = 16_384
_AT_ONCE = 2_048
_ANGLE_SLACK = 1e-5  # angles are stored in single precision
_STORED = "vec_id long, label long, is_anchor boolean, norm double, angles binary, vector binary"


def reference_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each next one is the row least like those taken."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    taken, nearest = [], np.full(len(units), -2.0)
    for _ in range(min(count, len(units))):
        taken.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ taken[-1])
    return np.array(taken).reshape(len(taken), vectors.shape[1])


@dataclass
class Rows:
    """Rows with whole-number vectors, held as floats: their inner products stay exact below 2**53."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray  # to each reference direction
    vectors: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Rows:
        ids, labels, norms = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
        parts = [b"".join(batch.column(i).to_pylist()) for i in (4, 5)]
        count = len(ids)
        return cls(ids, labels, norms, np.frombuffer(parts[0], np.float32).reshape(count, -1), np.frombuffer(parts[1], np.int32).astype(np.float64).reshape(count, -1))

    def take(self, places: np.ndarray) -> Rows:
        return Rows(self.ids[places], self.labels[places], self.norms[places], self.angles[places], self.vectors[places])


def score_bounds(anchors: Rows, window: Rows) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the least and greatest score that any row of a window can have with it."""
    low, high = window.angles.min(axis=0), window.angles.max(axis=0)
    nearest = np.maximum(anchors.angles - high, low - anchors.angles).max(axis=1)
    farthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1)
    nearest, farthest = np.cos(np.clip(nearest - _ANGLE_SLACK, 0, np.pi)), np.cos(np.clip(farthest + _ANGLE_SLACK, 0, np.pi))
    short, long = window.norms.min() * anchors.norms, window.norms.max() * anchors.norms
    slack = 1 + long * 1e-9
    return np.where(farthest > 0, short, long) * farthest - slack, np.where(nearest > 0, long, short) * nearest + slack


class Best:
    """The best few scores of each anchor so far; of equal scores, smaller ids come first."""

    def __init__(self, anchors: int, keep: int):
        self.scores = np.full((anchors, keep), -np.inf)
        self.ids = np.full((anchors, keep), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, anchors: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Scores of some anchors with rows whose ids ascend."""
        scores = np.where(allowed, scores, -np.inf)
        top = scores.max(axis=1)
        better = (top >= self.least[anchors]) & (top > -np.inf)
        anchors, scores, keep = anchors[better], scores[better], self.scores.shape[1]
        order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
        scores = np.concatenate([self.scores[anchors], np.take_along_axis(scores, order, axis=1)], axis=1)
        ids = np.concatenate([self.ids[anchors], ids[order]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :keep]
        self.scores[anchors], self.ids[anchors] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    for batch in batches:
        for start in range(0, batch.num_rows, WINDOW_ROWS):
            window = Rows.read(batch.slice(start, WINDOW_ROWS))
            yield window.take(np.argsort(window.ids, kind="stable"))


def _parts(places: np.ndarray) -> Iterator[np.ndarray]:
    return (places[i : i + _AT_ONCE] for i in range(0, len(places), _AT_ONCE))


def find_positives(anchors: Rows, windows: Iterator[Rows], keep: int) -> Best:
    """The highest-scoring other rows of each anchor's label."""
    best = Best(len(anchors.ids), keep)
    for window in windows:
        _, high = score_bounds(anchors, window)
        for part in _parts(np.flatnonzero(high >= best.least)):
            own = (anchors.labels[part, None] == window.labels) & (anchors.ids[part, None] != window.ids)
            best.add(part, anchors.vectors[part] @ window.vectors.T, own, window.ids)
    return best


def find_negatives(anchors: Rows, positives: np.ndarray, windows: Iterator[Rows], keep: int, percent: int) -> list[Best]:
    """For each positive of each anchor, the highest scores of other labels between ``percent`` of its score and its score.

    ``positives`` has the scores, one row an anchor; a missing one is not a number.
    """
    best = [Best(len(anchors.ids), keep) for _ in range(positives.shape[1])]
    for window in windows:
        low, high = score_bounds(anchors, window)
        open_ = [(high * 100 >= percent * top) & (low <= top) & (high >= b.least) for top, b in zip(positives.T, best)]
        for part in _parts(np.flatnonzero(np.logical_or.reduce(open_))):
            scores = anchors.vectors[part] @ window.vectors.T
            other = anchors.labels[part, None] != window.labels
            for top, b in zip(positives.T, best):
                b.add(part, scores, other & (100 * scores >= percent * top[part, None]) & (scores <= top[part, None]), window.ids)
    return best


def _measured(rows: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with norms and angles, ordered by the nearest reference direction within each batch."""
    sample = rows.select("vec_id", "vector").orderBy("vec_id").limit(REFERENCE_SAMPLE).toArrow().combine_chunks()
    directions = reference_directions(scaled(sample.column("vector").combine_chunks(), scale).astype(float)) if sample.num_rows else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = scaled(batch.column(1), scale)
            norms = np.linalg.norm(vectors.astype(float), axis=1)
            if norms.max() >= 1 << 26:
                raise ValueError(f"a vector times {scale} is longer than 2**26, too long for exact scores")
            angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1)).astype(np.float32)
            near = angles.argmin(axis=1)
            order = np.lexsort((angles[np.arange(len(near)), near], near))
            columns = [
                batch.column(0), batch.column(2), batch.column(3), pa.array(norms),
                *[pa.array([row.tobytes() for row in x], pa.binary()) for x in (angles, vectors.astype(np.int32))],
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _STORED.split(", ")]).take(pa.array(order))

    return store(rows.mapInArrow(run, _STORED), "angles")


def _first(found: DataFrame, keep: int, *group: str) -> DataFrame:
    """The first rows of each group by score and id, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LOWEST_PERCENT, scale: int = SCALE, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of floor(scale * x). An anchor's positives are the
    ``positives`` highest-scoring other rows of its label; a positive's negatives are
    the ``negatives`` highest-scoring rows of other labels from ``percent`` of its score
    up to its score. Equal scores are ordered by key.

    Rows with a null key, label or vector, or a null or non-finite component, take no
    part. Of repeated rows each counts, but none is a positive of an anchor with its own
    key, and of anchors with one key the smallest row is used. An empty table, or one without anchors,
    gives an empty result. Vectors must have one length, and a scaled one must be
    shorter than 2**26.
    """
    chosen = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = keep_usable(vectors.filter(F.col(label).isNotNull()), key, vector, F.col(label).cast("long").alias("label"), chosen)
    stored = _measured(rows, scale)
    columns = stored.columns
    anchors = stored.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("row")).select(*[f"row.{c}" for c in columns])
    blocks = max(1, -(-anchors.count() // block_anchors))
    found = []
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if own.num_rows:
            found.append(store(_mine_block(stored, Rows.read(own.to_batches()[0]), positives, negatives, percent), "negatives"))
    if not found:
        return stored.limit(0).selectExpr(*[f"vec_id AS {c}" if c != "rank" else "0 AS rank" for c in _RESULT])
    return reduce(DataFrame.unionAll, found)


_RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _mine_block(stored: DataFrame, anchors: Rows, positives: int, negatives: int, percent: int) -> DataFrame:
    """All rows against one block of anchors."""

    def emit(best: Best, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
        anchor, place = np.nonzero(best.scores > -np.inf)
        own = [column[anchor] for column in columns]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (*own, best.ids[anchor, place], best.scores[anchor, place])], names=[*names, "found", "score"])

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield emit(find_positives(anchors, _windows(batches), positives), [np.arange(len(anchors.ids))], ["anchor"])

    near = _first(stored.mapInArrow(first_pass, "anchor long, found long, score long"), positives, "anchor").toArrow()
    anchor, found, score, rank = (near.column(i).to_numpy() for i in range(4))
    ids, scores = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), np.nan)
    ids[anchor, rank - 1], scores[anchor, rank - 1] = found, score

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, best in enumerate(find_negatives(anchors, scores, _windows(batches), negatives, percent)):
            yield emit(best, [anchors.ids, np.full(len(ids), place), ids[:, place], np.nan_to_num(scores[:, place])], ["anchor_id", "place", "positive_id", "positive_score"])

    hard = stored.mapInArrow(second_pass, "anchor_id long, place long, positive_id long, positive_score long, found long, score long")
    return _first(hard, negatives, "anchor_id", "place").select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
