"""Quality classifier trained without labels.

Overlapping rules of thumb each look for one sign of a bad text. From the counts
of which rules fire together, expectation-maximisation estimates how often each
rule fires on good and on bad texts and, from that, how likely a document with a
given pattern is good. Those likelihoods train a linear scorer on hashed word
shapes, which also judges documents on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.measures import BYTE_CLASS, class_counts, per_text, repeated_words
from bankpulse.llm.words import Words, mix, slices, split_words
from bankpulse.sources.tables import read_table

BUCKETS = 512
TRAINING_DOCUMENTS = 20_000
REJECT_BELOW = 0.2
N_RULES = 8
FALSE_ALARMS = 0.01


def votes(words: Words) -> np.ndarray:
    """Whether each rule fires, one column a rule."""
    hashes, n = words.hashes(lower=True), np.maximum(words.counts, 1)
    classes = class_counts(words)
    letters = np.maximum(classes[:, 0] + classes[:, 1] + classes[:, 7], 1)
    last = words.data[words.ends - 1]
    kind = BYTE_CLASS[last]
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]

    def share(flags: np.ndarray) -> np.ndarray:
        return per_text(flags, words.first) / n

    return np.stack(
        [
            share(repeated_words(words, hashes)) >= 0.4,
            share(same) >= 0.2,
            classes[:, 5] / n >= 0.1,  # marks such as # * | among the words
            share(kind == 5) >= 0.08,
            share((words.ends - words.starts == 1) & (kind >= 4) & (kind <= 6)) >= 0.08,
            classes[:, 1] / letters >= 0.4,
            share(last == ord("!")) >= 0.2,
            classes[:, 2] / (letters + classes[:, 2]) >= 0.5,
        ],
        axis=1,
    ) & (words.counts >= 5)[:, None]


def shape_histograms(words: Words) -> np.ndarray:
    """Share of each hashed pair of neighbouring word shapes, one row a text."""
    n = words.counts
    size = np.minimum((words.ends - words.starts) // 4, 3)
    hashes = words.hashes(lower=True)
    same = np.zeros(len(hashes), dtype=np.int64)
    same[1:] = hashes[1:] == hashes[:-1]
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    ends = words.data[words.ends - 1].astype(np.int64)
    final = np.where(BYTE_CLASS[ends] >= 4, ends * (ends < 128), -BYTE_CLASS[ends].astype(np.int64) - 1)
    shape = (((BYTE_CLASS[words.data[words.starts]] * 9 + BYTE_CLASS[second]) * 4 + size) * 2 + same) * 512 + final + 16
    repeated = repeated_words(words, hashes)
    keys = shape.astype(np.uint64) * np.uint64(2) + repeated
    before = np.zeros_like(keys)
    before[1:] = keys[:-1]
    before[words.first[:-1][n > 0]] = 0
    found = np.zeros((len(n), BUCKETS), dtype=np.float32)
    for part in (mix(keys), mix(keys * np.uint64(1_000_003) + before)):
        slots = words.doc * BUCKETS + (part % np.uint64(BUCKETS)).astype(np.int64)
        found += np.bincount(slots, minlength=len(n) * BUCKETS).reshape(len(n), BUCKETS)
    return np.sqrt(found / np.maximum(n, 1)[:, None])


def rule_accuracies(fired: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """EM over patterns of fired rules.

    Returns how often each rule fires on good and on bad texts, the chance of
    each pattern to be good, and the share of good texts. It starts from calling
    every text bad on which a rule fires, and holds that no rule fires on more
    than ``FALSE_ALARMS`` of the good texts.
    """
    good = np.where(fired.any(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        rates = (weight @ fired + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        rates[0] = np.minimum(rates[0], FALSE_ALARMS)
        prior = (weight[0].sum() + 1) / (counts.sum() + 2)
        odds = np.log(rates) @ fired.T + np.log(1 - rates) @ (1 - fired.T) + np.log([[prior], [1 - prior]])
        good = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
    return rates, good, prior


def fit_scorer(features: np.ndarray, target: np.ndarray, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features), np.float32)]).astype(np.float32)
    balance = np.where(target >= 0.5, 0.5 / max((target >= 0.5).mean(), 1e-3), 0.5 / max((target < 0.5).mean(), 1e-3))
    balance = (balance / balance.sum()).astype(np.float32)
    step = 4 / max(float((balance * (x**2).sum(axis=1)).sum()), 1e-6)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target)
        fresh = ahead - step * (x.T @ error + decay * ahead)
        ahead, weights = fresh + i / (i + 3) * (fresh - weights), fresh
    return weights


@dataclass
class QualityModel:
    """Weights of the scorer, and what the rules were found to be worth."""

    weights: np.ndarray
    fires_on_good: np.ndarray
    fires_on_bad: np.ndarray
    good_share: float

    def score(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(shape_histograms(words) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _source(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(key, F.coalesce(text, F.lit("")).alias("text"))


def train_quality_model(documents: DataFrame, text: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Learn from the documents themselves; None for a table without words.

    Votes are counted over all documents. The scorer is fitted to about
    ``max_documents`` of them, chosen by a hash of their text.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(0))
            found, counts = np.unique(votes(words)[words.counts > 0], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in found], pa.binary()), pa.array(counts, pa.int64())], names=["votes", "n"])

    source = documents.select(F.coalesce(text, F.lit("")).alias("text"))
    # At most 2 ** N_RULES patterns, however many documents.
    rows = source.mapInArrow(vote, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    if not rows:
        return None
    patterns = np.stack([np.frombuffer(row.votes, dtype=np.int8) for row in rows]).astype(float)
    counts = np.array([row.n for row in rows], dtype=np.float64)
    rates, posterior, prior = rule_accuracies(patterns, counts)
    labels = {row.votes: float(p) for row, p in zip(rows, posterior)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(0))
            some = np.flatnonzero(words.counts > 0)
            features, found = shape_histograms(words)[some].astype(np.float16), votes(words)[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f in features], pa.binary()), pa.array([labels[v.tobytes()] for v in found], pa.float64())],
                names=["features", "label"],
            )

    share = min(1.0, max_documents / counts.sum())
    chosen = source.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).dropDuplicates()
    sample = chosen.mapInArrow(describe, "features binary, label double").limit(2 * max_documents).collect()
    features = np.stack([np.frombuffer(row.features, dtype=np.float16) for row in sample]).astype(np.float32)
    weights = fit_scorer(features, np.array([row.label for row in sample], dtype=np.float32))
    return QualityModel(weights, rates[0], rates[1], prior)


def score_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", model: QualityModel | None = None) -> DataFrame:
    """Score every document: (key, n_words, quality, kept).

    ``quality`` is the scorer's probability that the text is good; ``kept`` is
    false below ``REJECT_BELOW``. Null and empty texts, and texts of white space,
    have quality 0 and are not kept. Repeated rows stay, with equal scores.
    """
    model = model or train_quality_model(documents, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            quality = np.where(words.counts > 0, model.score(words) if model else 0.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts, pa.int64()), pa.array(quality, pa.float64()), pa.array(quality >= REJECT_BELOW)],
                names=[key, "n_words", "quality", "kept"],
            )

    source = _source(documents, key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, n_words long, quality double, kept boolean")


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """Only the rows whose text is not rejected, all columns kept. Texts without words go."""
    model = train_quality_model(documents, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(batch.schema.get_field_index(text)))
            if model:
                yield batch.filter(pa.array((words.counts > 0) & (model.score(words) >= REJECT_BELOW)))

    return documents.mapInArrow(run, documents.schema)


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, learned from overlapping rules."""
    return score_quality(read_table(spark, data_dir, "documents"))
