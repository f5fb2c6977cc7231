"""Quality rules: how far a document's characters and words are from its language.

Every language's reference comes from all its documents: the shares of character
classes and of its commonest words. A document whose histograms are too far from
them, by Jensen-Shannon distance, is not kept. Short texts vary more, so the
bound widens with the inverse root of the number of words, and texts below
``MIN_WORDS`` are judged by the plain rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.measures import class_counts, per_text, repeated_lines, repeated_words, word_characters
from bankpulse.llm.store import store
from bankpulse.llm.words import slices, split_words
from bankpulse.sources.tables import read_table

COMMON_WORDS = 48
PROPOSED_SHARE = 0.0005
LANGUAGES = 1_000
MIN_WORDS = 50
CLASS_BOUND = (0.12, 1.6)  # distance allowed: a + b / sqrt(words)
WORD_BOUND = (0.25, 1.3)
_HISTOGRAMS = (("classes", 8), ("common", COMMON_WORDS))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _main_languages(source: DataFrame) -> DataFrame:
    """The rows with all but the most used languages put together as one without a name."""
    counts = source.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES + 1).collect()
    if len(counts) <= LANGUAGES:
        return source
    return source.withColumn("lang", F.when(F.col("lang").isin([row.lang for row in counts[:-1]]), F.col("lang")).otherwise(""))


def _word_uses(source: DataFrame, counted: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Uses of words by language, from each slice of texts: (lang, word, uses), and all words as a null word.

    Without ``counted``, a slice returns the words that make up ``PROPOSED_SHARE`` of
    its own; else just the given ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(2))
            hashes = words.hashes(lower=True).view(np.int64)
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                own = hashes[np.repeat(langs == lang, words.counts)]
                values, uses = np.unique(own, return_counts=True)
                kept = uses >= PROPOSED_SHARE * len(own) if counted is None else np.isin(values, counted.get(lang, values[:0]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * (1 + int(kept.sum())), pa.string()),
                        pa.array([None, *values[kept].tolist()], pa.int64()),
                        pa.array([len(own), *uses[kept].tolist()], pa.int64()),
                    ],
                    names=["lang", "word", "uses"],
                )

    return source.mapInArrow(run, "lang string, word long, uses long").groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def _frequent(uses: DataFrame, share: float) -> DataFrame:
    """Words with at least a share of their language's words; 1 / share for each language at most."""
    totals = uses.filter("word IS NULL").select("lang", F.col("uses").alias("total"))
    return uses.filter("word IS NOT NULL").join(totals, "lang").filter(F.col("uses") >= share * F.col("total")).select("lang", "word", "uses")


def _by_language(rows: list) -> dict[str, np.ndarray]:
    found: dict[str, list[int]] = {}
    for row in rows:
        found.setdefault(row.lang, []).append(row.word)
    return {lang: np.array(words, dtype=np.int64) for lang, words in found.items()}


def _common_words(source: DataFrame) -> dict[str, np.ndarray]:
    """Hashes of the commonest words of each language, counted over all its texts.

    A word with twice ``PROPOSED_SHARE`` in the whole language has that share itself in
    slices that hold at least half of its uses. So a first pass over the slices' own
    frequent words finds all such words, and a second one counts them everywhere;
    how the rows are cut makes no difference.
    """
    proposed = _by_language(_frequent(_word_uses(source), PROPOSED_SHARE).collect())
    counted = _frequent(_word_uses(source, proposed), 2 * PROPOSED_SHARE)
    ranked = counted.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("uses"), "word")))
    return _by_language(ranked.filter(F.col("place") <= COMMON_WORDS).orderBy("lang", "place").collect())


def measure_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Plain counts and both histograms of every text: (key, lang, counts..., classes, common)."""
    source = documents.select(key, F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    source = _main_languages(source)
    common = _common_words(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(2))
            classes = class_counts(words)
            lowered = words.hashes(lower=True).view(np.int64)
            langs = batch.column(1).to_pylist()
            uses = np.zeros((batch.num_rows, COMMON_WORDS), dtype=np.int64)
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                wanted = common.get(langs[row], lowered[:0])
                order = np.argsort(wanted)
                place = np.minimum(np.searchsorted(wanted, lowered[a:b], sorter=order), len(wanted) - 1)
                if len(wanted):
                    slots = order[place]
                    uses[row] = np.bincount(slots[wanted[slots] == lowered[a:b]], minlength=COMMON_WORDS)
            repeats = per_text(repeated_words(words, words.hashes()), words.first)
            counts = [words.counts, word_characters(words), classes[:, 5], repeated_lines(words), repeats]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in counts],
                 pa.array(list(classes), pa.list_(pa.int64())), pa.array(list(uses), pa.list_(pa.int64()))],
                names=[key, "lang", *_COUNTS, "classes", "common"],
            )

    kind = source.schema[key].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in _COUNTS)
    return source.mapInArrow(run, f"`{key}` {kind}, lang string, {columns}, classes array<bigint>, common array<bigint>")


def js_distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between each row of counts and of references; 0 for an empty row."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = references / np.maximum(references.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    distances = np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))
    return np.where((counts.sum(axis=1) > 0) & (references.sum(axis=1) > 0), distances, 0.0)


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every document.

    Returns (key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance). ``base_failed``: fewer than
    50 words, or more than half of them in three-word windows that the text
    repeats. Null and empty texts have no words and fail; a null language is one
    of its own, and so are all languages beyond the ``LANGUAGES`` most used ones
    together; repeated rows stay and are judged alike.
    """
    measured = store(measure_documents(documents, key, text, lang), "measures")
    sums = [F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(name) for name, size in _HISTOGRAMS]
    rows = measured.groupBy("lang").agg(F.sum("n_words").alias("n_words"), *sums).collect()  # one for each language
    references = {row.lang: [_histogram([row[name]], [row.n_words], name) for name, _ in _HISTOGRAMS] for row in rows}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            column = dict(zip(batch.schema.names, batch.columns))
            n_words = column["n_words"].to_numpy()
            langs = column["lang"].to_pylist()
            distances = []
            for i, (name, size) in enumerate(_HISTOGRAMS):
                counts = _histogram(column[name].flatten().to_numpy().reshape(-1, size), n_words, name)
                distances.append(js_distances(counts, np.concatenate([references[lang][i] for lang in langs])))
            failed = (n_words < MIN_WORDS) | (100 * column["n_repeat_words"].to_numpy() > 50 * n_words)
            root = np.sqrt(np.maximum(n_words, 1))
            near = [d <= bound[0] + bound[1] / root for d, bound in zip(distances, (CLASS_BOUND, WORD_BOUND))]
            yield pa.RecordBatch.from_arrays(
                [column[key], *[column[name] for name in _COUNTS], pa.array(failed), pa.array(~failed & near[0] & near[1]), *map(pa.array, distances)],
                names=[key, *_COUNTS, "base_failed", "kept", "class_distance", "word_distance"],
            )

    kind = measured.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return measured.mapInArrow(
        run, f"`{key}` {kind}, {counts}, base_failed boolean, kept boolean, class_distance double, word_distance double"
    )


def _histogram(counts, n_words, name: str) -> np.ndarray:
    """Counts as rows; common words get a last column for all other words."""
    counts = np.asarray(counts)
    if name == "classes":
        return counts
    return np.column_stack([counts, np.asarray(n_words) - counts.sum(axis=1)])


def language_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are written like the rest of their language."""
    return judge_documents(read_table(spark, data_dir, "documents"))
