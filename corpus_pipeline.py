"""Prepare a text corpus for training, from raw documents to token ids.

Each stage reads what the one before it kept, and its result is written before
the next one starts. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm import leaks, pieces, private_data, similar_texts, weak_quality
from bankpulse.llm.store import store
from bankpulse.sources.tables import read_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return weak_quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones stays."""
    return similar_texts.keep_one_of_each(docs).select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return leaks.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to its kind; n_chars follows the new text."""
    return private_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    coded = pieces.encode_texts(docs, pieces.read_model(pieces.default_model()))
    return coded.select("doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality", drop_bad_texts),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_leaked_tests),
    ("private_data", redact_private_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
