"""Each stage of the corpus pipeline by itself, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from bankpulse.llm import pieces

SCHEMA = "doc_id long, text string, n_chars long, id string, component_id string"
ITEM = "which of the nine old bridges over the river was built before the great flood"


def _prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "river", "runs", "slowly", "past", "old", "stone", "houses", "and", "quiet", "gardens"]) + rng.choice(["", "", ",", "."]) + f" {rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}er" for _ in range(n))


def _table(spark, texts: dict[int | None, str | None]):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(key, text, len(text or ""), "clash", "clash") for key, text in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_quality_rejects_noise_and_keeps_prose(spark):
    good = {i: _prose(i) for i in range(150)}
    bad = {1000 + i: "BUY NOW!!! $$$ ### " * (20 + i) for i in range(30)}
    docs = _table(spark, good | bad | {2000: None, 2001: " \n"})
    kept = corpus_pipeline.drop_bad_texts(spark, docs, "")
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == set(good)


def test_one_near_copy_stays(spark):
    texts = {i: _prose(i) for i in range(10)}
    copies = {20 + i: texts[i] + " end" for i in range(4)}
    docs = _table(spark, texts | copies | {30: None, 31: "", None: texts[0]})
    kept = corpus_pipeline.drop_near_copies(spark, docs.unionAll(docs.filter("doc_id < 2")), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*texts, 30, 31, None], key=str)


def test_leaked_items_go(spark, benchmark_dir):
    docs = _table(spark, {1: f"{_prose(1)} {ITEM.upper()}? {_prose(2)}", 2: _prose(3), 3: None, 4: "which of the nine", None: _prose(4)})
    kept = corpus_pipeline.drop_leaked_tests(spark, docs, benchmark_dir)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, None}


def test_private_data_gives_way(spark):
    docs = _table(spark, {1: "write to jo@mail.example or 10.0.0.7 today", 2: _prose(5), 3: None, None: "jo@mail.example"})
    found = corpus_pipeline.redact_private_data(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].text == "write to [email] or [ip] today" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == _prose(5) and rows[None].text == "[email]" and len(rows) == 4


def test_pieces_of_each_document(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    docs = _table(spark, {1: _prose(6), 2: None, 3: "", None: "  two  words "})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in corpus_pipeline.encode_pieces(spark, docs, "").collect():
        ids = model.encode(texts.pop(row.doc_id), add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
    assert not texts


def test_stages_pass_on_what_they_keep(spark, benchmark_dir):
    """The last stage sees exactly the documents that no stage before it drops."""
    good = {i: _prose(i) for i in range(150)}
    texts = good | {500: good[3] + " end", 501: f"{_prose(900)} {ITEM}", 502: "WIN!!! $$$ ### " * 40, 503: None}
    _table(spark, texts).write.parquet(os.path.join(benchmark_dir, "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, benchmark_dir).collect()} == set(good)
