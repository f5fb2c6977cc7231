"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankpulse.llm import divergence, exchange, leaks, pieces, private_data, repeats, shards, similar_texts, token_files, urls, weak_quality
from bankpulse.llm.components import connected_components
from bankpulse.llm.signature_tree import bitmap, similar, spanning_links

SCHEMA = "doc_id long, text string, lang string, key string, id string"


def _texts(seed: int = 5, n: int = 60) -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts: list[str | None] = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(30, 120))
        if i % 4 == 1 and texts[-1]:
            words = texts[-1].split()
            words[rng.randrange(len(words))] = "changed"
        if i % 7 == 3:
            words[10:10] = passage
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper().replace("W", "w"), None, "", "  \n\t", "one two", "One  two", "x", "é ☃  z\n", "a " * 3000]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 9 == 0 else "en", "clash", None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _classes(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = [w.lower() for w in _words(text)]
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    name = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {key: new if value == old else value for key, value in name.items()}
    return {key: (len(sets[key]), name[key]) for key in sets}


@pytest.mark.parametrize("page_sets", [3, 256])
def test_similar_texts_match_all_pairs(documents, page_sets):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.join_similar(documents, page_sets=page_sets).collect()}
    assert found == _classes({r.doc_id: r.text for r in documents.collect()})


@pytest.mark.parametrize("page_sets", [16, 256])
def test_links_join_each_class_and_nothing_else(spark, page_sets):
    # Made-up pages of one template, unlike each other but for a few edited copies.
    rng = random.Random(6)
    template = [f"t{i}" for i in range(60)]
    texts = [" ".join([*template, *(f"x{rng.randrange(10**9)}" for _ in range(25))]) for _ in range(1500)]
    texts += [texts[i] + " end" for i in range(0, 30, 3)] + [texts[0]]
    classes, links = similar_texts.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), page_sets=page_sets)
    pairs = {(r.a, r.b) for r in links.collect()}
    assert pairs == {(i, 1500 + i // 3) for i in range(0, 30, 3)}
    assert {r.component_id for r in classes.collect()} == set(range(1500))


def test_repeats_match_earlier_windows(documents):
    seen, expected = set(), {}
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        words = _words(row.text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[row.doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    assert {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents).collect()} == expected


@pytest.mark.parametrize("tasks", [8, 64])
def test_documents_with_repeats_are_one_row_whatever_the_tasks(spark, documents, monkeypatch, tasks):
    monkeypatch.setattr(repeats, "task_count", lambda rows: tasks)
    gathered, plain = [], repeats._by_document
    monkeypatch.setattr(repeats, "_by_document", lambda *found: gathered.append(plain(*found)) or gathered[-1])
    assert repeats.remove_repeats(documents).filter("n_removed > 0").count() == gathered[1].count()
    assert gathered[0].count() == gathered[0].select("id").distinct().count() > gathered[1].count()


def test_signature_tree_joins_what_pairs_join():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 60, rng.integers(1, 200), dtype=np.uint64)) for _ in range(40)]
    sets += [s[: max(1, int(len(s) * 0.8))] for s in sets]
    sizes = np.array([len(s) for s in sets])
    links = spanning_links([bitmap(s) for s in sets], sizes, sets)
    assert all(similar(sets[a], sets[b]) for a, b in links)
    name = list(range(len(sets)))
    for a, b in links:
        name = [name[a] if x == name[b] else x for x in name]
    assert all(name[a] == name[b] for a in range(80) for b in range(a) if similar(sets[a], sets[b]))


def test_components(spark):
    edges = [(1, 2), (3, 2), (9, 3), (5, 6), (6, 5), (7, 7), (None, 4), (8, None)] + [(20, i) for i in range(21, 60)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5} | {i: 20 for i in range(20, 60)}


def test_pieces_equal_the_library(documents):
    path = pieces.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = pieces.encode_texts(documents, pieces.read_model(path))
    for row in pieces.decode_pieces(coded, pieces.read_model(path)).join(documents, "doc_id").collect():
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids and row.decoded == model.decode(ids)


def test_decoded_text_comes_from_the_ids(spark):
    # Made-up rows whose ids were swapped: the texts must be swapped too.
    model = pieces.read_model(pieces.default_model())
    coded = {r.doc_id: r.piece_ids for r in pieces.encode_texts(spark.createDataFrame([(1, "one  text "), (2, "another")], "doc_id long, text string"), model).collect()}
    swapped = spark.createDataFrame([(1, coded[2]), (2, coded[1]), (3, None)], "doc_id long, piece_ids binary")
    assert {r.doc_id: r.decoded for r in pieces.decode_pieces(swapped, model).collect()} == {1: "another", 2: "one  text ", 3: ""}


def test_words_are_cut_alike_wherever_they_stand():
    coder = pieces.PieceCoder(pieces.read_model(pieces.default_model()))
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(["a", "the", "▁", " ", " ", "  ", "é", "☃", "\n", "\t", "12", "ing", "\u3000", "x" * 120], k=rng.randint(1, 30)))
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == coder.model.encode(text, add_bos=True, add_eos=True)
        assert coder.decode(ids) == coder.model.decode(coder.model.encode(text))


def test_token_files_round_trip(spark, documents, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, start = Tokenizer.from_str(definition), 0
    token_files.write_token_files(documents, definition, f"{scratch_dir}/tokens")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens) == (start, len(ids) // 4)
        assert zlib.crc32(found[row.doc_id].ids) == zlib.crc32(ids)
        start += len(ids) // 4
    some = token_files.read_documents(spark, f"{scratch_dir}/tokens", [3, 61, 62, 10**9]).collect()
    assert sorted(some) == sorted(found[i] for i in (3, 61, 62))


def test_packed_entries_come_back():
    rng = np.random.default_rng(5)
    columns = [rng.integers(0, 1 << 63, 900, dtype=np.uint64), np.sort(rng.integers(-(2**62), 2**62, 900)), rng.integers(0, 9, 900).astype(np.uint8)]
    targets = rng.integers(0, 7, 900)
    for rising in (None, 1, 0):
        batches = [exchange.pack(targets[a : a + 300], [c[a : a + 300] for c in columns], rising) for a in (0, 300, 600)]
        buckets, found = exchange.unpack(iter(batches), ["uint64", "int64", "uint8"], rising)
        assert sorted(zip(buckets, *found)) == sorted(zip(targets, *columns))


def test_boundaries():
    ends = np.sort(np.random.default_rng(1).integers(0, 5000, 300))
    width, low, high, marks = token_files.pack_boundaries(ends, 5000)
    assert (token_files.unpack_boundaries(300, width, low, high) == ends).all()
    assert [token_files.select_boundary(i, width, low, high, marks) for i in range(300)] == ends.tolist()


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "same" if i < 30 else f"t{i // 2}") for i in range(200)] + [(None, None), (7, "same")]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 202 and set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    pairs = Counter(x for x, _ in {(r.text_crc32, r.shard) for r in found})
    assert sum(n > 1 for n in pairs.values()) < 20


def test_leaks(spark, documents):
    item = " ".join(_texts()[2].split()[5:30])
    items = spark.createDataFrame([(1, item.upper()), (2, "never seen words in any of these texts"), (3, "one two"), (4, None)], "item_id long, text string")
    items = items.unionAll(items.filter("item_id < 3").withColumn("item_id", F.col("item_id") + 10))
    for block in (1, 1000):
        found = sorted(map(tuple, leaks.find_leaks(documents, items, block_shingles=block).collect()))
        assert found == _held_items(documents.collect(), items.collect())
        assert {row[1] for row in found} == {1, 11, 3} and 2 in {row[0] for row in found}
    kept = {r.doc_id for r in leaks.drop_leaking(documents, items).collect()}
    assert kept == {r.doc_id for r in documents.collect()} - {row[0] for row in found if row[1] != 3}
    assert leaks.find_leaks(documents, items.limit(0)).count() == 0 and leaks.find_leaks(documents.limit(0), items).count() == 0


def _held_items(texts: list, items: list) -> list[tuple]:
    """Leaks by comparing each text with each item."""
    words = lambda text: re.sub(r"[!-/:-@\[-`{-~]+", "", (text or "").lower()).encode().split()
    windows = lambda found, width: {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}
    found = []
    for item in items:
        width = min(5, len(words(item.text)))
        wanted = windows(words(item.text), width) if width else set()
        for row in texts:
            shared = len(wanted & windows(words(row.text), width)) if wanted else 0
            if wanted and shared >= 0.75 * len(wanted):
                found.append((row.doc_id, item.item_id, len(wanted), shared))
    return sorted(found)


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="http://b.org/x">'
    rows = [
        (1, "http://WWW.Example.com/en/1", None), (2, "http://m.example.com/en/1?q", None), (3, "http://a.net/fr/1", None),
        (4, "https://www.a.net/fr/1.html", None), (5, "http://b.org/x", None), (6, "http://shop.net/es/9", link), (7, None, None), (8, "no scheme", ""),
    ]
    found = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/fr/", "block"), 4: ("net/fr/", "block"),
        5: (None, "block"), 6: ("net/es/", "block"), 7: (None, "allow"), 8: (None, "allow"),
    }


def test_links_to_aliases_may_be_relative(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    rows = [
        (1, "http://a.net/fr/1", canonical % "/x/1"), (2, "http://a.net/x/1", None), (3, "http://a.net/fr/2", refresh % "../y/2?a=1&amp;b=2"), (4, "http://a.net/y/2?a=1&b=2", None),
        (5, "http://a.net/fr/3", canonical % "//b.org/3"), (6, "https://b.org/3", None), (7, "http://a.net/fr/4", refresh % "http://b.org/4"), (8, "http://b.org/4", None),
        (9, "http://b.org/5", canonical % "/fr/1"), (10, "http://c.org/z/6", canonical % "//a.net/fr/1"), (11, "http://c.org/7", canonical % "http://[bad"),
        (12, "http://c.org/8", canonical % "mailto:a@b.org"),
    ]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3, 4, 5, 6, 7, 8, 10}


def test_the_query_tells_pages_apart(spark):
    link = '<link rel="canonical" href="http://b.org/view?id=1&amp;utm_source=x">'
    rows = [(1, "http://a.net/fr/1", link), (2, "http://www.b.org/view?id=1", None), (3, "http://b.org/view?id=2", None), (4, "http://b.org/view?gclid=7&id=1#top", None)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 4}


def test_linked_documents_share_a_shard(spark):
    rows = spark.createDataFrame([(i, f"t{i}") for i in range(400)], "page_id long, text string")
    edges = spark.createDataFrame([(i, i + 1) for i in range(400) if i % 4 != 3], "a long, b long")
    placed = {r.page_id: r.shard for r in shards.assign_shards(rows, 5, key="page_id", edges=edges).collect()}
    cut = sum(placed[a] != placed[b] for a, b in edges.collect())
    assert sorted(Counter(placed.values()).values()) == [80] * 5 and cut < 80  # a random deal cuts 240 of the 300


def test_common_words_do_not_depend_on_the_slices(spark, documents):
    source = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    once, cut = (divergence._common_words(source.repartition(n)) for n in (1, 40))
    assert once.keys() == cut.keys() and all(once[lang].tolist() == cut[lang].tolist() for lang in once)


@pytest.mark.parametrize("length", [41, 3000])
def test_long_contacts_and_numbers_are_found_whole(length):
    # Made-up names and numbers.
    for span in ("n" * length + " (at) mail.example", "7" + " 01" * length):
        text = f"to {span}, then"
        assert [text[a:b] for a, b, _ in private_data.proposals(text, private_data.strict_spans(text))] == [span]


def test_strict_private_data():
    # Made-up addresses and numbers.
    text = "a@b.com_x@y.com 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 or +1 (202) 555-0143"
    found = [(text[a:b], kind) for a, b, kind in private_data.strict_spans(text)]
    assert found == [
        ("a@b.com", "email"), ("_x@y.com", "email"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (202) 555-0143", "phone"),
    ]
    assert private_data.redact("x 1.2.3.4 y", [(2, 9, "ip")]) == "x [ip] y"


@pytest.mark.parametrize("length", [201, 5_000])
def test_secrets_are_covered_whole(length):
    # Made-up keys, tokens and addresses.
    rng = random.Random(length)
    code, mixed = ("".join(rng.choices(letters, k=length)) for letters in ("0123456789abcdef", "abcXYZ019._-"))
    for secret in (f"token={mixed}", f'secret: "{mixed}', code, code.upper(), "password=!a@b.org!" + mixed):
        text = f"so {secret} end 1"
        assert private_data.proposals(text, private_data.strict_spans(text)) == [(3, 3 + len(secret), "secret")]


def test_context_tells_private_numbers_and_passwords(spark):
    # Made-up numbers, names and passwords.
    private = {
        "Phone: 555 014 3298": "Phone: [number]", "account number 8812-4477-01": "account number [number]", "my ssn 078-05-1120": "my ssn [number]",
        "password: sunflower": "[secret]", "the key is " + "QWERTYUIOPASDFGHJKL": "the key is [secret]",
        "as of 2024-03-01 we": "as of 2024-03-01 we", "it cost 15999.50 then": "it cost 15999.50 then",
    }
    # Many loose numbers without such words must not teach that the ones above are harmless.
    rows = [(i, text) for i, text in enumerate(private)] + [(100 + i, f"lot {5_550_000 + 37 * i} of the day") for i in range(300)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id < 100").collect()
    assert {rows[r.doc_id][1]: r.redacted for r in found} == private
    assert private_data.known("lot 5550037 of", 4, 11, "number") is None


def test_labels_agree_with_learned_quality_and_divergence(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    for job, accuracy in ((weak_quality.weak_label_quality, 0.98), (divergence.language_divergence, 0.98)):
        rows = job(spark, folder).filter("n_words >= 50").join(labels, "doc_id").select("kept", "label").collect()
        good = [r.kept for r in rows if r.label == 1]
        assert sum(r.kept == bool(r.label) for r in rows) / len(rows) > accuracy and sum(good) / len(good) > 0.995


def test_empty_and_odd_tables(spark, documents):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (
        similar_texts.join_similar, repeats.remove_repeats, shards.assign_shards, weak_quality.score_quality,
        divergence.judge_documents, private_data.find_private_data, weak_quality.keep_good, private_data.redact_documents,
        similar_texts.keep_one_of_each,
    ):
        assert job(empty).count() == 0, job.__name__
    for job in (weak_quality.score_quality, divergence.judge_documents, private_data.find_private_data, private_data.redact_documents):
        assert job(documents.unionAll(documents.limit(3))).count() == documents.count() + 3, job.__name__
