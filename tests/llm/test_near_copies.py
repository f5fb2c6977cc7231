"""Near copies against all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from bankpulse.llm import components, hamming_join, signature_tree

SCHEMA = "doc_id long, text string, id string, set_key int"


def _texts() -> list[str | None]:
    """Random texts in families of near copies, with shared passages and odd ones."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    passage, texts = rng.choices(vocabulary, k=40), []
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.randint(8, 150))
        if family % 3 == 0:
            base[4:4] = passage
        for copy in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 12)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [*texts, texts[0], texts[3].upper(), None, "", " \n", "one", "ONE", "one two", "one\ttwo one two", "é ☃", "a " * 3000]


def _expected(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        sets.append(frozenset(tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))) if words else frozenset())
    name = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if name[a] != name[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name = [name[b] if x == name[a] else x for x in name]
    lowest = {n: min((r[0] for r, m in zip(rows, name) if m == n and r[0] is not None), default=None) for n in name}
    found = [(r[0], len(s), lowest[n], r[0] == lowest[n]) for r, s, n in zip(rows, sets, name)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("page_sets", "group_sets"), [(4, 1024), (4, 5), (256, 1024)])
def test_near_copies_match_all_pairs(spark, monkeypatch, page_sets, group_sets):
    monkeypatch.setattr(hamming_join, "GROUP_SETS", group_sets)
    texts = _texts()
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    # A repeated row, a key with two texts, and rows without a key.
    rows += [rows[2], (5, "another text of this key that is long enough", None, None), (None, texts[9], None, None), (None, "text without a key", None, None)]
    found = hamming_join.classify_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), page_sets=page_sets).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows)


def test_all_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    signs = rng.integers(0, 1 << 16, (400, hamming_join.SYMBOLS), dtype=np.uint16)
    changed = signs.copy()
    for row in changed:
        places = rng.choice(hamming_join.SYMBOLS, hamming_join.MAX_DISTANCE, replace=False)
        row[places] += 1
    keys, other = hamming_join.chunk_keys(signs), hamming_join.chunk_keys(changed)
    assert (keys == other).any(axis=1).all()
    assert not (keys[1:] == other[:-1]).any()


def test_unlike_pages_of_one_template(spark):
    # Thousands of made-up pages that share two thirds of their words: none is a near copy.
    rng = random.Random(2)
    template = [f"t{i}" for i in range(60)]
    rows = [(i, " ".join([*template, *(f"x{rng.randrange(10**9)}" for _ in range(25))]), None, None) for i in range(2000)]
    rows.append((2000, rows[7][1] + " end", None, None))
    found = hamming_join.classify_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.component_id for r in found.collect()) == sorted([*range(2000), 7])


def test_empty_table(spark):
    assert hamming_join.classify_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_gather_no_table_in_the_driver(spark):
    edges = spark.range(10).selectExpr("id + 1 AS a", "id AS b")
    plan = components._small_star(components._large_star(edges))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_wide_bitmaps_are_compared_in_bounded_memory():
    values = np.arange(40_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    levels = signature_tree.build_levels([signature_tree.bitmap(values)] * 256, np.full(256, len(values)))
    tracemalloc.start()
    try:
        left, right = signature_tree.candidate_pairs(levels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(left) == len(right) == 256 * 255 // 2 and peak < 100 << 20
