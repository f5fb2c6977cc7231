"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankpulse.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank int"


def _rows(n: int = 300, size: int = 16, seed: int = 2) -> list[tuple]:
    """Clustered vectors with equal ones, zeros, missing parts and repeated rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, size))
    rows = []
    for i in range(n):
        vector = (centres[i % 6] * rng.uniform(0.3, 1.5) + rng.normal(0, 0.2, size)).astype(np.float32).round(2).tolist()
        rows.append((i, vector, int(rng.integers(0, 4)), "clash", 1))
    for i in range(40, 60):
        rows[i] = (i, rows[40][1], rows[i][2], "clash", 1)
    rows[70] = (70, [0.0] * size, 1, None, None)
    rows[100] = (100, None, 1, None, None)
    rows[101] = (101, [None, *rows[1][1][1:]], 1, None, None)
    rows[102] = (102, [math.nan, *rows[1][1][1:]], 1, None, None)
    rows[103] = (103, [-math.inf, *rows[1][1][1:]], 1, None, None)
    rows[104] = (104, rows[104][1], None, None, None)
    rows[105] = (None, rows[105][1], 1, None, None)
    return rows + [rows[3], rows[8]]


def _whole(row: tuple, scale: int) -> list[int] | None:
    if row[0] is None or row[1] is None or any(x is None or not math.isfinite(x) for x in row[1]):
        return None
    return [math.floor(scale * x) for x in row[1]]


def _expected_negatives(rows: list[tuple], step: int) -> list[tuple]:
    kept = [(r[0], r[2], _whole(r, 256)) for r in rows if r[2] is not None and _whole(r, 256) is not None]
    found = []
    for key, label, vector in sorted({k[0]: k for k in kept if k[0] % step == 0}.values()):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, of) for i, of, other in kept)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != key][:5]:
            hard = [s for s in scored if s[2] != label and -80 * top <= -100 * s[0] <= -100 * top][:5]
            found += [(key, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 1000])
def test_hard_negatives_match_all_pairs(spark, block):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_anchors=block)
    expected = _expected_negatives(rows, 10)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_score_bounds_hold_and_leave_windows_out():
    rng = np.random.default_rng(4)
    vectors = np.round(np.concatenate([c + rng.normal(0, 9, (64, 8)) for c in rng.normal(0, 200, (12, 8))]))
    directions = hard_negatives.reference_directions(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1)).astype(np.float32)
    rows = hard_negatives.Rows(np.arange(len(vectors)), np.zeros(len(vectors)), norms, angles, vectors)
    left_out = 0
    for start in range(0, len(vectors), 64):
        window = rows.take(np.arange(start, start + 64))
        low, high = hard_negatives.score_bounds(rows, window)
        scores = vectors @ window.vectors.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        left_out += (high < 0.8 * norms**2).sum()
    assert left_out > 0.5 * 12 * len(vectors)


def _expected_codes(rows: list[tuple], parts: int) -> dict[str, object]:
    kept = sorted((r[0], _whole(r, 4096), r[2]) for r in rows if _whole(r, 4096) is not None and r[0] is not None)
    size = len(kept[0][1]) // parts
    cut = [[v[i * size : (i + 1) * size] for i in range(parts)] for _, v, _ in kept]
    books = [[list(vector[i]) for vector in cut[:16]] for i in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda i, part: min((distance(part, entry), at) for at, entry in enumerate(books[i]))
    for _ in range(6):
        codes = [[nearest(i, vector[i])[1] for i in range(parts)] for vector in cut]
        for i in range(parts):
            for entry in range(len(books[i])):
                own = [vector[i] for vector, code in zip(cut, codes) if code[i] == entry]
                if own:
                    books[i][entry] = [sum(column) // len(own) for column in zip(*own)]
    final = [[nearest(i, vector[i]) for i in range(parts)] for vector in cut]
    errors = [sum(f[0] for f in row) for row in final]
    totals = {label: sum(e for e, k in zip(errors, kept) if k[2] == label) for label in {k[2] for k in kept}}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((k[0], "".join(f"{f[1]:02x}" for f in row), e, totals[k[2]], digest) for k, row, e in zip(kept, final, errors))


def test_codes_match_plain_rounds(spark):
    rows = [r if r[0] != 200 else (200, r[1], None, None, None) for r in _rows()]
    for part in (rows, rows[:7]):
        found = vector_codes.compress_vectors(spark.createDataFrame(part, SCHEMA).repartition(3))
        assert sorted(map(tuple, found.collect())) == _expected_codes(part, 8)


@pytest.mark.parametrize("nodes", [1, 7, 4096])
def test_trie_walk_finds_the_nearest_entries(monkeypatch, nodes):
    monkeypatch.setattr(vector_codes, "NODES_AT_ONCE", nodes)
    rng = np.random.default_rng(nodes)
    parts, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (9, 4))
    trie, leaf = vector_codes.PartTrie.build(parts)
    code, error = trie.nearest(entries)
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (trie.leaves[leaf] == parts).all() and trie.copies.sum() == 500
    assert (code[leaf] == distances.argmin(axis=1)).all() and (error[leaf] == distances.min(axis=1)).all()


def test_vectors_without_usable_rows(spark):
    for rows in ([], [(1, None, None, None, None), (100, [math.nan], 2, None, None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert vector_codes.compress_vectors(table).count() == 0
        assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 8, 1, "", 1), (2, [1.0] * 16, 1, "", 1)], SCHEMA).coalesce(1)).collect()


def test_random_order_gives_the_same_codes(spark):
    rows = _rows()
    shuffled = random.Random(1).sample(rows, len(rows))
    first, second = (sorted(map(tuple, vector_codes.compress_vectors(spark.createDataFrame(r, SCHEMA)).collect())) for r in (rows, shuffled))
    assert first == second
