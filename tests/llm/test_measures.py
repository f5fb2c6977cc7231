"""Counts, distances, strict patterns and learned rule rates against plain versions; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bankpulse.llm import divergence, private_data, weak_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["a", "bb", "the", "#", "*x", "é", "☃", "　", "\xa0", "$5", " ", "\n", "\n", "\t", "\r\n", "\x0b", "one two three", "same line\n", "\x85", "\x1c"]
    made = ["".join(part + rng.choice(["", " "]) for part in rng.choices(parts, k=rng.randint(1, 150))) for _ in range(200)]
    return [*made, None, "", " \n ", "x", "\n\n", "word " * 50_000]


def test_counts_and_distances_match_plain_versions(spark, texts):
    rows = [(i, text, rng) for i, (text, rng) in enumerate(zip(texts, ["en", "de", None] * len(texts)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in divergence.judge_documents(docs).collect()}
    measured = {r.doc_id: r for r in divergence.measure_documents(docs).collect()}
    total = {lang: np.sum([r.classes for r in measured.values() if r.lang == lang], axis=0) for lang in ("en", "de", "")}
    for key, text, lang in rows:
        row, expected = found[key], _counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, repr(text)[:200]
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) and not (row.base_failed and row.kept)
        assert row.class_distance == pytest.approx(_distance(measured[key].classes, total[lang or ""]), abs=1e-6)


def _distance(a: list[int], b: list[int]) -> float:
    """Jensen-Shannon distance, term by term."""
    if not sum(a):
        return 0.0
    p, q = [x / sum(a) for x in a], [x / sum(b) for x in b]
    gap = lambda x, y: sum(u * math.log2(u / ((u + v) / 2)) for u, v in zip(x, y) if u)
    return math.sqrt(max(0.0, (gap(p, q) + gap(q, p)) / 2))


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _plain_spans(text: str) -> list[tuple[int, int, str]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.group().split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(*m.span(), kind, k) for k, (kind, pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m)]
    return [(a, b, kind) for a, b, kind, _ in sorted(found, key=lambda x: (x[0], x[3]))]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", "+", " ", "1", "25", "255", "300", "0", "٣", "é", "(", ")", "+1 202 555 0143", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "x@y.org"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert private_data.strict_spans(text) == _plain_spans(text), repr(text)


def test_rule_rates_are_found_without_labels():
    """Votes drawn with known rates: their estimates and the calls on each text must be near the truth."""
    rng = np.random.default_rng(2)
    good = rng.random(60_000) < 0.8
    on_bad = np.array([0.9, 0.7, 0.6, 0.8, 0.5])
    fired = rng.random((len(good), 5)) < np.where(good[:, None], 0.005, on_bad)
    patterns, which, counts = np.unique(fired, axis=0, return_inverse=True, return_counts=True)
    rates, posterior, share = weak_quality.rule_accuracies(patterns.astype(float), counts.astype(float))
    assert np.abs(rates[1] - on_bad).max() < 0.03 and abs(share - 0.8) < 0.02
    assert ((posterior[which.ravel()] > 0.5) == good).mean() > 0.98
