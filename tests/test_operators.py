"""Operators on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bankpulse.operators.cohorts import first_reached
from bankpulse.operators.joins import last_before, not_in
from bankpulse.operators.profile import summarize_columns
from bankpulse.operators.ranks import rank_with_gaps


@pytest.mark.parametrize("descending", [False, True])
def test_rank_keeps_ties_at_partition_borders(spark, descending):
    rng = random.Random(4)
    values = [rng.choice([None, *range(12)]) for _ in range(300)] + [5] * 200
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(8)
    found = {r.id: r.place for r in rank_with_gaps(table, "v", "place", descending).collect()}
    key = lambda v: (v is None, 0 if v is None else -v if descending else v)
    assert found == {i: 1 + sum(key(other) < key(v) for other in values) for i, v in enumerate(values)}


@pytest.mark.parametrize("values", [[], [2], [2, 2, 3], [None], [2, None]])
def test_not_in_equals_sql(spark, values):
    table = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    others = spark.createDataFrame([(v,) for v in values], "y int")
    expected = table.filter(~table.x.isin(others))
    assert sorted(map(str, not_in(table, "x", others).collect())) == sorted(map(str, expected.collect()))


def test_last_before_takes_the_last_earlier_change(spark):
    day, ts = dt.date, dt.datetime
    probes = [("a", day(2024, 1, 5)), ("a", day(2024, 1, 9)), ("b", day(2024, 1, 5)), ("c", day(2024, 1, 5)), ("c", day(2024, 1, 5))]
    changes = [
        ("a", ts(2024, 1, 4, 23), True), ("a", ts(2024, 1, 5), False), ("a", ts(2024, 1, 2), False),
        ("b", ts(2024, 1, 5), True), ("c", ts(2024, 1, 1), False), ("c", ts(2024, 1, 1), True),
    ]
    found = last_before(
        spark.createDataFrame(probes, "k string, at date"), spark.createDataFrame(changes, "k string, ts timestamp_ntz, off boolean"), "k", "at", "ts", "off"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("a", day(2024, 1, 5), True), ("a", day(2024, 1, 9), False), ("b", day(2024, 1, 5), None), ("c", day(2024, 1, 5), True),
    ]


def test_first_reached_has_a_column_for_each_status(spark):
    log = spark.createDataFrame([("a", "paid", 3), ("a", "paid", 2), ("a", "open", 1), ("b", "other", 9)], "k string, s string, t int")
    found = first_reached(log, "k", "s", "t", ["open", "paid", "closed"])
    assert found.columns == ["k", "open", "paid", "closed"] and sorted(map(tuple, found.collect())) == [("a", 1, 2, None), ("b", None, None, None)]


def test_columns_are_summarized_by_their_type(spark):
    table = spark.createDataFrame([("x", 1, True, "t", None), ("x", 4, None, None, [1]), ("y", None, False, "u", None)], "g string, n int, f boolean, s string, a array<int>")
    assert sorted(map(tuple, summarize_columns(table, ["g"]).collect())) == [("x", 2, 2.5, 1.0, 1, 1), ("y", 1, None, 0.0, 1, 0)]
    assert summarize_columns(table, [], ("s", "a")).columns == ["rows", "g", "n", "f"]
