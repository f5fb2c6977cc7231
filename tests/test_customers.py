"""Customer lifecycle operators: reference SQL and hand-built change logs."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.operators import cohorts
from bankpulse.operators.profile import histogram
from bankpulse.plans import customers
from tests.oracle import assert_matches

CASES = [
    (customers.changelog_intervals_job, customers.CHANGELOG_INTERVALS_SQL),
    (customers.end_of_day_membership_job, customers.END_OF_DAY_MEMBERSHIP_SQL),
    (customers.day_n_values_job, customers.DAY_N_VALUES_SQL),
    (customers.converted_within_job, customers.CONVERTED_WITHIN_SQL),
    (customers.days_to_milestone_job, customers.DAYS_TO_MILESTONE_SQL),
    (customers.age_histogram_job, customers.AGE_HISTOGRAM_SQL),
    (customers.describe_metrics_job, customers.DESCRIBE_METRICS_SQL),
    (customers.age_band_activity_job, customers.AGE_BAND_ACTIVITY_SQL),
    (customers.first_month_snapshot_job, customers.FIRST_MONTH_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


def test_first_exposure_matches_reference_sql(spark, data_root):
    from bankpulse.plans import experiments

    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        assert_matches(experiments.first_exposure_job(spark, folder), folder, customers.FIRST_EXPOSURE_SQL)


LOG_SCHEMA = (
    "user_ref string, group_id string, group_name string, operation string, sequence long, "
    "commit_ts timestamp_ntz, fallback_ts timestamp_ntz"
)


def test_membership_added_day_one_removed_noon_day_three(spark):
    sentinel = dt.datetime(2000, 1, 1)
    log = spark.createDataFrame(
        [
            ("u1", "g1", "fraud_hold", "insert", 1, dt.datetime(2024, 3, 1, 9), None),
            ("u1", "g1", "fraud_hold", "delete", 2, sentinel, dt.datetime(2024, 3, 3, 12)),
            ("u1", "g1", "fraud_hold", "backfill", 3, dt.datetime(2024, 3, 2, 0), None),
        ],
        LOG_SCHEMA,
    )
    days = spark.createDataFrame(
        [("u1", dt.date(2024, 3, d)) for d in range(1, 5)] + [("u2", dt.date(2024, 3, 1))],
        "user_ref string, date date",
    )
    intervals = cohorts.changelog_intervals(log)
    assert [(r.valid_from, r.valid_to) for r in intervals.collect()] == [
        (dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 3, 12))
    ]
    flags = {(r.user_ref, r.date.day): r.flagged for r in cohorts.end_of_day_membership(intervals, days).collect()}
    assert flags == {("u1", 1): True, ("u1", 2): True, ("u1", 3): False, ("u1", 4): False, ("u2", 1): False}


def test_intervals_of_one_long_log_split_over_many_tasks(spark):
    import random

    rng = random.Random(5)
    sentinel = dt.datetime(2000, 1, 1)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(1, 3001):
        # One user and group holds almost the whole log; a few others are short.
        ts = base + dt.timedelta(minutes=7 * seq)
        op = rng.choice(["insert", "insert", "delete", "backfill"])
        commit, fallback = (sentinel, ts) if seq % 11 == 0 else (ts, None)
        rows.append(("hot", "g1", "fraud_hold", op, seq, commit, fallback))
    for user in ("a", "b"):
        for seq in range(1, 4):
            rows.append((user, "g2", "fraud_review", "insert" if seq != 2 else "delete", seq, base + dt.timedelta(days=seq), None))
    rows += rows[:50]
    log = spark.createDataFrame(rows, LOG_SCHEMA).repartition(16)
    # Keep every sorted partition, so the long log really spans many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(
            (r.user_ref, r.group_id, r.sequence, r.valid_from, r.valid_to)
            for r in cohorts.changelog_intervals(log).collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = []
    for key in sorted({(r[0], r[1]) for r in rows}):
        kept = {}
        for user, group, _, op, seq, commit, fallback in rows:
            eff = fallback if commit == sentinel else commit
            if (user, group) == key and op != "backfill" and eff is not None:
                kept[seq] = (op, eff)
        ordered = sorted(kept.items(), key=lambda kv: (kv[0], kv[1][1]))
        for i, (seq, (op, eff)) in enumerate(ordered):
            if op == "insert":
                nxt = ordered[i + 1][1][1] if i + 1 < len(ordered) else None
                expected.append((key[0], key[1], seq, eff, nxt))
    assert got == sorted(expected)


def _membership_by_pairing(intervals, days, as_of):
    """Every day against every interval of its user, as the rule is stated."""
    flags = {}
    for user, day in days:
        day_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        last = {}
        for u, group, start, end in intervals:
            if u != user or start > day_end:
                continue
            key = (start, end is None, end or dt.datetime.min)
            if group not in last or key > last[group][0]:
                last[group] = (key, end or as_of)
        flags[(user, day)] = any(until >= day_end for _, until in last.values())
    return flags


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_membership_matches_pairing_every_day_with_every_interval(spark, seed):
    import random

    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    as_of = dt.datetime(2024, 3, 20)

    def moment():
        # Midnights, noons and odd minutes, so day ends fall on and between starts.
        return base + dt.timedelta(days=rng.randint(0, 18), minutes=rng.choice([0, 0, 720, rng.randint(1, 1439)]))

    intervals = []
    for user in ("u1", "u2", "u3"):
        for group in ("g1", "g2"):
            for _ in range(rng.randint(0, 6)):
                start = moment()
                end = rng.choice([None, moment(), start, start + dt.timedelta(days=1)])
                intervals.append((user, group, start, end))
    intervals += intervals[: rng.randint(0, 3)]
    days = sorted({(rng.choice(["u1", "u2", "u3", "u4"]), (base + dt.timedelta(days=rng.randint(-2, 20))).date()) for _ in range(60)})
    spans = spark.createDataFrame(intervals, "user_ref string, group_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    day_rows = spark.createDataFrame(days + days[:5], "user_ref string, date date")
    # Keep every sorted partition, so groups' starts span several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flags = cohorts.end_of_day_membership(spans.repartition(8), day_rows, "2024-03-20").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = {(r.user_ref, r.date): r.flagged for r in flags}
    assert got == _membership_by_pairing(intervals, days, as_of)


def test_histogram_all_equal_values_one_bin(spark):
    df = spark.createDataFrame([(30,), (30,), (None,)], "age int")
    rows = histogram(df, "age", 40).collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 2)]


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0,), (40,), (39,), (1,)], "age int")
    rows = {r.bin: r["count"] for r in histogram(df, "age", 40).collect()}
    assert len(rows) == 40 and rows[40] == 2 and rows[1] == 1 and rows[2] == 1 and sum(rows.values()) == 4
