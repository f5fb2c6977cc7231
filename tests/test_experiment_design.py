"""Redrawn groups, sample sizes, loan statements, the offer's email list and the user dimension."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankpulse.operators.sampling import assign_arms, draws_of_arms
from bankpulse.plans import experiment_design, experiments, offers, statements, user_dimension
from bankpulse.sources.tables import Tables
from tests.oracle import assert_matches

CASES = [
    (experiment_design.experiment_sample_size_job, experiment_design.EXPERIMENT_SAMPLE_SIZE_SQL),
    (statements.loan_statement_job, statements.LOAN_STATEMENT_SQL),
    (user_dimension.user_dimension_job, user_dimension.USER_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


def test_draws_equal_single_draws(spark):
    ids = spark.range(500).selectExpr("concat('u', id) AS k")
    for test, control in ((200, 150), (1, 499), (0, 3)):
        drawn = draws_of_arms(ids, "k", [3, 4, 11], test, control)
        for seed in (3, 4, 11):
            own = assign_arms(ids, "k", seed, test, control)
            assert sorted(drawn.filter(F.col("seed") == seed).select("k", "arm").collect()) == sorted(own.select("k", "arm").collect())


def test_the_first_balanced_draw_is_kept(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    arms = experiment_design.balanced_arms_job(spark, f"{data_root}/sf0.01")
    seed = arms.first().seed
    assert seed > 8 and arms.select("seed").distinct().count() == 1
    assert sorted(arms.drop("seed").collect()) == sorted(experiments.draw_arms(t.users, seed=seed).collect())
    for tried in range(8, seed + 1):
        drawn = experiments.drawn_arms(t.users, seed=tried)
        check = experiments.balance_check(drawn, experiments.baseline_metrics(t.customer_days, drawn), t.support_cases)
        assert (check.filter("NOT passes").count() > 0) == (tried < seed)


def test_no_balanced_draw_is_an_error(spark):
    # Made-up users whose measures rise with their number, so some draws are uneven.
    rows = [(f"u{i}", float(i), float(i), 1.0, 1.0, float(i % 2)) for i in range(40)]
    measured = spark.createDataFrame(rows, "user_ref string, avg_balance double, deposits double, swipe_amount double, swipes double, had_contact double")
    first = next(seed for seed in range(1, 50) if experiment_design.first_balanced_seed(measured, seed, seed + 60) > seed)
    with pytest.raises(ValueError, match="no seed"):
        experiment_design.first_balanced_seed(measured, first, first)


def test_entries_at_one_time_share_rank_and_balance(spark):
    at = lambda day: dt.datetime(2024, 1, day, 9)
    accounts = spark.createDataFrame([("L", "loan", None, at(2), Decimal(100))], "account_ref string, type string, campaign_name string, open_ts timestamp_ntz, loan_amount decimal(18,2)")
    paid = [("L", "LOAN_PMT", at(d), Decimal(a)) for d, a in ((1, -5), (3, -10), (3, -20), (3, -20), (4, -1))]
    rows = statements.loan_statement(accounts, spark.createDataFrame(paid, "account_ref string, tran_code string, transaction_ts timestamp_ntz, amount decimal(18,2)"))
    assert sorted((r.entry_rank, r.amount, r.balance) for r in rows.collect()) == [(1, -5, -5), (2, 100, 95), (3, -20, 65), (3, -10, 65), (5, -1, 64)]


def test_one_unsubscribed_owner_stops_the_email(spark):
    day, ts = dt.date, dt.datetime
    accounts = [
        ("A", "shared checking", day(2023, 7, 3), None), ("B", "individual checking", day(2023, 7, 3), None), ("C", "individual checking", day(2023, 7, 3), day(2023, 7, 20)),
        ("D", "individual checking", day(2023, 7, 3), None), ("E", "loan", day(2023, 7, 3), None), ("F", "individual checking", day(2023, 6, 3), None),
    ]
    owners = [("u1", "A"), ("u2", "A"), ("u2", "A"), ("u1", "B"), ("u3", "C"), ("u3", "E"), ("u3", "F")]
    # Made-up settings: u2 unsubscribes the day before the email, u1 on its day.
    settings = [("u2", ts(2023, 7, 28, 23), True), ("u1", ts(2023, 7, 29), True), ("u1", ts(2023, 7, 1), False)]
    found = offers.offer_email_list(
        spark.createDataFrame(accounts, "account_ref string, type string, open_date date, close_date date"),
        spark.createDataFrame(owners, "user_ref string, account_ref string"),
        spark.createDataFrame(settings, "user_ref string, changed_ts timestamp_ntz, unsubscribed boolean"),
        offers.offer_terms(spark),
    )
    assert sorted((r.account_ref, r.owners, r.unsubscribed_owners, r.send) for r in found.collect()) == [
        ("A", 2, 1, False), ("B", 1, 0, True), ("C", 1, 0, False), ("D", 0, 0, False),
    ]
