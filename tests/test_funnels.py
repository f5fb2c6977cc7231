"""Funnels and the overdraft pilot against reference SQL."""

from __future__ import annotations

import pytest

from bankpulse.plans import funnels, risk
from bankpulse.plans.offers import offer_terms
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dispute_funnel_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(funnels.dispute_reorder_funnel_job(spark, folder), folder, funnels.DISPUTE_REORDER_FUNNEL_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pilot_selection_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    selection = risk.overdraft_pilot_selection_job(spark, folder, table=f"pilot_{tables.replace('.', '_')}")
    assert_matches(selection, folder, risk.PILOT_SELECTION_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_incentive_offer_funnel_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(funnels.incentive_offer_funnel_job(spark, folder), folder, funnels.INCENTIVE_OFFER_FUNNEL_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_badge_conversion_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(funnels.badge_conversion_job(spark, folder), folder, funnels.BADGE_CONVERSION_SQL)


def test_incentive_offer_funnel_on_hand_built_accounts(spark):
    import datetime as dt
    from decimal import Decimal

    d = dt.date
    rules = offer_terms(spark, [("2024-07-01", "%CHECKING", 100, 50, "2024-07-05", "2024-07-10", "2024-07-20")])
    accounts = spark.createDataFrame(
        [
            ("A", "individual checking", None, dt.datetime(2024, 7, 2, 9), None),  # funded, kept, paid
            ("B", "shared checking", None, dt.datetime(2024, 7, 3, 9), None),  # dips, but its savings kept the balance
            ("D", "shared protected", "B", dt.datetime(2024, 7, 3, 9), None),
            ("C", "individual checking", None, dt.datetime(2024, 7, 4, 9), None),  # never funded
            ("G", "individual checking", None, dt.datetime(2024, 7, 6, 9), None),  # last balance by the deadline is null
            ("E", "individual checking", None, dt.datetime(2024, 6, 15, 9), None),  # opened before the offer month
            ("F", "loan", None, dt.datetime(2024, 7, 5, 9), None),  # not a checking account
        ],
        "account_ref string, type string, parent_account_ref string, open_ts timestamp_ntz, close_date date",
    )
    balances = {
        "A": [(d(2024, 7, 5), 150), (d(2024, 7, 10), 150), (d(2024, 7, 15), 120), (d(2024, 7, 20), 130)],
        "B": [(d(2024, 7, 9), 200), (d(2024, 7, 12), 90)],
        "D": [(d(2024, 7, 8), 500), (d(2024, 7, 15), 500), (d(2024, 7, 20), 500)],
        "C": [(d(2024, 7, 10), 50)],
        "G": [(d(2024, 7, 9), 300), (d(2024, 7, 10), None)],
    }
    account_days = spark.createDataFrame(
        [(a, day, None if v is None else Decimal(v)) for a, rows in balances.items() for day, v in rows],
        "account_ref string, date date, ledger_balance_eod decimal(18,2)",
    )
    payout = ("A", "OFFER_PAYOUT", Decimal(50), dt.datetime(2024, 7, 25, 8))
    transactions = spark.createDataFrame(
        [payout, payout, ("C", "OFFER_PAYOUT", Decimal(50), dt.datetime(2024, 7, 25, 8))],
        "account_ref string, tran_code string, amount decimal(18,2), transaction_ts timestamp_ntz",
    )
    out = funnels.incentive_offer_funnel(accounts, account_days, transactions, rules, as_of="2024-08-30")
    got = sorted(tuple(r) for r in out.collect())
    # A payout counts whatever the earlier stages say: C was never funded but
    # was paid, so two accounts are paid and the liability is the 100 paid.
    # The copied payout row of A counts once; B is left out because its linked
    # savings account kept the balance.
    row = (d(2024, 7, 1), 3, 1, 1, 1, 2, None, 100.0)
    assert got == [(row[0], "ALL", *row[1:]), (row[0], "individual checking", *row[1:])]


def test_badge_conversion_counts_what_was_reached_by_day_x(spark):
    import datetime as dt

    def at(day):
        return dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=day)

    people = [("u1", 1, "paid"), ("u2", 2, "non-paid"), ("u3", 1, "paid")]
    users = spark.createDataFrame(
        [(u, None, m) for u, _, m in people], "user_ref string, first_deposit_ts timestamp_ntz, first_marketing_type string"
    )
    accounts = spark.createDataFrame(
        [("A3", "individual checking", dt.date(2024, 2, 1))], "account_ref string, type string, close_date date"
    )
    owners = spark.createDataFrame([("u3", "A3")], "user_ref string, account_ref string")  # closed before entry
    days = spark.createDataFrame(
        [(u, at(n).date(), 5 if n == 2 else 0, 1 if n == 20 else 0) for u, _, _ in people for n in range(31)],
        "user_ref string, date date, deposit_amount int, swipe_count int",
    )
    events = spark.createDataFrame(
        [(u, at(0), "Variant Exposed", 9002, arm) for u, arm, _ in people]
        + [(u, at(n), what, None, None) for u, _, _ in people for n, what in ((1, "Goal Created"), (3, "Expense Created"))],
        "user_ref string, event_ts timestamp_ntz, description string, experiment_id long, variation_id long",
    )

    def report(**options):
        rows = funnels.badge_conversion(users, accounts, owners, days, events, **options).collect()
        return {(r.arm, r.users, r.funded, r.expense, r.goal, r.swipe, r.complete) for r in rows}

    assert report(day_x=30) == {(1, 1, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1, 1)}
    assert report(day_x=7) == {(1, 1, 1, 1, 1, 0, 0), (2, 1, 1, 1, 1, 0, 0)}
    assert report(day_x=7, arms=[2]) == report(day_x=7, marketing_types=["non-paid"]) == {(2, 1, 1, 1, 1, 0, 0)}
    assert report(prior_badges=[True]) == report(entered_from="2024-03-02") == report(entered_before="2024-03-01") == set()
