"""Small made-up households, ledgers and panels whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from bankpulse.operators.quantiles import exact_quantiles
from bankpulse.operators.regression import ols_summary
from bankpulse.plans import income, lending, risk


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_household_of_a_lone_owner_and_of_a_couple(spark):
    schema = "account_ref string, user_ref string, type string"
    alone = spark.createDataFrame([("s", "ann", "shared checking")], schema)
    assert [tuple(r) for r in risk.household_accounts(alone).collect()] == [("s", "ann")]
    couple = [
        ("a", "ann", "individual checking"),
        ("b", "ben", "individual checking"),
        ("s", "ann", "shared checking"),
        ("s", "ben", "shared checking"),
        ("z", "zoe", "individual checking"),
    ]
    found = {tuple(r) for r in risk.household_accounts(spark.createDataFrame(couple, schema)).collect()}
    assert found == {("a", "ann"), ("b", "ben"), ("s", "ann"), ("s", "ben")}


def test_eligibility_counts_thirty_snapshots_not_days_and_includes_400(spark):
    accounts = spark.createDataFrame(
        [
            ("open", "individual checking", day("2024-01-01"), None),
            ("closed", "individual checking", day("2024-01-01"), day("2024-12-01")),
        ],
        "account_ref string, type string, open_date date, close_date date",
    )
    # Every other day is missing. Only the first snapshot has a deposit and a swipe.
    dates = [day("2024-11-01") + dt.timedelta(days=2 * i) for i in range(31)]
    later = [(ref, "individual checking", d, None, None) for ref in ("open", "closed") for d in dates[1:]]

    def report(deposit: float) -> dict:
        rows = [("open", "individual checking", dates[0], deposit, 1), *later]
        days = spark.createDataFrame(rows, "account_ref string, type string, date date, deposit_amount double, swipe_count int")
        out = lending.overdraft_eligibility(accounts, days).collect()
        return {r.date: (r.accounts, r.eligible, r.eligible_prior, r.lost) for r in out}

    exact = report(400.0)
    assert exact[dates[0]] == (1, 1, 0, 0)
    assert exact[dates[29]] == (1, 1, 1, 0)
    assert exact[dates[30]] == (1, 0, 1, 1)
    assert all(eligible == 0 for _, eligible, _, _ in report(399.99).values())


def test_loan_balance_counts_a_repeated_payment_once(spark):
    accounts = spark.createDataFrame(
        [("l1", "loan", "spring", day("2024-12-29"), 100.0), ("l2", "loan", "staff_pilot", day("2024-12-01"), 70.0)],
        "account_ref string, type string, campaign_name string, open_date date, loan_amount double",
    )
    ten, eleven = dt.datetime(2024, 12, 30, 10), dt.datetime(2024, 12, 30, 11)
    payments = spark.createDataFrame(
        [("l1", "LOAN_PMT", at, at.date(), -30.0) for at in (ten, ten, eleven)] + [("l1", "FEE", ten, ten.date(), -5.0)],
        "account_ref string, tran_code string, transaction_ts timestamp_ntz, transaction_date date, amount double",
    )
    out = lending.loan_daily_balance(accounts, payments).orderBy("date").collect()
    assert [(r.date.day, r.campaign_name, float(r.balance)) for r in out] == [
        (29, "spring", 100.0), (30, "spring", 40.0), (31, "spring", 40.0),
    ]


def test_pilot_widening_brings_an_excluded_account_back(spark):
    accounts = spark.createDataFrame(
        [("calm", "individual checking", None), ("pot", "savings", None), ("joint", "shared checking", None), ("lone", "individual checking", None)],
        "account_ref string, type string, close_date date",
    )
    # Ann saves with Ben, who shares a checking account with Max, a fraudster. Moe is another.
    owners = spark.createDataFrame(
        [("calm", "ann"), ("pot", "ann"), ("pot", "ben"), ("joint", "ben"), ("joint", "max"), ("lone", "moe")],
        "account_ref string, user_ref string",
    )
    users = spark.createDataFrame(
        [("ann", False, None), ("ben", None, False), ("max", True, None), ("moe", True, False)],
        "user_ref string, is_fraudster boolean, is_frozen boolean",
    )
    checking = ("calm", "joint", "lone")
    swipes = spark.createDataFrame(
        [(a, True, day("2024-12-20")) for a in checking], "account_ref string, is_swipe boolean, transaction_date date"
    )
    declines = spark.createDataFrame(
        [(a, "insufficient_funds", dt.datetime(2024, 12, 20, 9)) for a in checking],
        "account_ref string, response_code string, created_ts timestamp_ntz",
    )
    out = risk.pilot_selection(swipes, declines, owners, users, accounts)
    assert {tuple(r) for r in out.collect()} == {("calm", "ann"), ("joint", "ben"), ("joint", "max")}


def test_income_moves_need_the_month_before(spark):
    # Uma has no snapshot in February, so March compares with nothing.
    panel = spark.createDataFrame(
        [("uma", day("2024-01-05")), ("uma", day("2024-03-05")), ("vic", day("2024-01-09")), ("vic", day("2024-02-09"))],
        "user_ref string, date date",
    )
    pay = spark.createDataFrame(
        [("uma", day("2024-01-31"), True, None), ("vic", day("2024-01-31"), True, False), ("vic", day("2024-02-10"), True, True)],
        "user_ref string, transaction_date date, is_possible_paycheck boolean, is_possible_unemployment boolean",
    )
    out = income.income_transitions(pay, panel, "2024-01-01", "2024-03-01").orderBy("month")
    names = [c for c in out.columns if c != "month"]
    january, february, march = [{n: r[n] for n in names if r[n]} for r in out.collect()]
    assert january == {"income_users": 2, "paycheck_users": 2}
    assert february == {"income_users": 1, "benefit_users": 1, "paycheck_lost": 1, "paycheck_to_benefit_only": 1}
    assert march == {}


def test_quartiles_of_a_group_spread_over_partitions(spark):
    values = np.random.default_rng(5).normal(size=4001).round(3)
    rows = [("large", float(v)) for v in values] + [("small", v) for v in (1.0, 2.0, 4.0, 8.0)] + [("none", None), (None, 3.0)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        df = spark.createDataFrame(rows, "grp string, x double")
        assert df.orderBy("grp", "x").filter("grp = 'large'").rdd.glom().filter(len).count() > 1
        out = exact_quantiles(df, ["grp"], "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()
    finally:
        spark.conf.set(setting, before)
    found = {r.grp: (r.q1, r.q2, r.q3) for r in out}
    assert set(found) == {"large", "small", None}
    assert found["large"] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    assert found["small"] == pytest.approx((1.75, 3.0, 5.0))
    assert found[None] == (3.0, 3.0, 3.0)


def test_regression_summary_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n, panels = 60, 3
    x = rng.normal(size=(n, 2))
    y = 2.0 + x @ [1.5, -0.5] + rng.normal(size=n)
    rows = [(i % panels, i // panels, float(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)]
    df = spark.createDataFrame(rows, "who int, month int, y double, a double, b double")
    got = ols_summary(df, "y", ["a", "b"], ["month"], "who").first()

    design = np.column_stack([np.ones(n), x])
    e = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    sse, total = e @ e, ((y - y.mean()) ** 2).sum()
    likelihood = -n / 2 * (np.log(2 * np.pi * sse / n) + 1)
    steps = sum((np.diff(e[p::panels]) ** 2).sum() for p in range(panels))
    skew, kurtosis = (e**3).mean() / (sse / n) ** 1.5, (e**4).mean() / (sse / n) ** 2 - 3
    assert got.f_stat == pytest.approx((total - sse) / 2 / (sse / (n - 3)))
    assert got.log_likelihood == pytest.approx(likelihood)
    assert got.aic == pytest.approx(6 - 2 * likelihood)
    assert got.bic == pytest.approx(3 * np.log(n) - 2 * likelihood)
    assert got.durbin_watson == pytest.approx(steps / sse)
    assert got.jarque_bera == pytest.approx(n / 6 * (skew**2 + kurtosis**2 / 4))
