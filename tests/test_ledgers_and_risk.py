"""Ledger, eligibility and card-risk reports against reference SQL."""

from __future__ import annotations

import pytest

from bankpulse.plans import lending, risk
from tests.oracle import assert_matches

CASES = [
    (lending.loan_daily_balance_job, lending.LOAN_DAILY_BALANCE_SQL),
    (lending.overdraft_eligibility_job, lending.OVERDRAFT_ELIGIBILITY_SQL),
    (lending.balance_forward_fill_job, lending.BALANCE_FORWARD_FILL_SQL),
    (lending.state_transitions_job, lending.STATE_TRANSITIONS_SQL),
    (risk.merchant_decline_profile_job, risk.MERCHANT_DECLINE_PROFILE_SQL),
    (risk.hourly_approvals_spine_job, risk.HOURLY_APPROVALS_SPINE_SQL),
    (risk.merchant_top_k_job, risk.MERCHANT_TOP_K_SQL),
    (risk.household_accounts_job, risk.HOUSEHOLD_ACCOUNTS_SQL),
    (risk.card_testing_alert_job, risk.CARD_TESTING_ALERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_offer_retention_summary_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    out = lending.offer_retention_job(spark, folder)
    assert_matches(out.drop("p_maintained", "p_change"), folder, lending.OFFER_RETENTION_SUMMARY_SQL)
    assert out.select("p_maintained", "p_change").distinct().count() <= 1
    new = lending.offer_retention_new_customers_job(spark, folder)
    assert_matches(
        new.drop("p_maintained", "p_change", "p_pct"), folder, lending.OFFER_RETENTION_NEW_CUSTOMERS_SUMMARY_SQL
    )
