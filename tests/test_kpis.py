"""Monthly KPI reports against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from bankpulse.plans import kpis
from tests.oracle import assert_matches

CASES = [
    (kpis.kpi_customer_count_job, kpis.CUSTOMER_COUNT_SQL),
    (kpis.kpi_shared_account_rate_job, kpis.SHARED_ACCOUNT_RATE_SQL),
    (kpis.kpi_enrollments_job, kpis.ENROLLMENTS_SQL),
    (kpis.kpi_average_deposits_job, kpis.AVERAGE_DEPOSITS_SQL),
    (kpis.kpi_average_swipes_job, kpis.AVERAGE_SWIPES_SQL),
    (kpis.kpi_average_daily_balance_job, kpis.AVERAGE_DAILY_BALANCE_SQL),
    (kpis.kpi_balance_by_account_type_job, kpis.BALANCE_BY_ACCOUNT_TYPE_SQL),
    (kpis.kpi_total_balance_by_type_job, kpis.TOTAL_BALANCE_BY_TYPE_SQL),
    (kpis.kpi_protected_goal_rate_job, kpis.PROTECTED_GOAL_RATE_SQL),
    (kpis.kpi_monthly_nps_job, kpis.MONTHLY_NPS_SQL),
    (kpis.kpi_deposit_rate_30d_job, kpis.DEPOSIT_RATE_30D_SQL),
    (kpis.kpi_balance_by_cohort_job, kpis.BALANCE_BY_COHORT_SQL),
    (kpis.cohort_latest_point_job, kpis.COHORT_LATEST_POINT_SQL),
    (kpis.kpi_ever_deposited_job, kpis.EVER_DEPOSITED_SQL),
    (kpis.cohort_target_revenue_rate_job, kpis.TARGET_REVENUE_RATE_SQL),
    (kpis.cohort_transaction_rate_job, kpis.COHORT_TRANSACTION_RATE_SQL),
    (kpis.kpi_profitable_by_cohort_job, kpis.PROFITABLE_BY_COHORT_SQL),
    (kpis.kpi_profitable_third_month_job, kpis.PROFITABLE_THIRD_MONTH_SQL),
    (kpis.kpi_profitability_status_job, kpis.PROFITABILITY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches(job(spark, odd), odd, sql)
