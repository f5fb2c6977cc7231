"""Income and benefit reports against reference SQL."""

from __future__ import annotations

import pytest

from bankpulse.plans import income
from tests.oracle import assert_matches

CASES = [
    (income.income_transitions_job, income.INCOME_TRANSITIONS_SQL),
    (income.first_time_recipients_job, income.FIRST_TIME_RECIPIENTS_SQL),
    (income.tenured_recipients_job, income.TENURED_RECIPIENTS_SQL),
    (income.recipient_product_profile_job, income.RECIPIENT_PRODUCT_PROFILE_SQL),
    (income.regional_benefit_rate_job, income.REGIONAL_BENEFIT_RATE_SQL),
    (income.savings_rate_job, income.SAVINGS_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


def test_savings_rate_two_month_span(spark):
    import datetime as dt

    rows = [("u1", dt.date(2024, 1, 15), 100, 50), ("u1", dt.date(2024, 2, 3), 100, 100)]
    days = spark.createDataFrame(rows, "user_ref string, date date, credit_volume int, debit_volume int")
    out = income.savings_rate(days).collect()
    assert [(r.month, r.users, r.median_rate) for r in out] == [(dt.date(2024, 2, 1), 1, 25.0)]
