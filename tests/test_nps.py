"""NPS reports against reference SQL, and the bad-month imputation on made-up cells."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.plans import nps
from tests.oracle import assert_matches

CASES = [
    (nps.nps_by_recent_contact_job, nps.BY_RECENT_CONTACT_SQL),
    (nps.nps_pre_post_job, nps.PRE_POST_SQL),
    (nps.nps_by_contact_window_job, nps.BY_CONTACT_WINDOW_SQL),
    (nps.nps_by_cohort_job, nps.BY_COHORT_SQL),
    (nps.nps_cohort_pivot_job, nps.COHORT_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


def test_bad_month_takes_mean_of_neighbours(spark):
    rows = [
        (2023, 5, dt.date(2024, 1, 1), 100.0, 2.0),
        (2023, 6, dt.date(2024, 2, 1), -500.0, 9.0),
        (2023, 7, dt.date(2024, 3, 1), 300.0, 4.0),
        (2023, 6, dt.date(2024, 1, 1), 50.0, 1.0),
        (2023, 6, dt.date(2024, 3, 1), 150.0, 3.0),
    ]
    cells = spark.createDataFrame(rows, "cohort_year int, tenure int, month date, score_sum double, users double")
    out = nps.impute_month(cells, ["cohort_year", "tenure"], "2024-02-01", ["score_sum", "users"])
    bad = out.filter("month = DATE'2024-02-01'").collect()
    assert [(r.tenure, r.score_sum, r.users) for r in bad] == [(6, 100.0, 2.0)]
    assert out.count() == 5


def test_pivot_has_every_tenure_year(spark):
    scores = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP_NTZ '2024-06-10 00:00:00', 100), ('a', TIMESTAMP_NTZ '2011-12-10 00:00:00', 0) AS t(user_ref, recorded_ts, nps)")
    users = spark.sql("SELECT 'a' AS user_ref, DATE '2012-03-01' AS first_account_open_date")
    row = nps.cohort_pivot(scores, users).first().asDict()
    assert row["tenure_year_12"] == 100 and row["tenure_year_-1"] == 0 and len(row) == 15
