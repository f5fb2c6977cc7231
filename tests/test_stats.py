"""Statistical tests and regressions: known answers and a numpy brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bankpulse.operators import regression
from bankpulse.operators.stats import chi_square_two_groups, ols_through_origin, ttest_two_groups
from bankpulse.plans import experiments
from tests.oracle import duckdb_frame


def test_pooled_t_known_answer(spark):
    rows = [("a", float(v)) for v in range(1, 6)] + [("b", float(v)) for v in range(3, 8)] + [("a", None)]
    df = spark.createDataFrame(rows, "grp string, x double")
    r = ttest_two_groups(df, "grp", "a", "b", ["x"]).first()
    assert (r.n_a, r.n_b, r.df) == (5, 5, 8)
    assert r.t == pytest.approx(-2.0)
    assert r.p_value == pytest.approx(0.0805162380, abs=1e-9)


def test_pooled_t_empty_group_gives_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "grp string, x double")
    r = ttest_two_groups(df, "grp", "a", "b", ["x"]).first()
    assert r.n_b == 0 and r.t is None and r.p_value is None


def test_yates_chi_square_known_answer(spark):
    rows = [("a", True)] * 10 + [("a", False)] * 20 + [("b", True)] * 20 + [("b", False)] * 10 + [("a", None)]
    df = spark.createDataFrame(rows, "grp string, flag boolean")
    r = chi_square_two_groups(df, "grp", "a", "b", ["flag"]).first()
    assert (r.a_true, r.a_false, r.b_true, r.b_false) == (10, 20, 20, 10)
    assert r.chi2 == pytest.approx(5.4)
    assert r.p_value == pytest.approx(0.0201367516, abs=1e-9)


def test_chi_square_zero_margin_gives_nulls(spark):
    df = spark.createDataFrame([("a", True), ("b", True)], "grp string, flag boolean")
    r = chi_square_two_groups(df, "grp", "a", "b", ["flag"]).first()
    assert r.chi2 is None and r.p_value is None


def test_ols_with_intercept_known_answer(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x double, y double")
    rows = {r.term: r for r in regression.ols_table(df, "y", ["x"]).collect()}
    assert rows["x"].estimate == pytest.approx(0.6)
    assert rows["intercept"].estimate == pytest.approx(2.2)
    assert rows["x"].r2 == pytest.approx(0.6)


def test_factor_levels_are_bounded(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", None, "c", "a"]], "channel string")
    assert regression.factor_levels(df, "channel", most=3) == ["a", "b", "c"]
    with pytest.raises(ValueError, match="more than 2 levels"):
        regression.factor_levels(df, "channel", most=2)


def test_ols_through_origin_known_answer(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x double, y double")
    r = ols_through_origin(df, "y", "x").first()
    assert r.n == 5
    assert r.slope == pytest.approx(1.2)
    assert r.se == pytest.approx(0.1758098146, abs=1e-9)
    assert r.r2 == pytest.approx(0.9209302326, abs=1e-9)


PANEL_SQL = """
SELECT user_ref, sum(deposit_amount)::DOUBLE AS y, avg(balance_eod::DOUBLE) AS x1, sum(swipe_count)::DOUBLE AS x2
FROM customer_days WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY user_ref, date_trunc('month', date)
HAVING y IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
"""


def _numpy_ols(y, x):
    x = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(y) - x.shape[1]
    cov = resid @ resid / dof * np.linalg.inv(x.T @ x)
    return beta, np.sqrt(np.diag(cov)), 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))


def test_deposits_model_matches_numpy(spark, sf_small):
    panel = duckdb_frame(sf_small, PANEL_SQL)
    beta, se, r2 = _numpy_ols(panel.y.to_numpy(), panel[["x1", "x2"]].to_numpy())
    rows = {r.term: r for r in experiments.stat_ols_job(spark, sf_small).collect()}
    for i, term in enumerate(["intercept", "balance", "swipes"]):
        assert rows[term].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert rows[term].std_error == pytest.approx(se[i], rel=1e-6)
        assert rows[term].t == pytest.approx(beta[i] / se[i], rel=1e-6)
    assert rows["balance"].r2 == pytest.approx(r2, rel=1e-9)


def test_categorical_model_matches_numpy(spark, sf_small):
    panel = duckdb_frame(
        sf_small,
        f"SELECT p.*, u.first_channel FROM ({PANEL_SQL}) p JOIN users u USING (user_ref) WHERE u.first_channel IS NOT NULL",
    )
    levels = sorted(panel.first_channel.unique())
    dummies = np.column_stack([(panel.first_channel == lv).to_numpy(float) for lv in levels[1:]])
    beta, se, _ = _numpy_ols(panel.y.to_numpy(), np.column_stack([panel.x1.to_numpy(), dummies]))
    rows = {r.term: r for r in experiments.stat_ols_categorical_job(spark, sf_small).collect()}
    assert set(rows) == {"intercept", "balance", *levels[1:]}
    for i, term in enumerate(["intercept", "balance", *levels[1:]]):
        assert rows[term].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert rows[term].std_error == pytest.approx(se[i], rel=1e-6)


def test_ols_summary_columns_agree_with_coefficients(spark, sf_small):
    summary = {r.term: r for r in experiments.stat_ols_summary_job(spark, sf_small).collect()}
    plain = {r.term: r for r in experiments.stat_ols_job(spark, sf_small).collect()}
    for term, r in plain.items():
        assert summary[term].estimate == pytest.approx(r.estimate, rel=1e-9)
        assert summary[term].ci_low < r.estimate < summary[term].ci_high
        assert not math.isnan(summary[term].aic)


FIT_CASES = [
    ("stat_ttest_job", "experiments", "STAT_TTEST_STATISTICS_SQL"),
    ("stat_chi_square_job", "experiments", "STAT_CHI_SQUARE_STATISTICS_SQL"),
    ("stat_ols_origin_job", "experiments", "STAT_OLS_ORIGIN_FIT_SQL"),
    ("feature_revenue_model_job", "experiments", "FEATURE_REVENUE_MODEL_FIT_SQL"),
    ("decline_category_model_job", "risk", "DECLINE_CATEGORY_MODEL_FIT_SQL"),
    ("experiment_readout_job", "experiments", "EXPERIMENT_READOUT_STATISTICS_SQL"),
    ("landing_page_test_job", "experiments", "LANDING_PAGE_STATISTICS_SQL"),
]


@pytest.mark.parametrize("job,module,sql", FIT_CASES, ids=[c[0] for c in FIT_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_statistics_match_reference_sql(spark, data_root, job, module, sql, tables):
    from bankpulse.plans import risk
    from tests.oracle import assert_matches

    mod = {"experiments": experiments, "risk": risk}[module]
    folder = f"{data_root}/{tables}"
    out = getattr(mod, job)(spark, folder)
    assert_matches(out.drop("p_value"), folder, getattr(mod, sql), tol=1e-6)
    assert all(r.p_value is None or 0.0 <= r.p_value <= 1.0 for r in out.collect())
