"""Experiment inputs against reference SQL, the balance check recomputed per user, and sampling laws on made-up ids."""

from __future__ import annotations

import hashlib

import pytest

from bankpulse.operators import sampling
from bankpulse.plans import experiments
from tests.oracle import assert_matches

CASES = [
    (experiments.sample_exact_job, experiments.SAMPLE_EXACT_SQL),
    (experiments.baseline_metrics_job, experiments.BASELINE_METRICS_SQL),
    (experiments.contact_touches_job, experiments.CONTACT_TOUCHES_SQL),
    (experiments.contact_flags_job, experiments.CONTACT_FLAGS_SQL),
    (experiments.experiment_contacts_job, experiments.EXPERIMENT_CONTACTS_SQL),
    (experiments.experiment_contacts_by_platform_job, experiments.EXPERIMENT_CONTACTS_BY_PLATFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_matches(job(spark, folder), folder, sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_assign_arms_matches_reference_sql(spark, data_root, scratch_dir, tables):
    folder = f"{data_root}/{tables}"
    arms = experiments.assign_arms_job(spark, folder, table=f"arms_{tables.replace('.', '_')}")
    assert_matches(arms, folder, experiments.ASSIGN_ARMS_SQL)


def test_seeded_rank_is_a_permutation_and_reproducible(spark):
    ids = spark.range(5000).selectExpr("concat('id', id) AS k")
    ranked = sampling.seeded_rank(ids, "k", 11, "r")
    ranks = sorted(r.r for r in ranked.collect())
    assert ranks == list(range(1, 5001))
    again = {r.k: r.r for r in sampling.seeded_rank(ids.repartition(7), "k", 11, "r").collect()}
    assert again == {r.k: r.r for r in ranked.collect()}


def test_arms_disjoint_and_exact(spark):
    ids = spark.range(1000).selectExpr("concat('u', id) AS k")
    arms = sampling.assign_arms(ids, "k", 5, 300, 250)
    counts = {r.arm: r["count"] for r in arms.groupBy("arm").count().collect()}
    assert counts == {"test": 300, "control": 250, "rest": 450}
    other_seed = {r.k for r in sampling.assign_arms(ids, "k", 6, 300, 250).filter("arm = 'test'").collect()}
    assert other_seed != {r.k for r in arms.filter("arm = 'test'").collect()}


def test_arms_need_enough_rows(spark):
    with pytest.raises(ValueError):
        sampling.assign_arms(spark.range(10), "id", 5, 20, 20)


def test_sample_is_the_first_rows_by_seeded_hash(spark):
    keys = [f"a{i}" for i in range(300)]
    sample = {r.k for r in sampling.sample_exact(spark.createDataFrame([(k,) for k in keys], "k string"), "k", 120, 3).collect()}
    assert sample == set(sorted(keys, key=lambda k: hashlib.md5(f"3:{k}".encode()).hexdigest())[:120])


def _pooled_t_p(a: list[float], b: list[float]):
    from bankpulse.functions.pvalues import t_two_sided

    na, nb = len(a), len(b)
    if na == 0 or nb == 0 or na + nb - 2 <= 0:
        return None
    ma, mb = sum(a) / na, sum(b) / nb
    ss = sum((x - ma) ** 2 for x in a) + sum((x - mb) ** 2 for x in b)
    s2 = ss / (na + nb - 2)
    if s2 <= 0:
        return None
    return t_two_sided((ma - mb) / (s2 * (1 / na + 1 / nb)) ** 0.5, na + nb - 2)


def _yates_p(at: int, af: int, bt: int, bf: int):
    from bankpulse.functions.pvalues import chi2_upper

    n = at + af + bt + bf
    rows, cols = (at + af, bt + bf), (at + bt, af + bf)
    if 0 in rows or 0 in cols:
        return None
    cells = ((at, 0, 0), (af, 0, 1), (bt, 1, 0), (bf, 1, 1))
    chi = sum(max(abs(o - rows[i] * cols[j] / n) - 0.5, 0) ** 2 / (rows[i] * cols[j] / n) for o, i, j in cells)
    return chi2_upper(chi, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_balance_check_equals_tests_recomputed_per_user(spark, data_root, tables):
    from tests.oracle import duckdb_frame

    folder = f"{data_root}/{tables}"
    got = {(r.comparison, r.measure): (r.p_value, r.passes) for r in experiments.balance_check_job(spark, folder).collect()}
    users = duckdb_frame(
        folder,
        f"""
        WITH arms AS ({experiments.ASSIGN_ARMS_SQL}),
        contacted AS (
          SELECT DISTINCT user_ref FROM support_cases
          WHERE user_ref IS NOT NULL AND created_ts >= TIMESTAMP '2024-12-02' AND created_ts < TIMESTAMP '2025-01-01')
        SELECT a.arm, b.avg_balance, b.deposits::DOUBLE AS deposits, b.swipe_amount::DOUBLE AS swipe_amount,
               b.swipes::DOUBLE AS swipes, c.user_ref IS NOT NULL AS had_contact
        FROM arms a LEFT JOIN ({experiments.BASELINE_METRICS_SQL}) b USING (user_ref)
        LEFT JOIN contacted c USING (user_ref)
        """,
    )
    test = users[users.arm == "test"]
    others = {"test_vs_control": users[users.arm == "control"], "test_vs_population": users}
    expected = {}
    for comparison, other in others.items():
        for m in experiments.BASELINE_MEASURES:
            p = _pooled_t_p(test[m].dropna().tolist(), other[m].dropna().tolist())
            expected[(comparison, m)] = (p, None if p is None else p > 0.2)
        at, bt = int(test.had_contact.sum()), int(other.had_contact.sum())
        p = _yates_p(at, len(test) - at, bt, len(other) - bt)
        expected[(comparison, "had_contact")] = (p, None if p is None else p > 0.1)
    assert got.keys() == expected.keys()
    for key, (p, passes) in expected.items():
        gp, gpass = got[key]
        assert (gp is None) == (p is None), key
        if p is not None:
            assert gp == pytest.approx(p, rel=1e-6, abs=1e-9), key
            assert gpass == passes, key
