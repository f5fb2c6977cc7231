"""Planning an experiment: groups that are alike before it starts, and how large they must be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.operators.sampling import arm_sizes, draws_of_arms
from bankpulse.operators.stats import group_moments
from bankpulse.plans.experiments import BASELINE_MEASURES, baseline_metrics, compare_arms, draw_arms, eligible_users, measured_users, store_arms
from bankpulse.sources.storage import job_path, shared_dir
from bankpulse.sources.tables import Tables

SHARE = 0.4
MEASURES = [*BASELINE_MEASURES, "had_contact"]
DRAWS_AT_ONCE = 10
# Two-sided level 0.05 and power 0.8: the normal quantiles of 0.975 and 0.8 added up.
POWER_FACTOR = 2.801585


def measured_eligible(users: DataFrame, customer_days: DataFrame, support_cases: DataFrame) -> DataFrame:
    """Eligible users with their baseline and contact flag, stored once for all that reads them."""
    ids = eligible_users(users)
    shared_dir(users.sparkSession)
    return measured_users(ids, baseline_metrics(customer_days, ids), support_cases).checkpoint(eager=True)


def first_balanced_seed(measured: DataFrame, first: int = 8, last: int = 107, share: float = SHARE, at_once: int = DRAWS_AT_ONCE) -> int:
    """The smallest seed from ``first`` to ``last`` whose arms pass every comparison.

    Several draws are judged in one pass over the users: each adds its moments per
    arm, and only those are compared. An undefined p-value does not fail. An error
    says that no seed passes.
    """
    test, control = arm_sizes(measured.count(), share, share)
    for start in range(first, last + 1, at_once):
        seeds = list(range(start, min(start + at_once, last + 1)))
        drawn = draws_of_arms(measured, "user_ref", seeds, test, control)
        moments = group_moments(drawn, ["seed", "arm"], MEASURES, "measure").checkpoint(eager=True)
        failed = {row.seed for row in compare_arms(moments, ["seed"]).filter("NOT passes").select("seed").distinct().collect()}
        passed = [seed for seed in seeds if seed not in failed]
        if passed:
            return passed[0]
    raise ValueError(f"no seed from {first} to {last} gives balanced groups")


def balanced_arms(users: DataFrame, customer_days: DataFrame, support_cases: DataFrame, first: int = 8, last: int = 107) -> DataFrame:
    """The first draw of test and control groups that passes the balance check: user_ref, arm, seed."""
    seed = first_balanced_seed(measured_eligible(users, customer_days, support_cases), first, last)
    return draw_arms(users, SHARE, SHARE, seed).withColumn("seed", F.lit(seed).cast("long"))


def experiment_sample_size(measured: DataFrame, effect: float = 0.05, share: float = SHARE) -> DataFrame:
    """Users that each group needs to detect a change of ``effect`` times the mean, per measure.

    Null values are left out. ``needed`` is null without a mean or a deviation;
    ``enough`` says whether one group's share of the users reaches it.
    Columns: measure, users, mean, stddev, needed, enough.
    """
    long = measured.select("user_ref", *[F.col(m).cast("double").alias(m) for m in MEASURES]).unpivot("user_ref", MEASURES, "measure", "value")
    stats = long.groupBy("measure").agg(F.count("value").alias("users"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    spread = F.lit(POWER_FACTOR) * F.col("stddev") / (F.lit(effect) * F.nullif("mean", F.lit(0.0)))
    return stats.withColumn("needed", F.ceil(2 * spread * spread)).withColumn("enough", F.col("needed") <= F.lit(share) * F.col("users"))


def balanced_arms_job(spark: SparkSession, data_dir: str, table: str = "balanced_arms") -> DataFrame:
    """Draw balanced arms, store them as a table and export each arm as CSV."""
    t = Tables(spark, data_dir)
    arms = balanced_arms(t.users, t.customer_days, t.support_cases)
    return store_arms(arms, table, job_path(spark, "exports", table))


def experiment_sample_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiment_sample_size(measured_eligible(t.users, t.customer_days, t.support_cases))


# What the report returns, in DuckDB's SQL.
EXPERIMENT_SAMPLE_SIZE_SQL = """
WITH eligible AS (
  SELECT user_ref FROM users WHERE first_account_open_date IS NOT NULL AND is_fraudster IS NOT TRUE AND is_frozen IS NOT TRUE),
days AS (
  SELECT user_ref, avg(balance_eod::DOUBLE) AS avg_balance, sum(deposit_amount)::DOUBLE AS deposits,
         sum(swipe_amount)::DOUBLE AS swipe_amount, sum(swipe_count)::DOUBLE AS swipes
  FROM customer_days WHERE date > DATE '2025-01-01' - INTERVAL 90 DAY AND date <= DATE '2025-01-01' GROUP BY 1),
per_user AS (
  SELECT e.user_ref, d.* EXCLUDE (user_ref), (e.user_ref IN (
    SELECT user_ref FROM support_cases WHERE user_ref IS NOT NULL AND created_ts >= TIMESTAMP '2024-12-02'
    AND created_ts < TIMESTAMP '2025-01-01'))::INT::DOUBLE AS had_contact
  FROM eligible e LEFT JOIN days d USING (user_ref)),
long AS (FROM per_user UNPIVOT INCLUDE NULLS (v FOR measure IN (avg_balance, deposits, swipe_amount, swipes, had_contact))),
stats AS (SELECT measure, count(v) AS users, avg(v) AS mean, stddev_samp(v) AS stddev FROM long GROUP BY 1)
SELECT *, ceil(2 * (2.801585 * stddev / (0.05 * nullif(mean, 0))) ** 2)::BIGINT AS needed,
       ceil(2 * (2.801585 * stddev / (0.05 * nullif(mean, 0))) ** 2) <= 0.4 * users AS enough
FROM stats
"""
