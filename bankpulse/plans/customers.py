"""Customer lifecycle jobs: risk-group membership, milestones, day-N values,
age-band activity, enrollment-month snapshots and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankpulse.operators import cohorts
from bankpulse.operators.profile import describe, histogram
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"


def changelog_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.changelog_intervals(Tables(spark, data_dir).group_log)


def end_of_day_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.end_of_day_membership(cohorts.changelog_intervals(t.group_log), t.customer_days, AS_OF)


def day_n_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.day_n_values(t.customer_days, t.users)


def converted_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.converted_within(Tables(spark, data_dir).users)


def days_to_milestone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.days_to_milestone(Tables(spark, data_dir).users)


def age_band_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.age_band_activity(t.customer_days, t.users, cohorts.changelog_intervals(t.group_log), AS_OF)


def first_month_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.first_month_snapshot(t.customer_days, t.users, cohorts.changelog_intervals(t.group_log), AS_OF)


def age_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(Tables(spark, data_dir).users, "age", 40)


def describe_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(Tables(spark, data_dir).account_days, ["type"], "ledger_balance_eod")


# Reference SQL (DuckDB dialect) stating what the lifecycle operators return.

_INTERVALS_SQL = """
  SELECT user_ref, group_id, group_name, sequence, eff AS valid_from,
         lead(eff) OVER (PARTITION BY user_ref, group_id ORDER BY sequence, eff) AS valid_to, operation
  FROM (SELECT DISTINCT ON (user_ref, group_id, sequence) *,
               CASE WHEN commit_ts = TIMESTAMP '2000-01-01 00:00:00' THEN fallback_ts ELSE commit_ts END AS eff
        FROM group_log WHERE operation <> 'backfill')
  WHERE eff IS NOT NULL
"""

CHANGELOG_INTERVALS_SQL = f"""
SELECT user_ref, group_id, group_name, sequence, valid_from, valid_to FROM ({_INTERVALS_SQL}) WHERE operation = 'insert'
"""

END_OF_DAY_MEMBERSHIP_SQL = f"""
WITH spans AS (SELECT * FROM ({CHANGELOG_INTERVALS_SQL})),
days AS (SELECT DISTINCT user_ref, date, (date + INTERVAL 1 DAY)::TIMESTAMP AS day_end FROM customer_days),
cand AS (
  SELECT d.user_ref, d.date, d.day_end, s.group_id, s.valid_from, s.valid_to,
         row_number() OVER (PARTITION BY d.user_ref, d.date, s.group_id
                            ORDER BY s.valid_from DESC, s.valid_to DESC NULLS FIRST) AS rn
  FROM days d JOIN spans s ON s.user_ref = d.user_ref AND s.valid_from <= d.day_end)
SELECT d.user_ref, d.date,
       coalesce(bool_or(c.group_id IS NOT NULL AND coalesce(c.valid_to, TIMESTAMP '2025-01-01') >= c.day_end), false) AS flagged
FROM days d LEFT JOIN cand c ON c.user_ref = d.user_ref AND c.date = d.date AND c.rn = 1
GROUP BY 1, 2
"""

DAY_N_VALUES_SQL = """
SELECT DISTINCT ON (cd.user_ref, n) cd.user_ref, date_diff('day', u.first_account_open_date, cd.date)::INT AS n,
       cd.balance_eod, cd.swipe_count, cd.deposit_amount
FROM customer_days cd JOIN users u USING (user_ref)
WHERE u.first_account_open_date IS NOT NULL AND date_diff('day', u.first_account_open_date, cd.date) IN (7, 14, 30, 45, 60, 90)
"""

CONVERTED_WITHIN_SQL = """
WITH m AS (
  SELECT user_ref, created_date AS anchor, 'applied_date' AS milestone, applied_date AS reached FROM users
  UNION ALL SELECT user_ref, created_date, 'first_account_open_date', first_account_open_date FROM users
  UNION ALL SELECT user_ref, created_date, 'first_card_activation_ts', first_card_activation_ts::DATE FROM users
  UNION ALL SELECT user_ref, created_date, 'first_deposit_ts', first_deposit_ts::DATE FROM users)
SELECT user_ref, milestone, reached IS NOT NULL AS ever,
       coalesce(date_trunc('month', reached) = date_trunc('month', anchor), false) AS same_month,
       coalesce(reached = anchor, false) AS day_0,
       coalesce(date_diff('day', anchor, reached) <= 7, false) AS by_7,
       coalesce(date_diff('day', anchor, reached) <= 14, false) AS by_14,
       coalesce(date_diff('day', anchor, reached) <= 30, false) AS by_30
FROM m
"""

DAYS_TO_MILESTONE_SQL = """
SELECT user_ref, date_diff('day', first_account_open_date, first_card_activation_ts::DATE)::INT AS days_to_card,
       date_diff('day', first_account_open_date, first_deposit_ts::DATE)::INT AS days_to_deposit
FROM users WHERE first_account_open_date IS NOT NULL
"""

FIRST_EXPOSURE_SQL = """
WITH e AS (SELECT DISTINCT * FROM client_events WHERE experiment_id IS NOT NULL AND user_ref IS NOT NULL),
r AS (SELECT *, min(event_ts) OVER (PARTITION BY user_ref, experiment_id) AS first_ts FROM e)
SELECT user_ref, experiment_id, variation_id, event_ts, event_ref FROM r WHERE event_ts = first_ts
"""

AGE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM users WHERE age IS NOT NULL),
bins AS (SELECT unnest(range(1, 41)) AS bin FROM b),
counts AS (
  SELECT least(floor((u.age - b.lo) * 40 / (b.hi - b.lo)) + 1, 40)::INT AS bin, count(*) AS n
  FROM users u, b WHERE u.age IS NOT NULL GROUP BY 1)
SELECT bins.bin::INT AS bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 40 AS bin_start,
       CASE WHEN bins.bin = 40 THEN b.hi ELSE b.lo + bins.bin * (b.hi - b.lo) / 40 END AS bin_end,
       coalesce(counts.n, 0) AS count
FROM bins, b LEFT JOIN counts ON counts.bin = bins.bin
"""

DESCRIBE_METRICS_SQL = """
SELECT type, count(ledger_balance_eod) AS count, avg(ledger_balance_eod::DOUBLE) AS mean,
       stddev_samp(ledger_balance_eod::DOUBLE) AS std, min(ledger_balance_eod)::DOUBLE AS min,
       quantile_cont(ledger_balance_eod::DOUBLE, 0.25) AS q1, quantile_cont(ledger_balance_eod::DOUBLE, 0.5) AS median,
       quantile_cont(ledger_balance_eod::DOUBLE, 0.75) AS q3, max(ledger_balance_eod)::DOUBLE AS max
FROM account_days WHERE ledger_balance_eod IS NOT NULL GROUP BY 1
"""

AGE_BAND_ACTIVITY_SQL = f"""
WITH spans AS (SELECT * FROM ({CHANGELOG_INTERVALS_SQL})),
rows AS (
  SELECT cd.user_ref, u.first_account_open_date AS opened, cd.balance_eod, cd.active_transaction_count, cd.num_loan_accounts,
         CASE WHEN date_diff('day', u.first_account_open_date, cd.date) BETWEEN 0 AND 30 THEN '0-30'
              WHEN date_diff('day', u.first_account_open_date, cd.date) BETWEEN 31 AND 60 THEN '31-60'
              WHEN date_diff('day', u.first_account_open_date, cd.date) BETWEEN 61 AND 90 THEN '61-90' END AS band
  FROM customer_days cd JOIN users u USING (user_ref) WHERE u.first_account_open_date IS NOT NULL),
bands AS (
  SELECT user_ref, band, avg(balance_eod::DOUBLE) AS mean_balance, sum(active_transaction_count) AS tx,
         max(num_loan_accounts) AS loans,
         (any_value(opened) + INTERVAL (CASE band WHEN '0-30' THEN 30 WHEN '31-60' THEN 60 ELSE 90 END) DAY)::DATE AS band_end
  FROM rows WHERE band IS NOT NULL GROUP BY 1, 2),
cand AS (
  SELECT b.user_ref, b.band, s.group_id, s.valid_to,
         row_number() OVER (PARTITION BY b.user_ref, b.band, s.group_id ORDER BY s.valid_from DESC, s.valid_to DESC NULLS FIRST) AS rn
  FROM bands b JOIN spans s ON s.user_ref = b.user_ref AND s.valid_from <= (b.band_end + INTERVAL 1 DAY)::TIMESTAMP),
flags AS (
  SELECT c.user_ref, c.band, bool_or(coalesce(c.valid_to, TIMESTAMP '2025-01-01') >= (b.band_end + INTERVAL 1 DAY)::TIMESTAMP) AS flagged
  FROM cand c JOIN bands b USING (user_ref, band) WHERE c.rn = 1 GROUP BY 1, 2)
SELECT b.user_ref, b.band,
       NOT coalesce(f.flagged, false) AND (coalesce(b.mean_balance >= 100, false) OR coalesce(b.tx > 0, false) OR coalesce(b.loans > 0, false)) AS active
FROM bands b LEFT JOIN flags f USING (user_ref, band)
"""

FIRST_MONTH_SNAPSHOT_SQL = f"""
WITH spans AS (SELECT * FROM ({CHANGELOG_INTERVALS_SQL})),
anchors AS (
  SELECT user_ref, date_trunc('month', first_account_open_date)::DATE AS cohort,
         least(last_day(first_account_open_date), (DATE '2025-01-01' - INTERVAL 1 DAY)::DATE) AS snapshot_date
  FROM users WHERE first_account_open_date IS NOT NULL AND first_account_open_date < DATE '2025-01-01'),
snap AS (
  SELECT a.user_ref, a.cohort, a.snapshot_date,
         max(CASE WHEN cd.date = a.snapshot_date THEN cd.balance_eod END) AS balance_eod,
         max(CASE WHEN cd.date = a.snapshot_date THEN cd.protected_balance_eod END) AS protected_balance_eod,
         max(CASE WHEN cd.date = a.snapshot_date THEN cd.num_open_accounts END) AS num_open_accounts,
         max(CASE WHEN cd.date = a.snapshot_date THEN cd.num_loan_accounts END) AS num_loan_accounts,
         bool_or(CASE WHEN cd.date = a.snapshot_date THEN cd.has_protected_account END) AS has_protected_account,
         sum(cd.deposit_amount) AS m0_deposits, sum(cd.swipe_count) AS m0_swipes, sum(cd.swipe_amount) AS m0_swipe_amount
  FROM customer_days cd JOIN anchors a USING (user_ref)
  WHERE cd.date BETWEEN a.cohort AND a.snapshot_date GROUP BY 1, 2, 3),
cand AS (
  SELECT s.user_ref, sp.valid_to,
         row_number() OVER (PARTITION BY s.user_ref, sp.group_id ORDER BY sp.valid_from DESC, sp.valid_to DESC NULLS FIRST) AS rn,
         (s.snapshot_date + INTERVAL 1 DAY)::TIMESTAMP AS day_end
  FROM snap s JOIN spans sp ON sp.user_ref = s.user_ref AND sp.valid_from <= (s.snapshot_date + INTERVAL 1 DAY)::TIMESTAMP),
flags AS (
  SELECT user_ref, bool_or(coalesce(valid_to, TIMESTAMP '2025-01-01') >= day_end) AS flagged FROM cand WHERE rn = 1 GROUP BY 1)
SELECT s.*, coalesce(f.flagged, false) AS flagged FROM snap s LEFT JOIN flags f USING (user_ref)
"""
