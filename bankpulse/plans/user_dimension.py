"""The user dimension: one row per user with what the analyses ask about users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts, is_true, month_start
from bankpulse.operators.cohorts import changelog_intervals
from bankpulse.plans.customers import CHANGELOG_INTERVALS_SQL
from bankpulse.plans.visitors import VISITOR_FIRST_TOUCH_SQL, visitors
from bankpulse.sources.storage import save_table
from bankpulse.sources.tables import Tables

END = "2024-12-31"
HOLDINGS = {
    "has_protected_account": ("individual protected", "shared protected"),
    "has_shared_checking_account": ("shared checking",),
    "has_loan_accounts": ("loan",),
}


def user_dimension(
    users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transactions: DataFrame,
    client_events: DataFrame, event_campaigns: DataFrame, group_log: DataFrame, end=END,
) -> DataFrame:
    """Accounts, first deposit, first touch and fraud state of every user at the end of a day.

    A shared account counts for each owner, and so does a deposit on it, whoever
    made it. Deposits are reduced to one row an account before owners are joined.
    Users without accounts, postings or events get nulls, 0 and false.
    """
    owned = user_accounts.select("user_ref", "account_ref").distinct()
    deposits = transactions.filter(is_true("is_deposit")).groupBy("account_ref").agg(F.min("transaction_ts").alias("first_deposit_ts"))
    facts = accounts.dropDuplicates(["account_ref"]).select("account_ref", "type", "open_date", "close_date").join(deposits, "account_ref", "left")
    is_open = (F.col("open_date") <= as_date(end)) & (F.col("close_date").isNull() | (F.col("close_date") > as_date(end)))
    holdings = owned.join(facts, "account_ref").groupBy("user_ref").agg(
        F.min("open_date").alias("first_account_open_date"),
        F.count_if(is_open).alias("num_open_accounts"),
        *[F.bool_or(is_open & F.col("type").isin(*types)).alias(name) for name, types in HOLDINGS.items()],
        F.min("first_deposit_ts").alias("first_deposit_ts"),
    )
    touches = (
        visitors(client_events)
        .filter(F.col("id_type") == "user")
        .join(event_campaigns.select("event_ref", "channel", "marketing_type"), "event_ref")
        .select(F.col("visitor_ref").alias("user_ref"), F.col("channel").alias("first_channel"), F.col("marketing_type").alias("first_marketing_type"))
    )
    day_end = as_ts(end) + F.expr("INTERVAL 1 DAY")
    flagged = (
        changelog_intervals(group_log)
        .filter((F.col("valid_from") < day_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day_end)))
        .select("user_ref", F.lit(True).alias("is_fraudster"))
        .distinct()
    )
    return (
        users.select("user_ref").distinct()
        .join(holdings, "user_ref", "left")
        .join(touches, "user_ref", "left")
        .join(flagged, "user_ref", "left")
        .select(
            "user_ref", "first_account_open_date", month_start("first_account_open_date").alias("cohort_date"),
            F.coalesce("num_open_accounts", F.lit(0)).cast("long").alias("num_open_accounts"),
            *[is_true(name).alias(name) for name in HOLDINGS],
            "first_deposit_ts", "first_channel", "first_marketing_type", is_true("is_fraudster").alias("is_fraudster"),
        )
    )


def user_dimension_job(spark: SparkSession, data_dir: str, table: str = "user_dimension") -> DataFrame:
    """Build the dimension and store it as a table."""
    t = Tables(spark, data_dir)
    return save_table(
        user_dimension(t.users, t.user_accounts, t.accounts, t.transactions, t.client_events, t.event_campaigns, t.group_log), table
    )


# What the dimension holds, in DuckDB's SQL.
USER_DIMENSION_SQL = f"""
WITH touches AS (SELECT visitor_ref, channel, marketing_type FROM ({VISITOR_FIRST_TOUCH_SQL}) WHERE id_type = 'user'),
flagged AS (
  SELECT DISTINCT user_ref FROM ({CHANGELOG_INTERVALS_SQL})
  WHERE valid_from < TIMESTAMP '2025-01-01' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2025-01-01')),
acc AS (SELECT DISTINCT account_ref, type, open_date, open_date <= DATE '2024-12-31' AND (close_date IS NULL OR close_date > DATE '2024-12-31') AS live FROM accounts),
held AS (SELECT DISTINCT o.user_ref, a.* FROM user_accounts o JOIN acc a USING (account_ref)),
sums AS (
  SELECT user_ref, min(open_date) AS first_account_open_date, count(*) FILTER (WHERE live) AS num_open_accounts,
         bool_or(live AND type LIKE '%protected') AS has_protected_account, bool_or(live AND type = 'shared checking') AS has_shared_checking_account,
         bool_or(live AND type = 'loan') AS has_loan_accounts FROM held GROUP BY 1),
deposits AS (
  SELECT h.user_ref, min(t.transaction_ts) AS first_deposit_ts FROM held h JOIN transactions t USING (account_ref) WHERE t.is_deposit GROUP BY 1)
SELECT u.user_ref, s.first_account_open_date, date_trunc('month', s.first_account_open_date)::DATE AS cohort_date,
       coalesce(s.num_open_accounts, 0) AS num_open_accounts, coalesce(s.has_protected_account, false) AS has_protected_account,
       coalesce(s.has_shared_checking_account, false) AS has_shared_checking_account, coalesce(s.has_loan_accounts, false) AS has_loan_accounts,
       d.first_deposit_ts, v.channel AS first_channel, v.marketing_type AS first_marketing_type,
       u.user_ref IN (SELECT user_ref FROM flagged) AS is_fraudster
FROM (SELECT DISTINCT user_ref FROM users) u LEFT JOIN sums s USING (user_ref) LEFT JOIN deposits d USING (user_ref)
LEFT JOIN touches v ON v.visitor_ref = u.user_ref
"""
