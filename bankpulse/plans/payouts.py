"""What each protected account in the fund-and-hold offer is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import is_true, month_start
from bankpulse.plans.offers import offer_terms
from bankpulse.sources.storage import save_table
from bankpulse.sources.tables import Tables

PROTECTED_TYPES = ("individual protected", "shared protected")


def offer_payout_list(accounts: DataFrame, account_days: DataFrame, transactions: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per protected account opened in an offer month, paid or not.

    An account is due the payout when it held the minimum at the funding deadline,
    never fell below it up to the hold deadline, was not closed by then, and has
    not been paid. Missing days and unknown balances do not break the hold.
    """
    offered = (
        accounts.filter(F.col("type").isin(*PROTECTED_TYPES))
        .dropDuplicates(["account_ref"])
        .withColumn("offer_month", month_start("open_date"))
        .join(terms, "offer_month")
        .select("account_ref", "close_date", *terms.columns)
    )
    balance = F.col("ledger_balance_eod")
    due = F.col("date") <= F.col("funding_deadline")
    holding = F.col("date").between(F.col("funding_deadline"), F.col("hold_deadline"))
    kept = (
        account_days.join(offered, "account_ref")
        .groupBy("account_ref")
        .agg(
            F.max_by(F.when(due, balance), F.when(due, F.col("date"))).alias("deadline_balance"),
            F.bool_or(holding & (balance < F.col("min_balance"))).alias("dipped"),
        )
    )
    paid = (
        transactions.filter(F.col("tran_code") == "OFFER_PAYOUT")
        .join(offered, "account_ref")
        .filter(
            (F.col("amount") == F.col("payout"))
            & F.col("transaction_date").between(F.col("hold_deadline"), F.add_months("hold_deadline", 1))
        )
        .select("account_ref", F.lit(True).alias("paid"))
        .distinct()
    )
    open_then = F.col("close_date").isNull() | (F.col("close_date") > F.col("hold_deadline"))
    return (
        offered.join(kept, "account_ref", "left")
        .join(paid, "account_ref", "left")
        .withColumn("deadline_balance", F.coalesce("deadline_balance", F.lit(0)).cast("decimal(18,2)"))
        .withColumn("funded", F.col("deadline_balance") >= F.col("min_balance"))
        .withColumn("held", F.col("funded") & ~is_true("dipped") & open_then)
        .withColumn("paid", is_true("paid"))
        .select(
            "account_ref", "offer_month", "deadline_balance", "funded", "held", "paid",
            F.when(F.col("held") & ~F.col("paid"), F.col("payout")).otherwise(0).cast("decimal(18,2)").alias("amount_due"),
        )
    )


def offer_payout_list_job(spark: SparkSession, data_dir: str, table: str = "offer_payout_list") -> DataFrame:
    """Build the payout list and store it as a table."""
    t = Tables(spark, data_dir)
    return save_table(offer_payout_list(t.accounts, t.account_days, t.transactions, offer_terms(spark)), table)


# What the list holds, in DuckDB's SQL.
OFFER_PAYOUT_LIST_SQL = """
WITH offers(offer_month, payout, funding, hold) AS (VALUES
  (DATE '2023-07-01', 250, DATE '2023-08-15', DATE '2023-10-31'),
  (DATE '2023-08-01', 250, DATE '2023-09-16', DATE '2023-12-31'),
  (DATE '2023-09-01', 150, DATE '2023-10-15', DATE '2023-12-31')),
offered AS (
  SELECT DISTINCT a.account_ref, a.close_date, o.* FROM accounts a JOIN offers o ON date_trunc('month', a.open_date) = o.offer_month
  WHERE a.type IN ('individual protected', 'shared protected')),
latest AS (
  SELECT DISTINCT ON (o.account_ref) o.account_ref, d.ledger_balance_eod AS balance
  FROM offered o JOIN account_days d ON d.account_ref = o.account_ref AND d.date <= o.funding ORDER BY o.account_ref, d.date DESC),
judged AS (
  SELECT o.*, coalesce(l.balance, 0) AS deadline_balance,
         NOT EXISTS (FROM account_days d WHERE d.account_ref = o.account_ref AND d.date BETWEEN o.funding AND o.hold
                     AND d.ledger_balance_eod < 10000) AND (o.close_date IS NULL OR o.close_date > o.hold) AS unbroken,
         EXISTS (FROM transactions t WHERE t.account_ref = o.account_ref AND t.tran_code = 'OFFER_PAYOUT'
                 AND t.amount = o.payout AND t.transaction_date BETWEEN o.hold AND o.hold + INTERVAL 1 MONTH) AS paid
  FROM offered o LEFT JOIN latest l USING (account_ref))
SELECT account_ref, offer_month, deadline_balance, deadline_balance >= 10000 AS funded,
       deadline_balance >= 10000 AND unbroken AS held, paid,
       CASE WHEN deadline_balance >= 10000 AND unbroken AND NOT paid THEN payout ELSE 0 END AS amount_due
FROM judged
"""
