"""Loan statements: every entry of a loan in order, with its rank and the balance after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.sources.tables import Tables


def loan_statement(accounts: DataFrame, transactions: DataFrame, excluded_campaign: str = "staff_pilot") -> DataFrame:
    """Principal and payments of each loan, in order of time.

    Entries at the same time share their rank and balance, and the next rank skips
    as many. Postings equal in account, time and amount are one. A loan without an
    amount has a principal of 0. A loan's entries fit in one task; loans are spread.
    Columns: account_ref, campaign_name, entry, entry_ts, amount, balance, entry_rank.
    """
    campaign = F.col("campaign_name")
    loans = accounts.filter((F.col("type") == "loan") & (campaign.isNull() | (campaign != excluded_campaign))).dropDuplicates(["account_ref"])
    principal = loans.select(
        "account_ref", "campaign_name", F.lit("principal").alias("entry"), F.col("open_ts").alias("entry_ts"),
        F.coalesce("loan_amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )
    payments = (
        transactions.filter(F.col("tran_code") == "LOAN_PMT")
        .select("account_ref", F.lit("payment").alias("entry"), F.col("transaction_ts").alias("entry_ts"), "amount")
        .distinct()
        .join(loans.select("account_ref", "campaign_name"), "account_ref")
    )
    in_time = Window.partitionBy("account_ref").orderBy("entry_ts")
    # The default frame of an ordered window takes in all rows of the same time.
    return principal.unionByName(payments).select(
        "account_ref", "campaign_name", "entry", "entry_ts", "amount",
        F.sum("amount").over(in_time).cast("decimal(28,2)").alias("balance"),
        F.rank().over(in_time).cast("long").alias("entry_rank"),
    )


def loan_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loan_statement(t.accounts, t.transactions)


# What the statements hold, in DuckDB's SQL.
LOAN_STATEMENT_SQL = """
WITH loans AS (
  SELECT DISTINCT account_ref, campaign_name, open_ts, coalesce(loan_amount, 0) AS amount FROM accounts
  WHERE type = 'loan' AND campaign_name IS DISTINCT FROM 'staff_pilot'),
entries AS (
  SELECT account_ref, campaign_name, 'principal' AS entry, open_ts AS entry_ts, amount FROM loans
  UNION ALL
  SELECT DISTINCT l.account_ref, l.campaign_name, 'payment', t.transaction_ts, t.amount
  FROM transactions t JOIN loans l USING (account_ref) WHERE t.tran_code = 'LOAN_PMT')
SELECT e.account_ref, e.campaign_name, e.entry, e.entry_ts, e.amount,
       (SELECT sum(o.amount) FROM entries o WHERE o.account_ref = e.account_ref AND o.entry_ts <= e.entry_ts) AS balance,
       1 + (SELECT count(*) FROM entries o WHERE o.account_ref = e.account_ref AND o.entry_ts < e.entry_ts) AS entry_rank
FROM entries e
"""
