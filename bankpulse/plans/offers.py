"""The fund-and-hold offer: its terms, and who may get its email."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import is_true, month_start
from bankpulse.operators.joins import last_before

# For each opening month: account types (a pattern), minimum balance, payout, date
# of the email, funding deadline and hold deadline.
OFFERS = [
    ("2023-07-01", "%checking", 10000, 250, "2023-07-29", "2023-08-15", "2023-10-31"),
    ("2023-08-01", "%checking", 10000, 250, "2023-08-29", "2023-09-16", "2023-12-31"),
    ("2023-09-01", "%checking", 10000, 150, "2023-09-25", "2023-10-15", "2023-12-31"),
]


def offer_terms(spark: SparkSession, offers=OFFERS) -> DataFrame:
    """The terms as a typed table; one row a month, so broadcast."""
    day = dt.date.fromisoformat
    rows = [(day(m), types, float(b), float(p), day(e), day(f), day(h)) for m, types, b, p, e, f, h in offers]
    schema = (
        "offer_month date, account_types string, min_balance double, payout double, "
        "email_date date, funding_deadline date, hold_deadline date"
    )
    return F.broadcast(spark.createDataFrame(rows, schema))


def offer_email_list(accounts: DataFrame, user_accounts: DataFrame, preferences: DataFrame, terms: DataFrame) -> DataFrame:
    """Accounts opened in an offer month, and whether the offer's email may go to their owners.

    ``preferences`` is a log of (user_ref, changed_ts, unsubscribed). What counts is
    an owner's last change before the day of the email; of changes at one time,
    unsubscribing wins, and without changes an owner is subscribed. One unsubscribed
    owner is enough to leave the account out.
    Columns: account_ref, offer_month, email_date, owners, unsubscribed_owners, send.
    """
    offered = (
        accounts.dropDuplicates(["account_ref"])
        .join(terms, (month_start("open_date") == F.col("offer_month")) & F.expr("type ILIKE account_types"))
        .select("account_ref", "open_date", "close_date", "offer_month", "email_date")
    )
    owners = user_accounts.select("account_ref", "user_ref").distinct().join(offered.select("account_ref", "email_date"), "account_ref")
    settings = last_before(owners, preferences, "user_ref", "email_date", "changed_ts", "unsubscribed")
    counts = owners.join(settings, ["user_ref", "email_date"]).groupBy("account_ref").agg(
        F.count(F.lit(1)).alias("owners"), F.count_if(is_true("unsubscribed")).alias("unsubscribed_owners")
    )
    open_then = (F.col("open_date") <= F.col("email_date")) & (F.col("close_date").isNull() | (F.col("close_date") > F.col("email_date")))
    return (
        offered.join(counts, "account_ref", "left")
        .fillna(0, ["owners", "unsubscribed_owners"])
        .select(
            "account_ref", "offer_month", "email_date", "owners", "unsubscribed_owners",
            ((F.col("owners") > 0) & (F.col("unsubscribed_owners") == 0) & open_then).alias("send"),
        )
    )
