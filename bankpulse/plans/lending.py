"""Ledger and balance analyses: loan balances, overdraft eligibility,
forward-filled balances, balance-state transitions and savings-offer
retention.

Per-account series are processed with windows partitioned by the account, so
each account's history is handled inside one task after a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, is_true, month_start, pct
from bankpulse.operators.stats import pooled_t, yates_chi2
from bankpulse.operators.windows import forward_fill, previous, rolling_sum, running_sum
from bankpulse.functions.pvalues import chi2_pvalue, t_pvalue
from bankpulse.sources.storage import save_table, shared_dir
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"
SPAN_END = "2024-12-31"


def loan_ledger(accounts: DataFrame, transactions: DataFrame, excluded_campaign: str = "staff_pilot") -> DataFrame:
    """Ledger entries of each loan: principal at opening, then payments.

    Postings identical in account, time and amount are one entry.
    Columns: account_ref, campaign_name, entry_date, amount.
    """
    loans = accounts.filter(
        (F.col("type") == "loan")
        & (F.col("campaign_name").isNull() | (F.col("campaign_name") != excluded_campaign))
    )
    principal = loans.filter(F.col("loan_amount").isNotNull()).select(
        "account_ref", "campaign_name", F.col("open_date").alias("entry_date"), F.col("loan_amount").alias("amount")
    )
    payments = (
        transactions.filter(F.col("tran_code") == "LOAN_PMT")
        .select("account_ref", "transaction_ts", "transaction_date", "amount")
        .dropDuplicates(["account_ref", "transaction_ts", "amount"])
        .join(loans.select("account_ref", "campaign_name"), "account_ref")
        .select("account_ref", "campaign_name", F.col("transaction_date").alias("entry_date"), "amount")
    )
    return principal.unionByName(payments)


def loan_daily_balance(accounts: DataFrame, transactions: DataFrame, end=SPAN_END) -> DataFrame:
    """Outstanding balance per campaign and day.

    Entries are totalled per campaign and day first, so the running sum runs
    over a campaign-by-calendar table, not over postings. Every date from the
    campaign's first loan opening through ``end`` has a row; a null campaign
    is its own group. Columns: date, campaign_name, balance.
    """
    loans = accounts.filter(F.col("type") == "loan")
    ledger = loan_ledger(accounts, transactions)
    daily = ledger.groupBy("campaign_name", "entry_date").agg(F.sum("amount").alias("net"))
    first_open = (
        loans.filter(F.col("campaign_name").isNull() | (F.col("campaign_name") != "staff_pilot"))
        .groupBy("campaign_name")
        .agg(F.min("open_date").alias("first_open"))
    )
    first_entry = daily.groupBy("campaign_name").agg(F.min("entry_date").alias("first_entry"))
    bounds = first_open.join(
        first_entry, first_open["campaign_name"].eqNullSafe(first_entry["campaign_name"]), "left"
    ).select(
        first_open["campaign_name"],
        "first_open",
        F.coalesce(F.least("first_open", "first_entry"), F.col("first_open")).alias("spine_start"),
    )
    spine = bounds.withColumn(
        "date", F.explode(F.sequence("spine_start", F.greatest(F.col("spine_start"), as_date(end))))
    ).filter(F.col("date") <= as_date(end))
    joined = spine.join(
        daily,
        spine["campaign_name"].eqNullSafe(daily["campaign_name"]) & (spine["date"] == daily["entry_date"]),
        "left",
    ).select(spine["campaign_name"], "date", "first_open", F.coalesce("net", F.lit(0)).alias("net"))
    return (
        joined.withColumn("balance", running_sum(F.col("net"), ["campaign_name"], ["date"]).cast("decimal(18,2)"))
        .filter(F.col("date") >= F.col("first_open"))
        .select("date", "campaign_name", "balance")
    )


def checking_accounts(accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    return accounts.filter(
        F.col("type").isin("individual checking", "shared checking")
        & (F.col("open_date") < as_date(as_of))
        & F.col("close_date").isNull()
    )


def overdraft_eligibility(
    accounts: DataFrame,
    account_days: DataFrame,
    as_of=AS_OF,
    window: int = 30,
    min_deposit: float = 400,
    min_swipes: int = 1,
    report_days: int = 90,
) -> DataFrame:
    """Daily eligible checking accounts and those that just lost eligibility.

    An account is eligible on a snapshot when its last ``window`` snapshots
    (rows, not days) hold deposits of at least ``min_deposit`` and at least
    ``min_swipes`` swipes. The report filter comes after the windows, so early
    report days see their full history. Columns: date, type, accounts,
    eligible, eligible_prior, lost.
    """
    keep = checking_accounts(accounts, as_of).select("account_ref")
    days = account_days.filter(F.col("date") < as_date(as_of)).join(keep, "account_ref", "left_semi")
    deposits = rolling_sum(F.coalesce("deposit_amount", F.lit(0)), ["account_ref"], ["date"], window)
    swipes = rolling_sum(F.coalesce("swipe_count", F.lit(0)), ["account_ref"], ["date"], window)
    flagged = days.withColumn("eligible", (deposits >= min_deposit) & (swipes >= min_swipes))
    flagged = flagged.withColumn("prior", previous(F.col("eligible"), ["account_ref"], ["date"], False))
    report = flagged.filter(F.col("date") >= F.date_sub(as_date(as_of), report_days))
    return report.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("eligible").alias("eligible"),
        F.count_if("prior").alias("eligible_prior"),
        F.count_if(F.col("prior") & ~F.col("eligible")).alias("lost"),
    )


def balance_forward_fill(account_days: DataFrame) -> DataFrame:
    """Every calendar date of each account, balance carried forward.

    One window over the account's snapshots gives each row the last known
    balance and the next snapshot date; the row then expands to the days up
    to that next snapshot. No spine join, one shuffle. Before any known
    balance the value is 0. Columns: account_ref, date, balance.
    """
    w = Window.partitionBy("account_ref").orderBy("date")
    rows = account_days.select("account_ref", "date", "ledger_balance_eod").withColumn(
        "known", forward_fill(F.col("ledger_balance_eod"), ["account_ref"], ["date"])
    ).withColumn("next_date", F.lead("date").over(w))
    rows = rows.filter(F.col("next_date").isNull() | (F.col("next_date") > F.col("date")))
    last = F.coalesce(F.date_sub("next_date", 1), F.col("date"))
    return rows.select(
        "account_ref",
        F.explode(F.sequence("date", last)).alias("date"),
        F.coalesce("known", F.lit(0)).cast("decimal(18,2)").alias("balance"),
    )


def balance_state(c) -> F.Column:
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c < 0, F.lit("negative"))
        .when(c == 0, F.lit("zero"))
        .otherwise(F.lit("positive"))
    )


def state_transitions(account_days: DataFrame) -> DataFrame:
    """Accounts moving between balance states from one snapshot to the next.

    Columns: date, from_state, to_state, accounts (from = to included; the
    first snapshot of an account has no transition).
    """
    states = account_days.select("account_ref", "date", balance_state(F.col("ledger_balance_eod")).alias("to_state"))
    moved = states.withColumn("from_state", previous(F.col("to_state"), ["account_ref"], ["date"]))
    return (
        moved.filter(F.col("from_state").isNotNull())
        .groupBy("date", "from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


PROTECTED_TYPES = ("individual protected", "shared protected")


def offer_accounts(accounts: DataFrame, transactions: DataFrame, account_days: DataFrame) -> DataFrame:
    """Paid-out protected accounts with a balance on their hold date.

    offer_month is the month of the earliest payout; the hold date is the
    last day of the following month. Columns: account_ref, type, offer_month,
    hold_date, hold_balance.
    """
    payouts = (
        transactions.filter(F.col("tran_code") == "OFFER_PAYOUT")
        .groupBy("account_ref")
        .agg(F.min("transaction_date").alias("first_payout"))
    )
    offers = (
        accounts.filter(F.col("type").isin(*PROTECTED_TYPES))
        .select("account_ref", "type")
        .join(payouts, "account_ref")
        .withColumn("offer_month", month_start("first_payout"))
        .withColumn("hold_date", F.date_sub(F.add_months("offer_month", 2), 1))
    )
    hold = account_days.select(
        "account_ref", F.col("date").alias("hold_date"), F.col("ledger_balance_eod").alias("hold_balance")
    ).dropDuplicates(["account_ref", "hold_date"])
    return offers.join(hold, ["account_ref", "hold_date"]).select(
        "account_ref", "type", "offer_month", "hold_date", "hold_balance"
    )


def day_n_balances(offers: DataFrame, account_days: DataFrame, day: int, maintained_at: float = 10000) -> DataFrame:
    """Balance ``day`` days after the hold date; a missing row counts as 0
    (a row with an unknown balance stays unknown). Stored once, for the summary
    and the tests."""
    day_n = account_days.select(
        "account_ref",
        F.col("date").alias("day_n_date"),
        F.col("ledger_balance_eod").alias("raw_n"),
        F.lit(True).alias("has_day_n"),
    ).dropDuplicates(["account_ref", "day_n_date"])
    shared_dir(offers.sparkSession)
    return (
        offers.withColumn("day_n_date", F.date_add("hold_date", day))
        .join(day_n, ["account_ref", "day_n_date"], "left")
        .withColumn("has_day_n", is_true("has_day_n"))
        .withColumn(
            "balance_n", F.when(F.col("has_day_n"), F.col("raw_n")).otherwise(F.lit(0)).cast("double")
        )
        .withColumn("maintained", F.col("balance_n") >= maintained_at)
        .withColumn("change", F.col("balance_n") - F.col("hold_balance").cast("double"))
        .checkpoint()
    )


def _type_tests(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """p-values comparing individual with shared protected accounts over all months.

    One aggregation to a single row of moments and cell counts; callers read
    that row and attach its p-values to the per-month summary.
    """
    a = F.col("type") == PROTECTED_TYPES[0]
    b = F.col("type") == PROTECTED_TYPES[1]
    aggs = [
        F.count_if(a & F.col("maintained")).alias("at"),
        F.count_if(a & ~F.col("maintained")).alias("af"),
        F.count_if(b & F.col("maintained")).alias("bt"),
        F.count_if(b & ~F.col("maintained")).alias("bf"),
    ]
    for name, col in measures.items():
        v = F.col(col)
        aggs += [
            F.count(F.when(a, v)).alias(f"{name}_n1"),
            F.avg(F.when(a, v)).alias(f"{name}_m1"),
            F.var_samp(F.when(a, v)).alias(f"{name}_v1"),
            F.count(F.when(b, v)).alias(f"{name}_n2"),
            F.avg(F.when(b, v)).alias(f"{name}_m2"),
            F.var_samp(F.when(b, v)).alias(f"{name}_v2"),
        ]
    tests = rows.agg(*aggs)
    out = [chi2_pvalue(yates_chi2(F.col("at"), F.col("af"), F.col("bt"), F.col("bf")), 1).alias("p_maintained")]
    for name in measures:
        t, dof = pooled_t(*[F.col(f"{name}_{s}") for s in ("n1", "m1", "v1", "n2", "m2", "v2")])
        out.append(t_pvalue(t, dof).alias(f"p_{name}"))
    return tests.select(*out)


def offer_retention(
    accounts: DataFrame, account_days: DataFrame, transactions: DataFrame, day: int = 60
) -> DataFrame:
    """Balance kept ``day`` days after the offer hold date, individual against
    shared protected accounts.

    Columns: type, offer_month, accounts, maintained_rate, mean_change,
    p_maintained (Yates chi-square) and p_change (pooled t-test), the tests
    comparing the two types over all months.
    """
    rows = day_n_balances(offer_accounts(accounts, transactions, account_days), account_days, day)
    summary = rows.groupBy("type", "offer_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("maintained").cast("double")).alias("maintained_rate"),
        F.avg("change").alias("mean_change"),
    )
    tests = _type_tests(rows, {"change": "change"}).first()
    return summary.select(
        "type", "offer_month", "accounts", "maintained_rate", "mean_change",
        F.lit(tests.p_maintained).cast("double").alias("p_maintained"),
        F.lit(tests.p_change).cast("double").alias("p_change"),
    )


def offer_retention_new_customers(
    accounts: DataFrame,
    account_days: DataFrame,
    transactions: DataFrame,
    user_accounts: DataFrame,
    users: DataFrame,
    day: int = 200,
) -> DataFrame:
    """Offer retention for households newly enrolled at the offer start.

    Keeps accounts whose owners' earliest enrollment is on or after the offer
    month. pct_change exists only when a day-N row exists, so its mean and
    test cover survivors only.
    """
    offers = offer_accounts(accounts, transactions, account_days)
    household_start = (
        user_accounts.select("account_ref", "user_ref")
        .join(users.select("user_ref", "first_account_open_date"), "user_ref")
        .groupBy("account_ref")
        .agg(F.min("first_account_open_date").alias("household_start"))
    )
    offers = offers.join(household_start, "account_ref").filter(F.col("household_start") >= F.col("offer_month"))
    rows = day_n_balances(offers, account_days, day).withColumn(
        "pct_change",
        F.when(F.col("has_day_n"), pct(F.col("change"), F.col("hold_balance"))),
    )
    summary = rows.groupBy("type", "offer_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("maintained").cast("double")).alias("maintained_rate"),
        F.avg("change").alias("mean_change"),
        F.avg("pct_change").alias("mean_pct_change"),
    )
    tests = _type_tests(rows, {"change": "change", "pct": "pct_change"}).first()
    return summary.select(
        "type", "offer_month", "accounts", "maintained_rate", "mean_change", "mean_pct_change",
        *[F.lit(tests[c]).cast("double").alias(c) for c in ("p_maintained", "p_change", "p_pct")],
    )


def loan_daily_balance_job(spark: SparkSession, data_dir: str, table: str = "loan_daily_balance") -> DataFrame:
    """Compute the daily loan balance and store it as a table."""
    t = Tables(spark, data_dir)
    return save_table(loan_daily_balance(t.accounts, t.transactions), table)


def overdraft_eligibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return overdraft_eligibility(t.accounts, t.account_days)


def balance_forward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_forward_fill(Tables(spark, data_dir).account_days)


def state_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_transitions(Tables(spark, data_dir).account_days)


def offer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return offer_retention(t.accounts, t.account_days, t.transactions)


def offer_retention_new_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return offer_retention_new_customers(t.accounts, t.account_days, t.transactions, t.user_accounts, t.users)


# Reference SQL (DuckDB dialect) stating what the ledger reports return.

LOAN_DAILY_BALANCE_SQL = """
WITH loans AS (
  SELECT account_ref, campaign_name, open_date, loan_amount FROM accounts
  WHERE type = 'loan' AND (campaign_name IS NULL OR campaign_name <> 'staff_pilot')),
entries AS (
  SELECT campaign_name, open_date AS d, loan_amount AS amount FROM loans WHERE loan_amount IS NOT NULL
  UNION ALL
  SELECT l.campaign_name, p.transaction_date, p.amount
  FROM (SELECT DISTINCT ON (account_ref, transaction_ts, amount) account_ref, transaction_ts, transaction_date, amount
        FROM transactions WHERE tran_code = 'LOAN_PMT') p
  JOIN loans l USING (account_ref)),
spine AS (
  SELECT campaign_name, unnest(range(min(open_date), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS date
  FROM loans GROUP BY campaign_name)
SELECT s.date, s.campaign_name,
       coalesce((SELECT sum(e.amount) FROM entries e WHERE e.campaign_name IS NOT DISTINCT FROM s.campaign_name AND e.d <= s.date), 0)::DECIMAL(18,2) AS balance
FROM spine s
"""

OVERDRAFT_ELIGIBILITY_SQL = """
WITH acc AS (
  SELECT account_ref FROM accounts
  WHERE type IN ('individual checking', 'shared checking') AND open_date < DATE '2025-01-01' AND close_date IS NULL),
rows AS (
  SELECT d.account_ref, d.date, d.type,
         sum(coalesce(d.deposit_amount, 0)) OVER w >= 400 AND sum(coalesce(d.swipe_count, 0)) OVER w >= 1 AS eligible
  FROM account_days d JOIN acc USING (account_ref) WHERE d.date < DATE '2025-01-01'
  WINDOW w AS (PARTITION BY d.account_ref ORDER BY d.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
flagged AS (
  SELECT *, coalesce(lag(eligible) OVER (PARTITION BY account_ref ORDER BY date), false) AS prior FROM rows)
SELECT date, type, count(*) AS accounts, count(*) FILTER (WHERE eligible) AS eligible,
       count(*) FILTER (WHERE prior) AS eligible_prior, count(*) FILTER (WHERE prior AND NOT eligible) AS lost
FROM flagged WHERE date >= DATE '2025-01-01' - INTERVAL 90 DAY GROUP BY 1, 2
"""

BALANCE_FORWARD_FILL_SQL = """
WITH spans AS (SELECT account_ref, min(date) AS lo, max(date) AS hi FROM account_days GROUP BY 1),
days AS (SELECT account_ref, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM spans),
joined AS (
  SELECT d.account_ref, d.date, a.ledger_balance_eod FROM days d
  LEFT JOIN account_days a ON a.account_ref = d.account_ref AND a.date = d.date)
SELECT account_ref, date,
       coalesce(last_value(ledger_balance_eod IGNORE NULLS) OVER (PARTITION BY account_ref ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DECIMAL(18,2) AS balance
FROM joined
"""

STATE_TRANSITIONS_SQL = """
WITH s AS (
  SELECT account_ref, date,
         CASE WHEN ledger_balance_eod IS NULL THEN 'unknown' WHEN ledger_balance_eod < 0 THEN 'negative'
              WHEN ledger_balance_eod = 0 THEN 'zero' ELSE 'positive' END AS to_state
  FROM account_days),
m AS (SELECT *, lag(to_state) OVER (PARTITION BY account_ref ORDER BY date) AS from_state FROM s)
SELECT date, from_state, to_state, count(*) AS accounts FROM m WHERE from_state IS NOT NULL GROUP BY 1, 2, 3
"""

_OFFER_ROWS_SQL = """
WITH payouts AS (SELECT account_ref, min(transaction_date) AS first_payout FROM transactions WHERE tran_code = 'OFFER_PAYOUT' GROUP BY 1),
offers AS (
  SELECT a.account_ref, a.type, date_trunc('month', p.first_payout)::DATE AS offer_month,
         (date_trunc('month', p.first_payout) + INTERVAL 2 MONTH - INTERVAL 1 DAY)::DATE AS hold_date
  FROM accounts a JOIN payouts p USING (account_ref) WHERE a.type IN ('individual protected', 'shared protected')),
held AS (
  SELECT o.*, d.ledger_balance_eod::DOUBLE AS hold_balance FROM offers o
  JOIN account_days d ON d.account_ref = o.account_ref AND d.date = o.hold_date {extra}),
rows AS (
  SELECT h.*, n.account_ref IS NOT NULL AS has_n,
         CASE WHEN n.account_ref IS NULL THEN 0 ELSE n.ledger_balance_eod::DOUBLE END AS balance_n
  FROM held h LEFT JOIN account_days n ON n.account_ref = h.account_ref AND n.date = h.hold_date + INTERVAL {day} DAY)
"""

OFFER_RETENTION_SUMMARY_SQL = _OFFER_ROWS_SQL.format(extra="", day=60) + """
SELECT type, offer_month, count(*) AS accounts, avg((balance_n >= 10000)::DOUBLE) AS maintained_rate,
       avg(balance_n - hold_balance) AS mean_change
FROM rows GROUP BY 1, 2
"""

OFFER_RETENTION_NEW_CUSTOMERS_SUMMARY_SQL = _OFFER_ROWS_SQL.format(
    extra="""WHERE (SELECT min(u.first_account_open_date) FROM user_accounts ua JOIN users u USING (user_ref)
                 WHERE ua.account_ref = o.account_ref) >= o.offer_month""",
    day=200,
) + """
SELECT type, offer_month, count(*) AS accounts, avg((balance_n >= 10000)::DOUBLE) AS maintained_rate,
       avg(balance_n - hold_balance) AS mean_change,
       avg(CASE WHEN has_n THEN 100.0 * (balance_n - hold_balance) / nullif(hold_balance, 0) END) AS mean_pct_change
FROM rows GROUP BY 1, 2
"""
