"""Income and unemployment-benefit analyses.

Transactions carry two income markers: ``is_possible_paycheck`` and
``is_possible_unemployment`` (a benefit payment). A null marker counts as
false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, is_true, month_start, pct, ratio
from bankpulse.operators.joins import calendar_spine
from bankpulse.operators.quantiles import exact_median
from bankpulse.sources.tables import Tables


def income_flags(transactions: DataFrame) -> DataFrame:
    """Per user and month: any income, a paycheck that is not a benefit, a benefit."""
    pay = is_true("is_possible_paycheck")
    benefit = is_true("is_possible_unemployment")
    return (
        transactions.filter(F.col("user_ref").isNotNull())
        .groupBy("user_ref", month_start("transaction_date").alias("month"))
        .agg(
            F.bool_or(pay | benefit).alias("income"),
            F.bool_or(pay & ~benefit).alias("paycheck"),
            F.bool_or(benefit).alias("benefit"),
        )
    )


def income_transitions(
    transactions: DataFrame, customer_days: DataFrame, start="2023-07-01", end="2024-12-01"
) -> DataFrame:
    """Monthly counts of income states and moves from the previous month.

    The panel is every (user, month) with a daily snapshot; its flags come from
    that month's transactions. The previous month is the same user's calendar
    month before, all false if absent. Every month in [start, end] has a row.
    """
    panel = customer_days.select("user_ref", month_start("date").alias("month")).distinct()
    flags = income_flags(transactions)
    cur = panel.join(flags, ["user_ref", "month"], "left").select(
        "user_ref",
        "month",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("income", "paycheck", "benefit")],
    )
    prev = cur.select(
        "user_ref",
        F.add_months("month", 1).alias("month"),
        *[F.col(c).alias("prev_" + c) for c in ("income", "paycheck", "benefit")],
    )
    both = cur.filter(F.col("month").between(as_date(start), as_date(end))).join(
        prev, ["user_ref", "month"], "left"
    )
    p = {c: is_true("prev_" + c) for c in ("income", "paycheck", "benefit")}
    counts = both.groupBy("month").agg(
        F.count_if("income").alias("income_users"),
        F.count_if("paycheck").alias("paycheck_users"),
        F.count_if("benefit").alias("benefit_users"),
        F.count_if(p["income"] & ~F.col("income")).alias("income_to_none"),
        F.count_if(p["paycheck"] & ~F.col("income")).alias("paycheck_to_none"),
        F.count_if(p["paycheck"] & ~F.col("paycheck")).alias("paycheck_lost"),
        F.count_if(p["benefit"] & ~F.col("income")).alias("benefit_to_none"),
        F.count_if(p["benefit"] & ~F.col("benefit")).alias("benefit_lost"),
        F.count_if(p["paycheck"] & F.col("benefit") & ~F.col("paycheck")).alias("paycheck_to_benefit_only"),
    )
    months = calendar_spine(customer_days.sparkSession, start, end, "month", "month")
    metrics = [c for c in counts.columns if c != "month"]
    return months.join(counts, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in metrics]
    )


def first_time_recipients(transactions: DataFrame, since="2023-06-01") -> DataFrame:
    """Users by month of their first-ever benefit; the cutoff applies after the minimum."""
    firsts = (
        transactions.filter(is_true("is_possible_unemployment") & F.col("user_ref").isNotNull())
        .groupBy("user_ref")
        .agg(F.min("transaction_date").alias("first_date"))
        .filter(F.col("first_date") >= as_date(since))
    )
    return firsts.groupBy(month_start("first_date").alias("month")).agg(F.count(F.lit(1)).alias("users"))


def tenured_recipients(
    transactions: DataFrame, users: DataFrame, enrolled_before="2023-06-01", start="2023-06-01", end="2024-12-31"
) -> DataFrame:
    """Monthly benefit recipients among earlier enrollees with an open account."""
    tenured = users.filter(
        (F.col("first_account_open_date") < as_date(enrolled_before)) & (F.col("num_open_accounts") > 0)
    ).select("user_ref")
    benefits = transactions.filter(
        is_true("is_possible_unemployment")
        & F.col("transaction_date").between(as_date(start), as_date(end))
    )
    return (
        benefits.join(tenured, "user_ref", "left_semi")
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(F.count_distinct("user_ref").alias("recipients"))
    )


def product_flags() -> dict[str, Column]:
    """Product-adoption flags of a customer-day row."""
    return {
        "has_protected_account": F.col("has_protected_account"),
        "has_shared_account": F.col("has_shared_account"),
        "loan": F.col("num_loan_accounts") > 0,
        "expense_goal": F.col("num_expense_goals") > 0,
        "standard_goal": F.col("num_standard_goals") > 0,
        "multi_account": F.col("num_open_accounts") > 1,
        "swiped": F.col("swipe_count") > 0,
    }


def recipient_product_profile(
    transactions: DataFrame, customer_days: DataFrame, start="2024-01-01", end="2024-06-30", on_date="2024-06-30"
) -> DataFrame:
    """Adoption rate of each product flag among benefit recipients on a date.

    Columns: flag, recipients (rows with a non-null flag), percent.
    """
    recipients = (
        transactions.filter(
            is_true("is_possible_unemployment")
            & F.col("transaction_date").between(as_date(start), as_date(end))
            & F.col("user_ref").isNotNull()
        )
        .select("user_ref")
        .distinct()
    )
    snapshot = (
        customer_days.filter(F.col("date") == as_date(on_date))
        .join(recipients, "user_ref", "left_semi")
        .dropDuplicates(["user_ref"])
        .select("user_ref", *[e.cast("boolean").alias(k) for k, e in product_flags().items()])
    )
    long = snapshot.unpivot(["user_ref"], list(product_flags()), "flag", "value").filter(F.col("value").isNotNull())
    return long.groupBy("flag").agg(
        F.count(F.lit(1)).alias("recipients"),
        (F.avg(F.col("value").cast("double")) * 100).alias("percent"),
    )


def regional_benefit_rate(
    transactions: DataFrame, users: DataFrame, start="2024-01-01", end="2024-06-30"
) -> DataFrame:
    """Benefit recipients over users with any income, by state.

    Both kinds of income are limited to the window and to users enrolled
    before its start. A null state is its own row.
    """
    eligible = users.filter(F.col("first_account_open_date") < as_date(start)).select("user_ref", "state")
    income = transactions.filter(
        F.col("transaction_date").between(as_date(start), as_date(end))
        & (is_true("is_possible_paycheck") | is_true("is_possible_unemployment"))
    )
    per_user = income.groupBy("user_ref").agg(F.bool_or(is_true("is_possible_unemployment")).alias("benefit"))
    return (
        per_user.join(eligible, "user_ref")
        .groupBy("state")
        .agg(F.count_if("benefit").alias("recipients"), F.count(F.lit(1)).alias("earners"))
        .withColumn("rate", ratio("recipients", "earners"))
    )


def savings_rate(customer_days: DataFrame) -> DataFrame:
    """Median share of credits kept per user, by month, over two-month spans.

    Each user-month adds the previous calendar month's sums; a month with no
    predecessor drops. rate = 100 * (credits - debits) / credits, NULL at zero
    credits. Columns: month, users (non-null rates), median_rate.
    """
    monthly = customer_days.groupBy("user_ref", month_start("date").alias("month")).agg(
        F.sum("credit_volume").alias("credits"), F.sum("debit_volume").alias("debits")
    )
    prev = monthly.select(
        "user_ref",
        F.add_months("month", 1).alias("month"),
        F.col("credits").alias("prev_credits"),
        F.col("debits").alias("prev_debits"),
    )
    spans = monthly.join(prev, ["user_ref", "month"]).withColumn(
        "rate",
        pct(
            F.col("credits") + F.col("prev_credits") - F.col("debits") - F.col("prev_debits"),
            F.col("credits") + F.col("prev_credits"),
        ),
    )
    rated = spans.filter(F.col("rate").isNotNull())
    counts = spans.groupBy("month").agg(F.count("rate").alias("users"))
    medians = exact_median(rated, ["month"], "rate", "median_rate")
    return counts.join(medians, "month", "left")


def income_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return income_transitions(t.transactions, t.customer_days)


def first_time_recipients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_time_recipients(Tables(spark, data_dir).transactions)


def tenured_recipients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tenured_recipients(t.transactions, t.users)


def recipient_product_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipient_product_profile(t.transactions, t.customer_days)


def regional_benefit_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return regional_benefit_rate(t.transactions, t.users)


def savings_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings_rate(Tables(spark, data_dir).customer_days)


# Reference SQL (DuckDB dialect) stating what the income reports return.

INCOME_TRANSITIONS_SQL = """
WITH panel AS (SELECT DISTINCT user_ref, date_trunc('month', date)::DATE AS month FROM customer_days),
flags AS (
  SELECT user_ref, date_trunc('month', transaction_date)::DATE AS month,
         bool_or(coalesce(is_possible_paycheck, false) OR coalesce(is_possible_unemployment, false)) AS income,
         bool_or(coalesce(is_possible_paycheck, false) AND NOT coalesce(is_possible_unemployment, false)) AS paycheck,
         bool_or(coalesce(is_possible_unemployment, false)) AS benefit
  FROM transactions WHERE user_ref IS NOT NULL GROUP BY 1, 2),
cur AS (
  SELECT p.user_ref, p.month, coalesce(f.income, false) AS income, coalesce(f.paycheck, false) AS paycheck,
         coalesce(f.benefit, false) AS benefit
  FROM panel p LEFT JOIN flags f USING (user_ref, month)),
both_months AS (
  SELECT c.*, coalesce(p.income, false) AS p_income, coalesce(p.paycheck, false) AS p_paycheck,
         coalesce(p.benefit, false) AS p_benefit
  FROM cur c LEFT JOIN cur p ON p.user_ref = c.user_ref AND p.month = c.month - INTERVAL 1 MONTH),
months AS (SELECT unnest(range(DATE '2023-07-01', DATE '2024-12-02', INTERVAL 1 MONTH))::DATE AS month)
SELECT m.month,
  count(b.user_ref) FILTER (WHERE income) AS income_users,
  count(b.user_ref) FILTER (WHERE paycheck) AS paycheck_users,
  count(b.user_ref) FILTER (WHERE benefit) AS benefit_users,
  count(b.user_ref) FILTER (WHERE p_income AND NOT income) AS income_to_none,
  count(b.user_ref) FILTER (WHERE p_paycheck AND NOT income) AS paycheck_to_none,
  count(b.user_ref) FILTER (WHERE p_paycheck AND NOT paycheck) AS paycheck_lost,
  count(b.user_ref) FILTER (WHERE p_benefit AND NOT income) AS benefit_to_none,
  count(b.user_ref) FILTER (WHERE p_benefit AND NOT benefit) AS benefit_lost,
  count(b.user_ref) FILTER (WHERE p_paycheck AND benefit AND NOT paycheck) AS paycheck_to_benefit_only
FROM months m LEFT JOIN both_months b ON b.month = m.month GROUP BY 1
"""

FIRST_TIME_RECIPIENTS_SQL = """
WITH firsts AS (
  SELECT user_ref, min(transaction_date) AS first_date FROM transactions
  WHERE is_possible_unemployment AND user_ref IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', first_date)::DATE AS month, count(*) AS users FROM firsts
WHERE first_date >= DATE '2023-06-01' GROUP BY 1
"""

TENURED_RECIPIENTS_SQL = """
SELECT date_trunc('month', t.transaction_date)::DATE AS month, count(DISTINCT t.user_ref) AS recipients
FROM transactions t JOIN users u USING (user_ref)
WHERE u.first_account_open_date < DATE '2023-06-01' AND u.num_open_accounts > 0
  AND t.is_possible_unemployment AND t.transaction_date BETWEEN DATE '2023-06-01' AND DATE '2024-12-31'
GROUP BY 1
"""

RECIPIENT_PRODUCT_PROFILE_SQL = """
WITH recipients AS (
  SELECT DISTINCT user_ref FROM transactions
  WHERE is_possible_unemployment AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND user_ref IS NOT NULL),
snap AS (
  SELECT cd.* FROM customer_days cd JOIN recipients USING (user_ref) WHERE cd.date = DATE '2024-06-30'),
long AS (
  SELECT 'has_protected_account' AS flag, has_protected_account AS v FROM snap
  UNION ALL SELECT 'has_shared_account', has_shared_account FROM snap
  UNION ALL SELECT 'loan', num_loan_accounts > 0 FROM snap
  UNION ALL SELECT 'expense_goal', num_expense_goals > 0 FROM snap
  UNION ALL SELECT 'standard_goal', num_standard_goals > 0 FROM snap
  UNION ALL SELECT 'multi_account', num_open_accounts > 1 FROM snap
  UNION ALL SELECT 'swiped', swipe_count > 0 FROM snap)
SELECT flag, count(v) AS recipients, 100.0 * avg(v::INT) AS percent FROM long GROUP BY 1
"""

REGIONAL_BENEFIT_RATE_SQL = """
WITH tx AS (
  SELECT t.user_ref, u.state, t.is_possible_paycheck, t.is_possible_unemployment
  FROM transactions t JOIN users u USING (user_ref)
  WHERE u.first_account_open_date < DATE '2024-01-01' AND t.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')
SELECT state,
  count(DISTINCT user_ref) FILTER (WHERE is_possible_unemployment) AS recipients,
  count(DISTINCT user_ref) FILTER (WHERE is_possible_paycheck OR is_possible_unemployment) AS earners,
  count(DISTINCT user_ref) FILTER (WHERE is_possible_unemployment)::DOUBLE
    / nullif(count(DISTINCT user_ref) FILTER (WHERE is_possible_paycheck OR is_possible_unemployment), 0) AS rate
FROM tx GROUP BY 1
HAVING count(DISTINCT user_ref) FILTER (WHERE is_possible_paycheck OR is_possible_unemployment) > 0
"""

SAVINGS_RATE_SQL = """
WITH um AS (
  SELECT user_ref, date_trunc('month', date)::DATE AS month, sum(credit_volume) AS credits, sum(debit_volume) AS debits
  FROM customer_days GROUP BY 1, 2),
spans AS (
  SELECT c.month, 100.0 * ((c.credits + p.credits) - (c.debits + p.debits)) / nullif(c.credits + p.credits, 0) AS rate
  FROM um c JOIN um p ON p.user_ref = c.user_ref AND p.month = c.month - INTERVAL 1 MONTH)
SELECT month, count(rate) AS users, quantile_cont(rate, 0.5) AS median_rate FROM spans GROUP BY 1
"""
