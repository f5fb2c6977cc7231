"""Monthly KPI reports over the daily customer and account snapshots.

Each report is one scan of a snapshot table, reduced to user-month grain where
the definition needs it, then to month grain. Months are the first day of the
calendar month. Every ``*_job(spark, data_dir)`` runs a report with its
standard parameters over the tables under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import (
    TARGET_REVENUE,
    as_date,
    is_true,
    month_start,
    monthly_revenue,
    months_crossed,
    pct,
    ratio,
    year_start,
)
from bankpulse.operators.quantiles import exact_median
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"
SPAN_END = "2024-12-31"


def _open_rows(customer_days: DataFrame) -> DataFrame:
    return customer_days.filter(F.col("num_open_accounts") > 0)


def customer_count(customer_days: DataFrame) -> DataFrame:
    """Users with an open account per month: month, customer_count."""
    return (
        _open_rows(customer_days)
        .groupBy(month_start("date").alias("month"))
        .agg(F.count_distinct("user_ref").alias("customer_count"))
    )


def shared_account_rate(customer_days: DataFrame) -> DataFrame:
    """Shared-account holders among open users per month.

    Columns: month, total_users, shared_users, shared_freq (percent).
    """
    per_user = customer_days.groupBy(month_start("date").alias("month"), "user_ref").agg(
        F.bool_or(F.col("num_open_accounts") > 0).alias("is_open"),
        F.bool_or(is_true("has_shared_account")).alias("is_shared"),
    )
    return (
        per_user.groupBy("month")
        .agg(
            F.count_if("is_open").alias("total_users"),
            F.count_if(F.col("is_open") & F.col("is_shared")).alias("shared_users"),
        )
        .withColumn("shared_freq", pct("shared_users", "total_users"))
    )


def enrollments(users: DataFrame) -> DataFrame:
    """New customers per enrollment month: month, users."""
    return (
        users.filter(F.col("first_account_open_date").isNotNull())
        .groupBy(month_start("first_account_open_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def average_deposits(customer_days: DataFrame, as_of=AS_OF) -> DataFrame:
    """Thirty times the mean daily deposit of open users, per complete month.

    Columns: month, average_deposits (rounded half up to cents, from the exact sum).
    """
    complete = _open_rows(customer_days).filter(F.col("date") < month_start(as_date(as_of)))
    months = complete.groupBy(month_start("date").alias("month")).agg(
        (F.sum("deposit_amount") * 100).cast("decimal(28,0)").alias("cents"), F.count("deposit_amount").cast("decimal(12,0)").alias("days")
    )
    # A mean kept to a few decimals would be rounded twice; whole cents are not.
    rounded = F.expr("sign(cents) * ((60 * abs(cents) + days) DIV (2 * days))")
    return months.select("month", (rounded.cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("average_deposits"))


def average_swipes(customer_days: DataFrame) -> DataFrame:
    """Swipes per open user-day scaled to a 30-day month: month, avg_swipe_ct."""
    return _open_rows(customer_days).groupBy(month_start("date").alias("month")).agg(
        (F.avg(F.col("swipe_count").cast("double")) * 30).alias("avg_swipe_ct")
    )


def user_month_balances(customer_days: DataFrame) -> DataFrame:
    """Per user and month, the mean of non-null end-of-day balances (adb)."""
    return (
        customer_days.filter(F.col("balance_eod").isNotNull())
        .groupBy("user_ref", month_start("date").alias("month"))
        .agg(F.avg(F.col("balance_eod").cast("double")).alias("adb"))
    )


def average_daily_balance(customer_days: DataFrame) -> DataFrame:
    """Mean and exact median of per-user monthly balances.

    Columns: month, average_balance, median_balance.
    """
    adb = user_month_balances(customer_days)
    means = adb.groupBy("month").agg(F.avg("adb").alias("average_balance"))
    medians = exact_median(adb, ["month"], "adb", "median_balance")
    return means.join(medians, "month", "left")


def _with_cohort_types(df: DataFrame, open_col: str = "first_account_open_date") -> DataFrame:
    """One copy of each row per cohort type: calendar month and calendar year.

    Meant for sums by month, not for daily rows: those would be doubled.
    """
    kinds = F.array(
        F.struct(F.lit("month").alias("cohort_type"), month_start(open_col).alias("cohort")),
        F.struct(F.lit("year").alias("cohort_type"), year_start(open_col).alias("cohort")),
    )
    return df.withColumn("_k", F.explode(kinds)).select("*", "_k.cohort_type", "_k.cohort").drop("_k")


def balance_by_cohort(customer_days: DataFrame, users: DataFrame) -> DataFrame:
    """Average daily balance by cohort and 30-day month of tenure.

    Columns: cohort_type ('month' or 'year'), cohort, cohort_year,
    months_enrolled, adb.
    """
    rows = customer_days.select("user_ref", "date", "balance_eod").join(
        users.filter(F.col("first_account_open_date").isNotNull()).select(
            "user_ref", "first_account_open_date"
        ),
        "user_ref",
    )
    rows = rows.withColumn(
        "months_enrolled",
        F.floor(F.datediff("date", "first_account_open_date") / 30).cast("int"),
    )
    monthly = rows.groupBy(month_start("first_account_open_date").alias("first_account_open_date"), "months_enrolled").agg(
        F.sum("balance_eod").alias("balance"), F.count("balance_eod").alias("days")
    )
    return (
        _with_cohort_types(monthly)
        .groupBy("cohort_type", "cohort", "months_enrolled")
        .agg(ratio(F.sum("balance"), F.sum("days")).alias("adb"))
        .withColumn("cohort_year", F.year("cohort"))
        .select("cohort_type", "cohort", "cohort_year", "months_enrolled", "adb")
    )


def cohort_latest_point(curve: DataFrame, key: str = "cohort", age: str = "months_enrolled", value: str = "adb") -> DataFrame:
    """Each cohort's value at its greatest observed age."""
    return curve.groupBy(key).agg(
        F.max(age).alias(age), F.max_by(value, age).alias(value)
    )


def balance_by_account_type(account_days: DataFrame) -> DataFrame:
    """Average daily ledger balance by month and account type."""
    return account_days.groupBy(
        month_start("date").alias("month"), F.col("type").alias("account_type")
    ).agg(F.avg(F.col("ledger_balance_eod").cast("double")).alias("avg_balance"))


def total_balance_by_type(account_days: DataFrame) -> DataFrame:
    """Month-end total ledger balance by account type, also in millions.

    An account without a row on the month's last day is absent that month.
    """
    month_end = account_days.filter(F.col("date") == F.last_day("date"))
    return (
        month_end.groupBy(month_start("date").alias("month"), F.col("type").alias("account_type"))
        .agg(F.sum("ledger_balance_eod").cast("decimal(28,2)").alias("total_balance"))
        .withColumn("total_millions", F.col("total_balance").cast("double") / 1e6)
    )


def protected_goal_rate(customer_days: DataFrame) -> DataFrame:
    """Percent of open users holding a protected savings account, per month."""
    per_user = (
        _open_rows(customer_days)
        .groupBy(month_start("date").alias("month"), "user_ref")
        .agg(F.bool_or(is_true("has_protected_account")).alias("has_protected"))
    )
    return per_user.groupBy("month").agg(
        pct(F.count_if("has_protected"), F.count(F.lit(1))).alias("percent_with_protected_goal")
    )


def monthly_nps(nps_scores: DataFrame) -> DataFrame:
    """Mean score per month of response; months with only null scores give NULL."""
    return nps_scores.groupBy(month_start("recorded_ts").alias("month_date")).agg(
        F.avg(F.col("nps").cast("double")).alias("nps_score")
    )


def deposit_rate_30d(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Percent of each monthly cohort depositing within 30 days of enrollment.

    Columns: cohort, user_num, balance_num, rate.
    """
    enrolled = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    deposits = transactions.filter(F.col("is_deposit") & F.col("user_ref").isNotNull()).select(
        "user_ref", "transaction_date"
    )
    depositors = (
        deposits.join(enrolled, "user_ref")
        .filter(
            F.col("transaction_date").between(
                F.col("first_account_open_date"), F.date_add("first_account_open_date", 30)
            )
        )
        .select("user_ref")
        .distinct()
        .withColumn("deposited", F.lit(True))
    )
    return (
        enrolled.join(depositors, "user_ref", "left")
        .groupBy(month_start("first_account_open_date").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("user_num"), F.count_if(is_true("deposited")).alias("balance_num"))
        .withColumn("rate", pct("balance_num", "user_num"))
    )


def ever_deposited(users: DataFrame, transactions: DataFrame, observed_through=SPAN_END) -> DataFrame:
    """Cumulative percent of a cohort that has deposited, by 30-day month of tenure.

    A user is observable at month m while open date + 30m <= ``observed_through``.
    The work is done on per-cohort counts: users are first reduced to
    (cohort, last observable month, month of first deposit), so expanding the
    tenure months touches a table bounded by the calendar, not by the users.
    Columns: cohort_type, cohort, months_enrolled, deposit_rate.
    """
    enrolled = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    first_dep = (
        transactions.filter(F.col("is_deposit") & F.col("user_ref").isNotNull())
        .groupBy("user_ref")
        .agg(F.min("transaction_date").alias("first_deposit_date"))
    )
    per_user = (
        enrolled.join(first_dep, "user_ref", "left")
        .withColumn(
            "last_m",
            F.floor(F.datediff(as_date(observed_through), F.col("first_account_open_date")) / 30).cast("int"),
        )
        .filter(F.col("last_m") >= 0)
        .withColumn(
            "dep_m",
            F.floor(
                F.greatest(F.datediff("first_deposit_date", "first_account_open_date"), F.lit(0)) / 30
            ).cast("int"),
        )
    )
    monthly = per_user.groupBy(month_start("first_account_open_date").alias("first_account_open_date"), "last_m", "dep_m").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = _with_cohort_types(monthly)
    expanded = counts.withColumn("months_enrolled", F.explode(F.sequence(F.lit(0), F.col("last_m"))))
    return (
        expanded.groupBy("cohort_type", "cohort", "months_enrolled")
        .agg(
            F.sum("n").alias("observable"),
            F.sum(F.when(F.col("dep_m") <= F.col("months_enrolled"), F.col("n")).otherwise(0)).alias("deposited"),
        )
        .withColumn("deposit_rate", pct("deposited", "observable"))
        .select("cohort_type", "cohort", "months_enrolled", "deposit_rate")
    )


def user_month_revenue(customer_days: DataFrame, as_of=None) -> DataFrame:
    """Per user and calendar month: adb, swipes, swipe volume, revenue, target.

    With ``as_of``, only complete months before it are kept. A month whose
    balances are all null has no revenue and is not on target.
    """
    rows = customer_days
    if as_of is not None:
        rows = rows.filter(F.col("date") < month_start(as_date(as_of)))
    agg = rows.groupBy("user_ref", month_start("date").alias("month")).agg(
        F.avg(F.col("balance_eod").cast("double")).alias("adb"),
        F.sum("swipe_count").alias("swipes"),
        F.sum("swipe_amount").alias("swipe_volume"),
    )
    revenue = monthly_revenue("adb", "swipes", "swipe_volume")
    return agg.withColumn("revenue", revenue).withColumn("target", is_true(F.col("revenue") >= TARGET_REVENUE))


def _revenue_with_tenure(customer_days: DataFrame, users: DataFrame, as_of) -> DataFrame:
    enrolled = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    return (
        user_month_revenue(customer_days, as_of)
        .join(enrolled, "user_ref")
        .withColumn("tenure", months_crossed(F.col("first_account_open_date"), F.col("month")))
    )


def target_revenue_rate(customer_days: DataFrame, users: DataFrame, as_of=AS_OF, max_tenure: int = 29) -> DataFrame:
    """Percent of user-months on target revenue by cohort year and tenure.

    Columns: cohort_year, tenure, users, percent.
    """
    rows = _revenue_with_tenure(customer_days, users, as_of).filter(
        F.col("tenure").between(0, max_tenure)
    )
    return (
        rows.groupBy(F.year("first_account_open_date").alias("cohort_year"), "tenure")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("target").alias("_t"))
        .withColumn("percent", pct("_t", "users"))
        .drop("_t")
    )


def profitable_by_cohort(customer_days: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """Target-revenue rate by monthly cohort and uncapped tenure."""
    rows = _revenue_with_tenure(customer_days, users, as_of).filter(F.col("tenure") >= 0)
    return rows.groupBy(
        month_start("first_account_open_date").alias("cohort"), F.col("tenure").alias("months_enrolled")
    ).agg(pct(F.count_if("target"), F.count(F.lit(1))).alias("target_rev_rate"))


def profitable_third_month(customer_days: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """Target-revenue rate in the third calendar month of tenure, by cohort year."""
    rows = _revenue_with_tenure(customer_days, users, as_of).filter(F.col("tenure") == 2)
    return rows.groupBy(F.year("first_account_open_date").alias("cohort")).agg(
        pct(F.count_if("target"), F.count(F.lit(1))).alias("target_rev_rate")
    )


def profitability_status(customer_days: DataFrame, client_events: DataFrame) -> DataFrame:
    """Share of users profitable, or unprofitable with or without a login.

    Columns: month, revenue_funnel, percent_in_funnel, average_balance,
    swipe_count.
    """
    revenue = user_month_revenue(customer_days)
    logins = (
        client_events.filter((F.col("description") == "Login Succeeded") & F.col("user_ref").isNotNull())
        .select("user_ref", month_start("event_date").alias("month"))
        .distinct()
        .withColumn("logged_in", F.lit(True))
    )
    labelled = revenue.join(logins, ["user_ref", "month"], "left").withColumn(
        "revenue_funnel",
        F.when(F.col("target"), F.lit("profitable"))
        .when(is_true("logged_in"), F.lit("unprofitable_login"))
        .otherwise(F.lit("unprofitable_no_login")),
    )
    per_funnel = labelled.groupBy("month", "revenue_funnel").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("adb").alias("average_balance"),
        F.avg(F.col("swipes").cast("double")).alias("swipe_count"),
    )
    from pyspark.sql import Window

    month_total = F.sum("users").over(Window.partitionBy("month"))
    return per_funnel.select(
        "month",
        "revenue_funnel",
        pct(F.col("users"), month_total).alias("percent_in_funnel"),
        "average_balance",
        "swipe_count",
    )


def cohort_transaction_rate(users: DataFrame, customer_days: DataFrame, transactions: DataFrame, as_of=AS_OF, max_age: int = 11) -> DataFrame:
    """Percent of a yearly cohort with a settled transaction in each month.

    Columns: cohort_year, age, users, percent.
    """
    user_months = (
        customer_days.filter(F.col("date") < month_start(as_date(as_of)))
        .select("user_ref", month_start("date").alias("month"))
        .distinct()
    )
    settled = (
        transactions.filter(F.col("settlement_date").isNotNull() & F.col("user_ref").isNotNull())
        .select("user_ref", month_start("transaction_date").alias("month"))
        .distinct()
        .withColumn("active", F.lit(True))
    )
    enrolled = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    rows = (
        user_months.join(enrolled, "user_ref")
        .join(settled, ["user_ref", "month"], "left")
        .withColumn("age", months_crossed(month_start("first_account_open_date"), F.col("month")))
        .filter(F.col("age").between(0, max_age))
    )
    return (
        rows.groupBy(F.year("first_account_open_date").alias("cohort_year"), "age")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(is_true("active")).alias("_a"))
        .withColumn("percent", pct("_a", "users"))
        .drop("_a")
    )


# Jobs over a data folder with the standard parameters.


def kpi_customer_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_count(Tables(spark, data_dir).customer_days)


def kpi_shared_account_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_account_rate(Tables(spark, data_dir).customer_days)


def kpi_enrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollments(Tables(spark, data_dir).users)


def kpi_average_deposits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_deposits(Tables(spark, data_dir).customer_days)


def kpi_average_swipes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_swipes(Tables(spark, data_dir).customer_days)


def kpi_average_daily_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_daily_balance(Tables(spark, data_dir).customer_days)


def kpi_balance_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return balance_by_cohort(t.customer_days, t.users)


def cohort_latest_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = kpi_balance_by_cohort_job(spark, data_dir).filter(F.col("cohort_type") == "month")
    return cohort_latest_point(curve)


def kpi_balance_by_account_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_by_account_type(Tables(spark, data_dir).account_days)


def kpi_total_balance_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_balance_by_type(Tables(spark, data_dir).account_days)


def kpi_protected_goal_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protected_goal_rate(Tables(spark, data_dir).customer_days)


def kpi_monthly_nps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_nps(Tables(spark, data_dir).nps_scores)


def kpi_deposit_rate_30d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deposit_rate_30d(t.users, t.transactions)


def kpi_ever_deposited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ever_deposited(t.users, t.transactions)


def cohort_target_revenue_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return target_revenue_rate(t.customer_days, t.users)


def kpi_profitable_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profitable_by_cohort(t.customer_days, t.users)


def kpi_profitable_third_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profitable_third_month(t.customer_days, t.users)


def kpi_profitability_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profitability_status(t.customer_days, t.client_events)


def cohort_transaction_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohort_transaction_rate(t.users, t.customer_days, t.transactions)


def kpi_snapshot_archive(
    spark: SparkSession, data_dir: str, archive_path: str, run_date=AS_OF, refresh: bool = False
) -> DataFrame:
    """The customer-count report archived under ``run_date``.

    The first run for a date computes the report and stores it in the
    date-partitioned archive (replacing only that date); later runs replay the
    stored partition. Columns: snapshot_date, month, customer_count.
    """
    from bankpulse.sources.archive import replay_or_compute

    return replay_or_compute(
        spark, archive_path, run_date, lambda: kpi_customer_count_job(spark, data_dir), refresh=refresh
    )


def kpi_snapshot_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from bankpulse.sources.storage import job_path

    archive = job_path(spark, "kpi_archive", "customer_count", data_dir.strip("/"))
    return kpi_snapshot_archive(spark, data_dir, archive, AS_OF)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the monthly reports return; the tests compare the reports with it.

CUSTOMER_COUNT_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT user_ref) AS customer_count
FROM customer_days WHERE num_open_accounts > 0 GROUP BY 1
"""

SHARED_ACCOUNT_RATE_SQL = """
WITH per_user AS (
  SELECT date_trunc('month', date)::DATE AS month, user_ref,
         bool_or(num_open_accounts > 0) AS is_open, bool_or(coalesce(has_shared_account, false)) AS is_shared
  FROM customer_days GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE is_open) AS total_users,
       count(*) FILTER (WHERE is_open AND is_shared) AS shared_users,
       100.0 * count(*) FILTER (WHERE is_open AND is_shared) / nullif(count(*) FILTER (WHERE is_open), 0) AS shared_freq
FROM per_user GROUP BY 1
"""

ENROLLMENTS_SQL = """
SELECT date_trunc('month', first_account_open_date)::DATE AS month, count(*) AS users
FROM users WHERE first_account_open_date IS NOT NULL GROUP BY 1
"""

AVERAGE_DEPOSITS_SQL = """
SELECT date_trunc('month', date)::DATE AS month,
       (60 * (sum(deposit_amount) * 100)::HUGEINT + count(deposit_amount)) // (2 * count(deposit_amount)) / 100 AS average_deposits
FROM customer_days
WHERE num_open_accounts > 0 AND last_day(date) < DATE '2025-01-01'
GROUP BY 1
"""

AVERAGE_SWIPES_SQL = """
SELECT date_trunc('month', date)::DATE AS month, 30 * avg(swipe_count) AS avg_swipe_ct
FROM customer_days WHERE num_open_accounts > 0 GROUP BY 1
"""

AVERAGE_DAILY_BALANCE_SQL = """
WITH adb AS (
  SELECT date_trunc('month', date)::DATE AS month, user_ref, avg(balance_eod::DOUBLE) AS adb
  FROM customer_days WHERE balance_eod IS NOT NULL GROUP BY 1, 2)
SELECT month, avg(adb) AS average_balance, quantile_cont(adb, 0.5) AS median_balance FROM adb GROUP BY 1
"""

BALANCE_BY_ACCOUNT_TYPE_SQL = """
SELECT date_trunc('month', date)::DATE AS month, type AS account_type, avg(ledger_balance_eod::DOUBLE) AS avg_balance
FROM account_days GROUP BY 1, 2
"""

TOTAL_BALANCE_BY_TYPE_SQL = """
SELECT date_trunc('month', date)::DATE AS month, type AS account_type,
       sum(ledger_balance_eod) AS total_balance, sum(ledger_balance_eod)::DOUBLE / 1e6 AS total_millions
FROM account_days WHERE date = last_day(date) GROUP BY 1, 2
"""

PROTECTED_GOAL_RATE_SQL = """
SELECT date_trunc('month', date)::DATE AS month,
       100.0 * count(DISTINCT user_ref) FILTER (WHERE has_protected_account) / count(DISTINCT user_ref)
         AS percent_with_protected_goal
FROM customer_days WHERE num_open_accounts > 0 GROUP BY 1
"""

MONTHLY_NPS_SQL = """
SELECT date_trunc('month', recorded_ts)::DATE AS month_date, avg(nps) AS nps_score FROM nps_scores GROUP BY 1
"""

DEPOSIT_RATE_30D_SQL = """
WITH enrolled AS (SELECT user_ref, first_account_open_date AS opened FROM users WHERE first_account_open_date IS NOT NULL),
deposited AS (
  SELECT DISTINCT e.user_ref FROM enrolled e JOIN transactions t ON t.user_ref = e.user_ref
  WHERE t.is_deposit AND t.transaction_date BETWEEN e.opened AND e.opened + INTERVAL 30 DAY)
SELECT date_trunc('month', opened)::DATE AS cohort, count(*) AS user_num, count(d.user_ref) AS balance_num,
       100.0 * count(d.user_ref) / count(*) AS rate
FROM enrolled e LEFT JOIN deposited d USING (user_ref) GROUP BY 1
"""

BALANCE_BY_COHORT_SQL = """
WITH rows AS (
  SELECT cd.balance_eod, u.first_account_open_date AS opened,
         floor(date_diff('day', u.first_account_open_date, cd.date) / 30)::INT AS months_enrolled
  FROM customer_days cd JOIN users u USING (user_ref) WHERE u.first_account_open_date IS NOT NULL),
typed AS (
  SELECT 'month' AS cohort_type, date_trunc('month', opened)::DATE AS cohort, * FROM rows
  UNION ALL
  SELECT 'year', date_trunc('year', opened)::DATE, * FROM rows)
SELECT cohort_type, cohort, year(cohort)::INT AS cohort_year, months_enrolled, avg(balance_eod::DOUBLE) AS adb
FROM typed GROUP BY 1, 2, 3, 4
"""

COHORT_LATEST_POINT_SQL = """
WITH curve AS (
  SELECT date_trunc('month', u.first_account_open_date)::DATE AS cohort,
         floor(date_diff('day', u.first_account_open_date, cd.date) / 30)::INT AS months_enrolled,
         cd.balance_eod
  FROM customer_days cd JOIN users u USING (user_ref) WHERE u.first_account_open_date IS NOT NULL),
points AS (SELECT cohort, months_enrolled, avg(balance_eod::DOUBLE) AS adb FROM curve GROUP BY 1, 2)
SELECT cohort, max(months_enrolled) AS months_enrolled, arg_max(adb, months_enrolled) AS adb FROM points GROUP BY 1
"""

EVER_DEPOSITED_SQL = """
WITH enrolled AS (SELECT user_ref, first_account_open_date AS opened FROM users WHERE first_account_open_date IS NOT NULL),
first_dep AS (SELECT user_ref, min(transaction_date) AS dep FROM transactions WHERE is_deposit GROUP BY 1),
per_user AS (
  SELECT e.user_ref, e.opened, greatest(date_diff('day', e.opened, f.dep), 0) AS dep_day,
         floor(date_diff('day', e.opened, DATE '2024-12-31') / 30)::INT AS last_m
  FROM enrolled e LEFT JOIN first_dep f USING (user_ref)),
months AS (SELECT p.*, m.m FROM per_user p, LATERAL (SELECT unnest(range(0, p.last_m + 1)) AS m) m WHERE p.last_m >= 0),
typed AS (
  SELECT 'month' AS cohort_type, date_trunc('month', opened)::DATE AS cohort, * FROM months
  UNION ALL SELECT 'year', date_trunc('year', opened)::DATE, * FROM months)
SELECT cohort_type, cohort, m::INT AS months_enrolled,
       100.0 * count(*) FILTER (WHERE dep_day < 30 * (m + 1)) / count(*) AS deposit_rate
FROM typed GROUP BY 1, 2, 3
"""

_USER_MONTH_REVENUE_SQL = """
  SELECT user_ref, date_trunc('month', date)::DATE AS month,
         coalesce(avg(balance_eod::DOUBLE) * 0.0264 / 12 + 0.22 * sum(swipe_count) + 0.0005 * sum(swipe_amount::DOUBLE) >= 5, false) AS target
  FROM customer_days WHERE date < DATE '2025-01-01' GROUP BY 1, 2
"""

TARGET_REVENUE_RATE_SQL = f"""
WITH rev AS ({_USER_MONTH_REVENUE_SQL}),
t AS (
  SELECT year(u.first_account_open_date)::INT AS cohort_year,
         ((year(r.month) - year(u.first_account_open_date)) * 12 + month(r.month) - month(u.first_account_open_date))::INT AS tenure,
         r.target
  FROM rev r JOIN users u USING (user_ref) WHERE u.first_account_open_date IS NOT NULL)
SELECT cohort_year, tenure, count(*) AS users, 100.0 * count(*) FILTER (WHERE target) / count(*) AS percent
FROM t WHERE tenure BETWEEN 0 AND 29 GROUP BY 1, 2
"""

COHORT_TRANSACTION_RATE_SQL = """
WITH um AS (SELECT DISTINCT user_ref, date_trunc('month', date)::DATE AS month FROM customer_days WHERE date < DATE '2025-01-01'),
settled AS (
  SELECT DISTINCT user_ref, date_trunc('month', transaction_date)::DATE AS month FROM transactions
  WHERE settlement_date IS NOT NULL AND user_ref IS NOT NULL),
t AS (
  SELECT year(u.first_account_open_date)::INT AS cohort_year,
         ((year(um.month) - year(u.first_account_open_date)) * 12 + month(um.month) - month(u.first_account_open_date))::INT AS age,
         s.user_ref IS NOT NULL AS active
  FROM um JOIN users u USING (user_ref) LEFT JOIN settled s ON s.user_ref = um.user_ref AND s.month = um.month
  WHERE u.first_account_open_date IS NOT NULL)
SELECT cohort_year, age, count(*) AS users, 100.0 * count(*) FILTER (WHERE active) / count(*) AS percent
FROM t WHERE age BETWEEN 0 AND 11 GROUP BY 1, 2
"""

_REVENUE_TENURE_SQL = f"""
  SELECT u.first_account_open_date AS opened,
         ((year(r.month) - year(u.first_account_open_date)) * 12 + month(r.month) - month(u.first_account_open_date))::INT AS tenure,
         r.target
  FROM ({_USER_MONTH_REVENUE_SQL}) r JOIN users u USING (user_ref) WHERE u.first_account_open_date IS NOT NULL
"""

PROFITABLE_BY_COHORT_SQL = f"""
SELECT date_trunc('month', opened)::DATE AS cohort, tenure AS months_enrolled,
       100.0 * count(*) FILTER (WHERE target) / count(*) AS target_rev_rate
FROM ({_REVENUE_TENURE_SQL}) t WHERE tenure >= 0 GROUP BY 1, 2
"""

PROFITABLE_THIRD_MONTH_SQL = f"""
SELECT year(opened)::INT AS cohort, 100.0 * count(*) FILTER (WHERE target) / count(*) AS target_rev_rate
FROM ({_REVENUE_TENURE_SQL}) t WHERE tenure = 2 GROUP BY 1
"""

PROFITABILITY_STATUS_SQL = """
WITH rev AS (
  SELECT user_ref, date_trunc('month', date)::DATE AS month, avg(balance_eod::DOUBLE) AS adb,
         sum(swipe_count)::DOUBLE AS swipes,
         coalesce(avg(balance_eod::DOUBLE) * 0.0264 / 12 + 0.22 * sum(swipe_count) + 0.0005 * sum(swipe_amount::DOUBLE) >= 5, false) AS target
  FROM customer_days GROUP BY 1, 2),
logins AS (
  SELECT DISTINCT user_ref, date_trunc('month', event_date)::DATE AS month FROM client_events
  WHERE description = 'Login Succeeded' AND user_ref IS NOT NULL),
labelled AS (
  SELECT r.month, r.adb, r.swipes,
         CASE WHEN r.target THEN 'profitable' WHEN l.user_ref IS NOT NULL THEN 'unprofitable_login'
              ELSE 'unprofitable_no_login' END AS revenue_funnel
  FROM rev r LEFT JOIN logins l ON l.user_ref = r.user_ref AND l.month = r.month),
per_funnel AS (
  SELECT month, revenue_funnel, count(*) AS users, avg(adb) AS average_balance, avg(swipes) AS swipe_count
  FROM labelled GROUP BY 1, 2)
SELECT month, revenue_funnel, 100.0 * users / sum(users) OVER (PARTITION BY month) AS percent_in_funnel,
       average_balance, swipe_count
FROM per_funnel
"""
