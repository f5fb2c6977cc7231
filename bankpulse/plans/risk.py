"""Card-risk analyses: merchant decline profiles, the card-testing alert,
pilot selection for overdraft, households and a decline model.

``authorizations`` is the largest table and one merchant may hold a large
share of it, so every aggregation over it is a grouped aggregation (partial
aggregation runs before the shuffle), and the card lookup joins already
aggregated rows rather than raw messages.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts
from bankpulse.operators.joins import linked_accounts
from bankpulse.operators.sampling import sample_exact
from bankpulse.operators.stats import ols_through_origin
from bankpulse.operators.windows import prior_max, rolling_sum
from bankpulse.sources.storage import export_csv, job_path, save_table
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"
ALERT_SINCE = "2024-10-01"
ALERT_NOW = "2025-01-01T00:00:00"


def merchant_decline_profile(
    authorizations: DataFrame, cards: DataFrame, since=ALERT_SINCE, min_fails: int = 1000
) -> DataFrame:
    """Merchants with more than ``min_fails`` security-code failures since a date.

    Merchants are grouped by their text exactly as stored. Card status comes
    from ``cards`` by card_id; an unknown card is neither active nor inactive.
    Columns: merchant, failures, approvals, advice_approvals,
    inactive_approvals, active_approvals, approved_amount.
    """
    code = F.col("response_code")
    approved = code == "approved"
    recent = authorizations.filter(
        (F.col("created_ts") >= as_ts(since)) & F.col("merchant").isNotNull()
    )
    per_card = recent.groupBy("merchant", "card_id").agg(
        F.count_if(code == "security_code_failure").alias("failures"),
        F.count_if(approved & (F.col("message_function") == "request")).alias("approvals"),
        F.count_if(approved & (F.col("message_function") == "advice")).alias("advice_approvals"),
        F.count_if(approved).alias("approved_rows"),
        F.sum(F.when(approved, F.col("amount"))).alias("approved_amount"),
    )
    status = cards.select("card_id", "card_status").dropDuplicates(["card_id"])
    with_status = per_card.join(status, "card_id", "left")
    approved_rows = F.col("approved_rows")
    return (
        with_status.groupBy("merchant")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("approvals").alias("approvals"),
            F.sum("advice_approvals").alias("advice_approvals"),
            F.sum(F.when(F.col("card_status") == "inactive", approved_rows).otherwise(0)).alias("inactive_approvals"),
            F.sum(F.when(F.col("card_status") == "active", approved_rows).otherwise(0)).alias("active_approvals"),
            F.coalesce(F.sum("approved_amount"), F.lit(0)).cast("decimal(18,2)").alias("approved_amount"),
        )
        .filter(F.col("failures") > min_fails)
    )


def first_approvals(authorizations: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each card's earliest approved authorization at the given merchants: card_id, first_ts.

    Rows are reduced per merchant and card first, so a busy merchant is small
    before it is looked up.
    """
    return (
        authorizations.filter((F.col("response_code") == "approved") & F.col("card_id").isNotNull())
        .groupBy("merchant", "card_id")
        .agg(F.min("created_ts").alias("first_ts"))
        .join(merchants.select("merchant"), "merchant", "left_semi")
        .groupBy("card_id")
        .agg(F.min("first_ts").alias("first_ts"))
    )


def fill_hours(counts: DataFrame, since, now) -> DataFrame:
    """Add the missing hours, with 0 cards, to counts (hour_ts, cards).

    Every hour from ``since`` to the hour before ``now`` has a row. The hour
    spine is bounded by the calendar, not by the data.
    """
    spark = counts.sparkSession
    start = F.date_trunc("hour", as_ts(since)).cast("timestamp_ntz")
    last = as_ts(now) - F.expr("INTERVAL 1 HOUR")
    hours = spark.range(1).select(F.explode(F.sequence(start, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    return hours.join(counts, "hour_ts", "left").select(
        "hour_ts", F.coalesce("cards", F.lit(0)).cast("long").alias("cards")
    )


def hourly_card_counts(firsts: DataFrame, since, now) -> DataFrame:
    """Distinct cards whose first approval falls in each hour, empty hours included: hour_ts, cards."""
    hour = F.date_trunc("hour", "first_ts").cast("timestamp_ntz")
    return fill_hours(firsts.groupBy(hour.alias("hour_ts")).agg(F.count(F.lit(1)).alias("cards")), since, now)


def hourly_first_approvals(authorizations: DataFrame, merchants: DataFrame, since, now) -> DataFrame:
    """Distinct cards whose first approval at the given merchants falls in each hour."""
    return hourly_card_counts(first_approvals(authorizations, merchants), since, now)


def rolling_alerts(spine: DataFrame, hours: int = 12, threshold: int = 50) -> DataFrame:
    """Add rolling and alert to an hourly spine (hour_ts, cards).

    rolling sums the hour and the ``hours - 1`` before it; the alert repeats
    the rolling value, except 0 when it and the maximum rolling value of the
    previous ``hours - 1`` hours are both at or above ``threshold`` (the alert
    already fired). The spine is a calendar of hours (a few thousand rows), so
    one ordered window over it is the right tool.
    """
    order = F.col("hour_ts")
    with_roll = spine.withColumn("rolling", rolling_sum(F.col("cards"), [], order, hours).cast("long"))
    with_prior = with_roll.withColumn("prior", prior_max(F.col("rolling"), [], order, hours - 1))
    alert = F.when(
        (F.col("rolling") >= threshold) & (F.coalesce(F.col("prior"), F.lit(-1)) >= threshold), F.lit(0)
    ).otherwise(F.col("rolling"))
    return with_prior.withColumn("alert", alert.cast("long")).select("hour_ts", "cards", "rolling", "alert")


def card_testing_alert(
    authorizations: DataFrame,
    cards: DataFrame,
    since=ALERT_SINCE,
    now=ALERT_NOW,
    hours: int = 12,
    threshold: int = 50,
    report_hours: int = 48,
    min_fails: int = 1000,
) -> DataFrame:
    """Hourly rolling count of newly approved cards at high-failure merchants.

    Merchants come from ``merchant_decline_profile`` with the same ``since``.
    Rows cover the last ``report_hours`` hours before ``now``; rank 1 is the
    newest. See ``rolling_alerts`` for the alert rule.
    """
    merchants = merchant_decline_profile(authorizations, cards, since, min_fails)
    scored = rolling_alerts(hourly_first_approvals(authorizations, merchants, since, now), hours, threshold)
    report_from = as_ts(now) - F.expr(f"INTERVAL {report_hours} HOURS")
    return (
        scored.filter(F.col("hour_ts") >= report_from)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("hour_ts").desc())).cast("int"))
        .select("hour_ts", "cards", "rolling", "alert", "rank")
    )


def hourly_approvals_spine(authorizations: DataFrame) -> DataFrame:
    """Approved authorizations per hour, every hour of the table's span present."""
    hour = F.date_trunc("hour", "created_ts").cast("timestamp_ntz")
    counts = authorizations.groupBy(hour.alias("hour_ts")).agg(
        F.count_if(F.col("response_code") == "approved").alias("approvals")
    )
    span = counts.agg(F.min("hour_ts").alias("lo"), F.max("hour_ts").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    return hours.join(counts, "hour_ts", "left").select(
        "hour_ts", F.coalesce("approvals", F.lit(0)).cast("long").alias("approvals")
    )


def merchant_top_k(authorizations: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants with the most approved amount; ties by merchant."""
    totals = (
        authorizations.filter((F.col("response_code") == "approved") & F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("approved_amount"))
    )
    top = totals.orderBy(F.col("approved_amount").desc(), F.col("merchant").asc()).limit(k)
    w = Window.orderBy(F.col("approved_amount").desc(), F.col("merchant").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant", "approved_amount")


def decline_category_model(authorizations: DataFrame, as_of=AS_OF, category: str = "7995", days: int = 120) -> DataFrame:
    """Regress per-account insufficient-funds declines on purchases in one
    merchant category over ``days`` days, without intercept.

    Accounts without declines are left out. Columns: n, slope, se, r2, p_value.
    """
    end = as_ts(as_of)
    rows = authorizations.filter(
        F.col("account_ref").isNotNull()
        & (F.col("created_ts") >= end - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("created_ts") < end)
    )
    per_account = rows.groupBy("account_ref").agg(
        F.count_if(F.col("response_code") == "insufficient_funds").alias("y"),
        F.count_if(F.col("merchant_category") == category).alias("x"),
    )
    return ols_through_origin(per_account.filter(F.col("y") > 0), "y", "x")


def is_checking(type_col="type"):
    return F.col(type_col).contains("checking")


def pilot_candidates(
    transactions: DataFrame, authorizations: DataFrame, accounts: DataFrame, as_of=AS_OF, days: int = 30
) -> DataFrame:
    """Open checking accounts with a swipe and an insufficient-funds decline
    in the ``days`` before ``as_of``."""
    start_d = F.date_sub(as_date(as_of), days)
    swipes = transactions.filter(
        F.col("is_swipe") & (F.col("transaction_date") >= start_d) & (F.col("transaction_date") < as_date(as_of))
    ).select("account_ref")
    start_ts = as_ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    declines = authorizations.filter(
        (F.col("response_code") == "insufficient_funds")
        & (F.col("created_ts") >= start_ts)
        & (F.col("created_ts") < as_ts(as_of))
        & F.col("account_ref").isNotNull()
    ).select("account_ref")
    return (
        accounts.filter(is_checking() & F.col("close_date").isNull())
        .select("account_ref")
        .join(swipes, "account_ref", "left_semi")
        .join(declines, "account_ref", "left_semi")
    )


def risky_household_accounts(user_accounts: DataFrame, users: DataFrame, accounts: DataFrame, denylist: DataFrame | None = None) -> DataFrame:
    """Checking accounts of anyone who co-owns a checking account with a
    fraud-flagged or frozen user (or a deny-listed name), that user included."""
    checking = accounts.filter(is_checking()).select("account_ref")
    owners = user_accounts.select("account_ref", "user_ref").join(checking, "account_ref", "left_semi")
    bad = users.filter(F.coalesce("is_fraudster", F.lit(False)) | F.coalesce("is_frozen", F.lit(False))).select("user_ref")
    if denylist is not None:
        names = users.select(
            "user_ref",
            F.lower(F.trim("first_name")).alias("fn"),
            F.lower(F.trim("last_name")).alias("ln"),
        )
        listed = denylist.select(F.lower(F.trim("first_name")).alias("fn"), F.lower(F.trim("last_name")).alias("ln"))
        bad = bad.unionByName(names.join(listed, ["fn", "ln"], "left_semi").select("user_ref"))
    bad_accounts = owners.join(bad, "user_ref", "left_semi").select("account_ref")
    tainted_users = owners.join(bad_accounts, "account_ref", "left_semi").select("user_ref")
    return owners.join(tainted_users, "user_ref", "left_semi").select("account_ref").distinct()


def pilot_selection(
    transactions: DataFrame,
    authorizations: DataFrame,
    user_accounts: DataFrame,
    users: DataFrame,
    accounts: DataFrame,
    as_of=AS_OF,
    n: int = 10000,
    seed=1,
    denylist: DataFrame | None = None,
) -> DataFrame:
    """Random overdraft pilot of checking accounts, widened to households.

    Candidates had a swipe and an insufficient-funds decline in the last 30
    days; accounts of risky households are excluded; n are drawn by seeded
    hash; the draw is widened to owners, all their accounts, those accounts'
    owners and their open checking accounts; every owner pair of those
    accounts is returned. Widening may bring an excluded account back.
    Columns: account_ref, user_ref.
    """
    candidates = pilot_candidates(transactions, authorizations, accounts, as_of).join(
        risky_household_accounts(user_accounts, users, accounts, denylist), "account_ref", "left_anti"
    )
    sample = sample_exact(candidates, "account_ref", n, seed)
    reached = linked_accounts(user_accounts, sample, hops=2).select("account_ref").distinct()
    open_checking = accounts.filter(is_checking() & F.col("close_date").isNull()).select("account_ref")
    widened = reached.join(open_checking, "account_ref", "left_semi")
    owners = user_accounts.select("account_ref", "user_ref").distinct()
    return owners.join(widened, "account_ref", "left_semi")


def household_accounts(user_accounts: DataFrame, seed_type: str = "shared checking", hops: int = 2) -> DataFrame:
    """Ownership pairs reached from accounts of one type in ``hops`` walks."""
    seed = user_accounts.filter(F.col("type") == seed_type).select("account_ref")
    return linked_accounts(user_accounts, seed, hops).select("account_ref", "user_ref")


def merchant_decline_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merchant_decline_profile(t.authorizations, t.cards)


def card_testing_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return card_testing_alert(t.authorizations, t.cards)


def hourly_approvals_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_approvals_spine(Tables(spark, data_dir).authorizations)


def merchant_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_top_k(Tables(spark, data_dir).authorizations)


def decline_category_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decline_category_model(Tables(spark, data_dir).authorizations)


def household_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_accounts(Tables(spark, data_dir).user_accounts)


def overdraft_pilot_selection_job(spark: SparkSession, data_dir: str, table: str = "overdraft_pilot_selection") -> DataFrame:
    """Draw the pilot, store it as a table and export its account ids as CSV."""
    t = Tables(spark, data_dir)
    selection = pilot_selection(t.transactions, t.authorizations, t.user_accounts, t.users, t.accounts)
    stored = save_table(selection, table)
    export_csv(stored.select("account_ref").distinct(), job_path(spark, "exports", table, AS_OF))
    return stored


# Reference SQL (DuckDB dialect) stating what the card-risk reports return.

MERCHANT_DECLINE_PROFILE_SQL = """
SELECT a.merchant,
  count(*) FILTER (WHERE response_code = 'security_code_failure') AS failures,
  count(*) FILTER (WHERE response_code = 'approved' AND message_function = 'request') AS approvals,
  count(*) FILTER (WHERE response_code = 'approved' AND message_function = 'advice') AS advice_approvals,
  count(*) FILTER (WHERE response_code = 'approved' AND c.card_status = 'inactive') AS inactive_approvals,
  count(*) FILTER (WHERE response_code = 'approved' AND c.card_status = 'active') AS active_approvals,
  coalesce(sum(amount) FILTER (WHERE response_code = 'approved'), 0)::DECIMAL(18,2) AS approved_amount
FROM authorizations a LEFT JOIN cards c ON c.card_id = a.card_id
WHERE a.created_ts >= TIMESTAMP '2024-10-01' AND a.merchant IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE response_code = 'security_code_failure') > 1000
"""

HOURLY_APPROVALS_SPINE_SQL = """
WITH b AS (SELECT date_trunc('hour', min(created_ts)) AS lo, date_trunc('hour', max(created_ts)) AS hi FROM authorizations),
hours AS (SELECT unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_ts FROM b),
counts AS (
  SELECT date_trunc('hour', created_ts) AS hour_ts, count(*) FILTER (WHERE response_code = 'approved') AS n
  FROM authorizations GROUP BY 1)
SELECT h.hour_ts, coalesce(c.n, 0) AS approvals FROM hours h LEFT JOIN counts c USING (hour_ts)
"""

MERCHANT_TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY approved_amount DESC, merchant)::INT AS rank, merchant, approved_amount
FROM (SELECT merchant, sum(amount)::DECIMAL(28,2) AS approved_amount FROM authorizations
      WHERE response_code = 'approved' AND merchant IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20
"""

HOUSEHOLD_ACCOUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT account_ref, user_ref FROM user_accounts),
seed AS (SELECT DISTINCT account_ref FROM user_accounts WHERE type = 'shared checking'),
owners1 AS (SELECT DISTINCT user_ref FROM pairs WHERE account_ref IN (SELECT account_ref FROM seed)),
accounts1 AS (SELECT DISTINCT account_ref FROM pairs WHERE user_ref IN (SELECT user_ref FROM owners1)),
owners2 AS (SELECT DISTINCT user_ref FROM pairs WHERE account_ref IN (SELECT account_ref FROM accounts1))
SELECT account_ref, user_ref FROM pairs WHERE user_ref IN (SELECT user_ref FROM owners2)
"""

CARD_TESTING_ALERT_SQL = """
WITH merchants AS (
  SELECT merchant FROM authorizations WHERE created_ts >= TIMESTAMP '2024-10-01' AND merchant IS NOT NULL
  GROUP BY 1 HAVING count(*) FILTER (WHERE response_code = 'security_code_failure') > 1000),
firsts AS (
  SELECT card_id, min(created_ts) AS first_ts FROM authorizations
  WHERE response_code = 'approved' AND card_id IS NOT NULL AND merchant IN (SELECT merchant FROM merchants) GROUP BY 1),
hours AS (SELECT unnest(range(TIMESTAMP '2024-10-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)) AS hour_ts),
counts AS (
  SELECT h.hour_ts, (SELECT count(*) FROM firsts f WHERE date_trunc('hour', f.first_ts) = h.hour_ts) AS cards FROM hours h),
rolled AS (SELECT *, sum(cards) OVER (ORDER BY hour_ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling FROM counts),
prior AS (SELECT *, max(rolling) OVER (ORDER BY hour_ts ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING) AS prior_max FROM rolled)
SELECT hour_ts, cards, rolling::BIGINT AS rolling,
       (CASE WHEN rolling >= 50 AND coalesce(prior_max, -1) >= 50 THEN 0 ELSE rolling END)::BIGINT AS alert,
       row_number() OVER (ORDER BY hour_ts DESC)::INT AS rank
FROM prior WHERE hour_ts >= TIMESTAMP '2025-01-01' - INTERVAL 48 HOUR
"""

PILOT_SELECTION_SQL = """
WITH checking AS (SELECT account_ref, close_date FROM accounts WHERE contains(type, 'checking')),
candidates AS (
  SELECT account_ref FROM checking WHERE close_date IS NULL
    AND account_ref IN (SELECT account_ref FROM transactions WHERE is_swipe
                        AND transaction_date >= DATE '2024-12-02' AND transaction_date < DATE '2025-01-01')
    AND account_ref IN (SELECT account_ref FROM authorizations WHERE response_code = 'insufficient_funds'
                        AND created_ts >= TIMESTAMP '2024-12-02' AND created_ts < TIMESTAMP '2025-01-01')),
owners AS (SELECT DISTINCT account_ref, user_ref FROM user_accounts WHERE account_ref IN (SELECT account_ref FROM checking)),
bad AS (SELECT user_ref FROM users WHERE is_fraudster OR is_frozen),
tainted AS (SELECT DISTINCT user_ref FROM owners WHERE account_ref IN (SELECT account_ref FROM owners WHERE user_ref IN (SELECT user_ref FROM bad))),
excluded AS (SELECT DISTINCT account_ref FROM owners WHERE user_ref IN (SELECT user_ref FROM tainted)),
sample AS (
  SELECT account_ref FROM candidates WHERE account_ref NOT IN (SELECT account_ref FROM excluded)
  ORDER BY md5('1:' || account_ref), account_ref LIMIT 10000),
pairs AS (SELECT DISTINCT account_ref, user_ref FROM user_accounts),
o1 AS (SELECT DISTINCT user_ref FROM pairs WHERE account_ref IN (SELECT account_ref FROM sample)),
a1 AS (SELECT DISTINCT account_ref FROM pairs WHERE user_ref IN (SELECT user_ref FROM o1)),
o2 AS (SELECT DISTINCT user_ref FROM pairs WHERE account_ref IN (SELECT account_ref FROM a1)),
widened AS (
  SELECT DISTINCT account_ref FROM pairs WHERE user_ref IN (SELECT user_ref FROM o2)
    AND account_ref IN (SELECT account_ref FROM checking WHERE close_date IS NULL))
SELECT account_ref, user_ref FROM pairs WHERE account_ref IN (SELECT account_ref FROM widened)
"""

# Every column of the decline model except the p-value.
DECLINE_CATEGORY_MODEL_FIT_SQL = """
WITH obs AS (
  SELECT count(*) FILTER (WHERE merchant_category = '7995')::DOUBLE AS x,
         count(*) FILTER (WHERE response_code = 'insufficient_funds')::DOUBLE AS y
  FROM authorizations
  WHERE account_ref IS NOT NULL AND created_ts >= TIMESTAMP '2025-01-01' - INTERVAL 120 DAY AND created_ts < TIMESTAMP '2025-01-01'
  GROUP BY account_ref HAVING y > 0),
s AS (SELECT count(*) AS n, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy FROM obs)
SELECT n, sxy / sxx AS slope, sqrt(greatest(syy - sxy / sxx * sxy, 0) / (n - 1) / sxx) AS se,
       1 - greatest(syy - sxy / sxx * sxy, 0) / syy AS r2
FROM s
"""
