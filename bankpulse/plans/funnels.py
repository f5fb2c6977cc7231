"""Funnels: the dispute and card-reorder funnel, the fund-and-hold incentive
offer funnel and milestone conversion in an experiment.

Each funnel first builds one row of stage flags per entity (identity,
account or user), then counts flags per group. Stages never fan out into
repeated rows, so a distinct count is a plain sum of flags.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts, identity, is_true, not_true
from bankpulse.plans.offers import offer_terms
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"


def dispute_reorder_funnel(
    client_events: DataFrame,
    cards: DataFrame,
    launch="2024-03-01",
    dispute_description: str = "Unrecognized Transaction Reported",
    dispute_reason: str = "unrecognized_transaction",
    step_groups=("dispute", "card"),
) -> DataFrame:
    """Identities reaching each dispute and card-reorder step after launch.

    The population raised an unrecognized-transaction dispute on or after
    launch (by description, or by the payload's ``reason`` field compared by
    content). Steps are event descriptions of the dispute and card groups at
    or after the identity's first dispute; each step is counted on its own,
    not as an ordered funnel. 'self_service_card' counts users with a
    self-service reorder card created after launch, in the population or not.
    Columns: step, users.
    """
    events = client_events.withColumn("identity", identity("user_ref", "device_id", "anonymous_ref")).filter(
        F.col("identity").isNotNull()
    )
    reason = F.get_json_object("event_value", "$.reason")
    disputes = events.filter(
        (F.col("event_ts") >= as_ts(launch))
        & (
            (F.col("description") == dispute_description)
            | ((F.col("event_group") == "dispute") & is_true(reason == dispute_reason))
        )
    )
    population = disputes.groupBy("identity").agg(F.min("event_ts").alias("first_dispute"))
    steps = (
        events.filter(F.col("event_group").isin(*step_groups))
        .select("identity", "event_ts", F.col("description").alias("step"))
        .join(population, "identity")
        .filter(F.col("event_ts") >= F.col("first_dispute"))
        .groupBy("step")
        .agg(F.count_distinct("identity").alias("users"))
    )
    reorders = (
        cards.filter(is_true("is_self_service_reorder") & (F.col("created_ts") >= as_ts(launch)))
        .agg(F.count_distinct("user_ref").alias("users"))
        .withColumn("step", F.lit("self_service_card"))
    )
    return steps.unionByName(reorders.select("step", "users"))


def _zero_as_null(c) -> Column:
    return F.nullif(c, F.lit(0))


def _balance_flags(accounts_with_rules: DataFrame, account_days: DataFrame, yesterday) -> DataFrame:
    """Per account: last balance by the funding cutoff and whether it dipped
    below the minimum between the funding and hold deadlines."""
    cutoff = F.least(F.col("funding_deadline"), yesterday)
    days = account_days.select("account_ref", "date", "ledger_balance_eod").join(
        accounts_with_rules.select("account_ref", "funding_deadline", "hold_deadline", "min_balance"), "account_ref"
    )
    before = F.col("date") <= cutoff
    in_hold = F.col("date").between(F.col("funding_deadline"), F.col("hold_deadline")) & (F.col("date") <= yesterday)
    return days.groupBy("account_ref").agg(
        F.max_by(F.when(before, F.col("ledger_balance_eod")), F.when(before, F.col("date"))).alias("pre_balance"),
        F.bool_or(in_hold & is_true(F.col("ledger_balance_eod") < F.col("min_balance"))).alias("dipped"),
    )


def incentive_offer_funnel(
    accounts: DataFrame,
    account_days: DataFrame,
    transactions: DataFrame,
    rules: DataFrame,
    as_of=AS_OF,
    payout_code: str = "OFFER_PAYOUT",
) -> DataFrame:
    """Fund-and-hold offer funnel by offer month and account type.

    Stages per account opened in an offer month with a matching type:
    funded_predeadline (last balance up to the funding deadline, or
    yesterday, meets the minimum), funded_on_deadline (and the deadline has
    passed), maintained_balance (never below the minimum between the two
    deadlines and open past the hold deadline), paid_out (a credit of exactly
    the payout within a month after the hold deadline) and opened_protected
    (funded on deadline with a linked protected account). Accounts whose
    linked protected account maintained the balance itself are left out.
    Rows: each type and 'ALL' per month (grouping sets). Counts after the
    first two are NULL when zero. payout_liability is funded x payout when
    nothing was maintained, else maintained x payout when nothing was paid,
    else the amount paid.
    """
    yesterday = F.date_sub(as_date(as_of), 1)
    # Each offer month names its own account types, as a pattern.
    cohort = accounts.join(
        rules, (F.trunc(F.to_date("open_ts"), "month") == rules["offer_month"]) & F.expr("type ILIKE account_types")
    )
    children = (
        accounts.filter(F.col("parent_account_ref").isNotNull())
        .select("account_ref", "parent_account_ref", "close_date")
        .join(
            cohort.select(
                F.col("account_ref").alias("parent_account_ref"), "offer_month", "min_balance", "payout",
                "funding_deadline", "hold_deadline",
            ),
            "parent_account_ref",
        )
    )
    # An account is tracked under its own offer terms; a linked account that is
    # not itself an offer account is tracked under its parent's.
    own = cohort.select("account_ref", "funding_deadline", "hold_deadline", "min_balance")
    tracked = own.unionByName(
        children.select("account_ref", "funding_deadline", "hold_deadline", "min_balance")
        .join(own.select("account_ref"), "account_ref", "left_anti")
        .dropDuplicates(["account_ref"])
    )
    flags = _balance_flags(tracked, account_days, yesterday)

    def stages(df: DataFrame) -> DataFrame:
        d = df.join(flags, "account_ref", "left")
        funded = F.coalesce(F.col("pre_balance"), F.lit(0)) >= F.col("min_balance")
        past = yesterday >= F.col("funding_deadline")
        kept = funded & past & ~is_true("dipped") & (F.col("close_date").isNull() | (F.col("close_date") > F.col("hold_deadline")))
        return d.withColumn("funded", funded).withColumn("on_deadline", funded & past).withColumn("maintained", kept)

    child_stages = stages(children)
    maintaining_parents = child_stages.filter("maintained").select(F.col("parent_account_ref").alias("account_ref")).distinct()
    has_child = children.select(F.col("parent_account_ref").alias("account_ref")).distinct().withColumn("has_child", F.lit(True))
    payouts = (
        transactions.filter(F.col("tran_code") == payout_code)
        .join(cohort.select("account_ref", "payout", "hold_deadline"), "account_ref")
        .filter(
            (F.col("amount") == F.col("payout"))
            & (F.col("transaction_ts") >= F.col("hold_deadline").cast("timestamp_ntz"))
            & (F.col("transaction_ts") <= F.add_months("hold_deadline", 1).cast("timestamp_ntz"))
        )
        .groupBy("account_ref")
        .agg(F.max("amount").cast("double").alias("paid_amount"))
    )
    rows = (
        stages(cohort)
        .join(maintaining_parents, "account_ref", "left_anti")
        .join(payouts, "account_ref", "left")
        .join(has_child, "account_ref", "left")
        .select(
            "offer_month", F.col("type").alias("account_type"), "payout", "funded", "on_deadline", "maintained",
            F.col("paid_amount").isNotNull().alias("paid"), "paid_amount",
            (F.col("on_deadline") & is_true("has_child")).alias("opened_protected"),
        )
    )
    grouped = rows.groupingSets([["offer_month", "payout"], ["offer_month", "payout", "account_type"]], "offer_month", "payout", "account_type").agg(
        F.count(F.lit(1)).alias("eligible_accounts"),
        F.count_if("funded").alias("funded_predeadline"),
        _zero_as_null(F.count_if("on_deadline")).alias("funded_on_deadline"),
        _zero_as_null(F.count_if("maintained")).alias("maintained_balance"),
        _zero_as_null(F.count_if("paid")).alias("paid_out"),
        _zero_as_null(F.count_if("opened_protected")).alias("opened_protected"),
        F.sum("paid_amount").alias("paid_total"),
    )
    liability = (
        F.when(F.col("maintained_balance").isNull(), F.col("funded_predeadline") * F.col("payout"))
        .when(F.col("paid_out").isNull(), F.col("maintained_balance") * F.col("payout"))
        .otherwise(F.col("paid_total"))
    )
    return grouped.select(
        "offer_month",
        F.coalesce(F.col("account_type"), F.lit("ALL")).alias("account_type"),
        "eligible_accounts", "funded_predeadline", "funded_on_deadline", "maintained_balance",
        "paid_out", "opened_protected", liability.alias("payout_liability"),
    )


BADGE_EVENTS = {"expense": "Expense Created", "goal": "Goal Created"}


def badge_conversion(
    users: DataFrame,
    accounts: DataFrame,
    user_accounts: DataFrame,
    customer_days: DataFrame,
    client_events: DataFrame,
    experiment_id: int = 9002,
    day_x: int = 30,
    grain: str = "week",
    as_of=AS_OF,
    arms: Collection[int] = (),
    marketing_types: Collection[str] = (),
    prior_badges: Collection[bool] = (),
    entered_from=None,
    entered_before=None,
) -> DataFrame:
    """Milestone completion by arm at day X after experiment entry.

    Entry is a user's first exposure to the experiment; the arm is its
    variation. Users who had deposited, or had closed an individual checking
    account, on a day before entry are left out, and a user needs more than X
    days since entry and a snapshot on day X. Milestones (funded, expense, goal,
    swipe) count when reached from entry to day X; a swipe, goal or expense
    before entry marks a prior badge. Complete means all four milestones.

    ``arms``, ``marketing_types`` and ``prior_badges`` keep the selected values,
    or all when empty; entry dates run from ``entered_from`` up to, but without,
    ``entered_before``.
    Columns: entry_bucket, arm, first_marketing_type, users, funded, expense,
    goal, swipe, complete, prior_badge.
    """
    if not 0 <= day_x <= 30:
        raise ValueError("day_x must be between 0 and 30")
    exposures = client_events.filter((F.col("experiment_id") == experiment_id) & F.col("user_ref").isNotNull())
    entry = exposures.groupBy("user_ref").agg(
        F.min_by(F.struct("event_ts", "variation_id"), F.struct("event_ts", "variation_id")).alias("e")
    ).select("user_ref", F.col("e.event_ts").alias("entry_ts"), F.col("e.variation_id").alias("arm"))
    entry = entry.withColumn("entry_date", F.to_date("entry_ts")).filter(
        F.datediff(as_date(as_of), "entry_date") > day_x
    )
    if arms:
        entry = entry.filter(F.col("arm").isin(*arms))
    if entered_from is not None:
        entry = entry.filter(F.col("entry_date") >= as_date(entered_from))
    if entered_before is not None:
        entry = entry.filter(F.col("entry_date") < as_date(entered_before))
    closed = (
        accounts.filter((F.col("type") == "individual checking") & F.col("close_date").isNotNull())
        .join(user_accounts.select("account_ref", "user_ref"), "account_ref")
        .groupBy("user_ref")
        .agg(F.min("close_date").alias("first_closed"))
    )
    people = entry.join(
        users.select("user_ref", "first_deposit_ts", "first_marketing_type"), "user_ref"
    ).join(closed, "user_ref", "left")
    left_out = (F.to_date("first_deposit_ts") < F.col("entry_date")) | (F.col("first_closed") < F.col("entry_date"))
    people = people.filter(not_true(left_out))
    if marketing_types:
        people = people.filter(F.col("first_marketing_type").isin(*marketing_types))
    window_end = F.date_add("entry_date", day_x)
    daily = customer_days.select("user_ref", "date", "deposit_amount", "swipe_count").join(
        people.select("user_ref", "entry_date"), "user_ref"
    )
    per_day = daily.groupBy("user_ref").agg(
        F.bool_or((F.col("date") == F.date_add("entry_date", day_x))).alias("has_day_x"),
        F.bool_or(F.col("date").between(F.col("entry_date"), window_end) & (F.col("deposit_amount") > 0)).alias("funded"),
        F.bool_or(F.col("date").between(F.col("entry_date"), window_end) & (F.col("swipe_count") > 0)).alias("swipe"),
        F.bool_or((F.col("date") < F.col("entry_date")) & (F.col("swipe_count") > 0)).alias("prior_swipe"),
    )
    events = client_events.filter(F.col("description").isin(*BADGE_EVENTS.values()) & F.col("user_ref").isNotNull()).join(
        people.select("user_ref", "entry_ts"), "user_ref"
    )
    in_window = (F.col("event_ts") >= F.col("entry_ts")) & (F.to_date("event_ts") <= F.date_add(F.to_date("entry_ts"), day_x))
    per_event = events.groupBy("user_ref").agg(
        *[F.bool_or(in_window & (F.col("description") == d)).alias(k) for k, d in BADGE_EVENTS.items()],
        F.bool_or(F.col("event_ts") < F.col("entry_ts")).alias("prior_event"),
    )
    flags = (
        people.join(per_day, "user_ref").filter(F.col("has_day_x")).join(per_event, "user_ref", "left")
        .select(
            "user_ref", "arm", "first_marketing_type",
            F.date_trunc(grain, "entry_ts").cast("date").alias("entry_bucket"),
            is_true("funded").alias("funded"), is_true("expense").alias("expense"),
            is_true("goal").alias("goal"), is_true("swipe").alias("swipe"),
            (is_true("prior_swipe") | is_true("prior_event")).alias("prior_badge"),
        )
        .withColumn("complete", F.col("funded") & F.col("expense") & F.col("goal") & F.col("swipe"))
    )
    if prior_badges:
        flags = flags.filter(F.col("prior_badge").isin(*prior_badges))
    return flags.groupBy("entry_bucket", "arm", "first_marketing_type").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(c).alias(c) for c in ("funded", "expense", "goal", "swipe", "complete", "prior_badge")],
    )


def dispute_reorder_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dispute_reorder_funnel(t.client_events, t.cards)


def incentive_offer_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return incentive_offer_funnel(t.accounts, t.account_days, t.transactions, offer_terms(spark))


def badge_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return badge_conversion(t.users, t.accounts, t.user_accounts, t.customer_days, t.client_events)


# Reference SQL (DuckDB dialect) stating what the dispute funnel returns.

DISPUTE_REORDER_FUNNEL_SQL = """
WITH ev AS (SELECT DISTINCT *, coalesce(user_ref, device_id, anonymous_ref) AS identity FROM client_events),
population AS (
  SELECT identity, min(event_ts) AS first_dispute FROM ev
  WHERE identity IS NOT NULL AND event_ts >= TIMESTAMP '2024-03-01'
    AND (description = 'Unrecognized Transaction Reported'
         OR (event_group = 'dispute' AND json_extract_string(event_value, '$.reason') = 'unrecognized_transaction'))
  GROUP BY 1)
SELECT e.description AS step, count(DISTINCT e.identity) AS users
FROM ev e JOIN population p USING (identity)
WHERE e.event_group IN ('dispute', 'card') AND e.event_ts >= p.first_dispute GROUP BY 1
UNION ALL
SELECT 'self_service_card', count(DISTINCT user_ref) FROM cards
WHERE is_self_service_reorder AND created_ts >= TIMESTAMP '2024-03-01'
"""

INCENTIVE_OFFER_FUNNEL_SQL = """
WITH rules(offer_month, min_balance, payout, funding_deadline, hold_deadline) AS (VALUES
  (DATE '2023-07-01', 10000.0, 250.0, DATE '2023-08-15', DATE '2023-10-31'),
  (DATE '2023-08-01', 10000.0, 250.0, DATE '2023-09-16', DATE '2023-12-31'),
  (DATE '2023-09-01', 10000.0, 150.0, DATE '2023-10-15', DATE '2023-12-31')),
cohort AS (
  SELECT a.account_ref, a.type, a.close_date, r.* FROM accounts a
  JOIN rules r ON date_trunc('month', a.open_ts::DATE) = r.offer_month WHERE a.type ILIKE '%checking'),
children AS (
  SELECT c.account_ref, c.parent_account_ref, c.close_date, p.min_balance, p.funding_deadline, p.hold_deadline
  FROM accounts c JOIN cohort p ON c.parent_account_ref = p.account_ref),
tracked AS (
  SELECT account_ref, funding_deadline, hold_deadline, min_balance FROM cohort
  UNION ALL
  SELECT DISTINCT account_ref, funding_deadline, hold_deadline, min_balance FROM children
  WHERE account_ref NOT IN (SELECT account_ref FROM cohort)),
flags AS (
  SELECT d.account_ref,
         arg_max_null(d.ledger_balance_eod, d.date) FILTER (WHERE d.date <= least(t.funding_deadline, DATE '2024-12-31')) AS pre_balance,
         bool_or(d.date BETWEEN t.funding_deadline AND t.hold_deadline AND d.date <= DATE '2024-12-31'
                 AND coalesce(d.ledger_balance_eod < t.min_balance, false)) AS dipped
  FROM account_days d JOIN tracked t USING (account_ref) GROUP BY 1),
child_kept AS (
  SELECT DISTINCT c.parent_account_ref AS account_ref FROM children c LEFT JOIN flags f USING (account_ref)
  WHERE coalesce(f.pre_balance, 0) >= c.min_balance AND DATE '2024-12-31' >= c.funding_deadline
    AND NOT coalesce(f.dipped, false) AND (c.close_date IS NULL OR c.close_date > c.hold_deadline)),
paid AS (
  SELECT t.account_ref, max(t.amount)::DOUBLE AS paid_amount FROM transactions t JOIN cohort c USING (account_ref)
  WHERE t.tran_code = 'OFFER_PAYOUT' AND t.amount = c.payout
    AND t.transaction_ts >= c.hold_deadline::TIMESTAMP AND t.transaction_ts <= (c.hold_deadline + INTERVAL 1 MONTH)::TIMESTAMP
  GROUP BY 1),
staged AS (
  SELECT c.offer_month, c.type AS account_type, c.payout,
         coalesce(f.pre_balance, 0) >= c.min_balance AS funded,
         coalesce(f.pre_balance, 0) >= c.min_balance AND DATE '2024-12-31' >= c.funding_deadline AS on_deadline,
         coalesce(f.pre_balance, 0) >= c.min_balance AND DATE '2024-12-31' >= c.funding_deadline
           AND NOT coalesce(f.dipped, false) AND (c.close_date IS NULL OR c.close_date > c.hold_deadline) AS maintained,
         p.paid_amount,
         c.account_ref IN (SELECT parent_account_ref FROM children) AS has_child
  FROM cohort c LEFT JOIN flags f USING (account_ref) LEFT JOIN paid p USING (account_ref)
  WHERE c.account_ref NOT IN (SELECT account_ref FROM child_kept)),
grouped AS (
  SELECT offer_month, payout, account_type, count(*) AS eligible_accounts,
         count(*) FILTER (WHERE funded) AS funded_predeadline,
         nullif(count(*) FILTER (WHERE on_deadline), 0) AS funded_on_deadline,
         nullif(count(*) FILTER (WHERE maintained), 0) AS maintained_balance,
         nullif(count(paid_amount), 0) AS paid_out,
         nullif(count(*) FILTER (WHERE on_deadline AND has_child), 0) AS opened_protected,
         sum(paid_amount) AS paid_total
  FROM staged GROUP BY GROUPING SETS ((offer_month, payout), (offer_month, payout, account_type)))
SELECT offer_month, coalesce(account_type, 'ALL') AS account_type, eligible_accounts, funded_predeadline,
       funded_on_deadline, maintained_balance, paid_out, opened_protected,
       CASE WHEN maintained_balance IS NULL THEN funded_predeadline * payout
            WHEN paid_out IS NULL THEN maintained_balance * payout ELSE paid_total END AS payout_liability
FROM grouped
"""

BADGE_CONVERSION_SQL = """
WITH entry AS (
  SELECT DISTINCT ON (user_ref) user_ref, event_ts AS entry_ts, variation_id AS arm, event_ts::DATE AS entry_date
  FROM client_events WHERE experiment_id = 9002 AND user_ref IS NOT NULL
  ORDER BY user_ref, event_ts, variation_id NULLS FIRST),
people AS (
  SELECT e.*, u.first_marketing_type FROM entry e JOIN users u USING (user_ref)
  WHERE date_diff('day', e.entry_date, DATE '2025-01-01') > 30
    AND (u.first_deposit_ts IS NULL OR u.first_deposit_ts::DATE >= e.entry_date)
    AND NOT EXISTS (FROM user_accounts ua JOIN accounts a USING (account_ref) WHERE ua.user_ref = e.user_ref
                    AND a.type = 'individual checking' AND a.close_date < e.entry_date)),
per_day AS (
  SELECT p.user_ref,
         bool_or(cd.date = p.entry_date + 30) AS has_day_x,
         bool_or(cd.date BETWEEN p.entry_date AND p.entry_date + 30 AND cd.deposit_amount > 0) AS funded,
         bool_or(cd.date BETWEEN p.entry_date AND p.entry_date + 30 AND cd.swipe_count > 0) AS swipe,
         bool_or(cd.date < p.entry_date AND cd.swipe_count > 0) AS prior_swipe
  FROM customer_days cd JOIN people p USING (user_ref) GROUP BY 1),
per_event AS (
  SELECT p.user_ref,
         bool_or(ev.event_ts >= p.entry_ts AND ev.event_ts::DATE <= p.entry_date + 30 AND ev.description = 'Expense Created') AS expense,
         bool_or(ev.event_ts >= p.entry_ts AND ev.event_ts::DATE <= p.entry_date + 30 AND ev.description = 'Goal Created') AS goal,
         bool_or(ev.event_ts < p.entry_ts) AS prior_event
  FROM client_events ev JOIN people p USING (user_ref)
  WHERE ev.description IN ('Expense Created', 'Goal Created') GROUP BY 1),
flags AS (
  SELECT date_trunc('week', p.entry_ts)::DATE AS entry_bucket, p.arm, p.first_marketing_type,
         coalesce(d.funded, false) AS funded, coalesce(e.expense, false) AS expense, coalesce(e.goal, false) AS goal,
         coalesce(d.swipe, false) AS swipe,
         coalesce(d.prior_swipe, false) OR coalesce(e.prior_event, false) AS prior_badge
  FROM people p JOIN per_day d USING (user_ref) LEFT JOIN per_event e USING (user_ref) WHERE d.has_day_x)
SELECT entry_bucket, arm, first_marketing_type, count(*) AS users,
       count(*) FILTER (WHERE funded) AS funded, count(*) FILTER (WHERE expense) AS expense,
       count(*) FILTER (WHERE goal) AS goal, count(*) FILTER (WHERE swipe) AS swipe,
       count(*) FILTER (WHERE funded AND expense AND goal AND swipe) AS complete,
       count(*) FILTER (WHERE prior_badge) AS prior_badge
FROM flags GROUP BY 1, 2, 3
"""
