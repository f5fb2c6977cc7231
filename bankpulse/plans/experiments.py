"""Experiment design and measurement: arm assignment, exact samples,
baselines, pre-launch balance checks, readouts, support-contact metrics,
the landing-page test and the regression models.

Per-user measures are built with one grouped aggregation each; tests reduce
them to moments per arm on the executors, and only the p-values (one per
test) are finished in Python.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import (
    INTEREST_RATE,
    SWIPE_FEE,
    SWIPE_VOLUME_RATE,
    as_date,
    as_ts,
    is_true,
    month_start,
    not_true,
    strip_prefix,
)
from bankpulse.functions.pvalues import chi2_pvalue, t_pvalue
from bankpulse.operators import regression
from bankpulse.operators.sampling import arm_sizes, assign_arms, sample_exact
from bankpulse.operators.stats import (
    chi_square_two_groups,
    combine_moments,
    group_moments,
    ols_through_origin,
    pooled_t,
    ttest_from_moments,
    ttest_two_groups,
    yates_chi2,
)
from bankpulse.sources.storage import export_csv, job_path, save_table, shared_dir
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"
EXPERIMENT_ID = 9001


# Arms and samples


def eligible_users(users: DataFrame) -> DataFrame:
    """Enrolled users who are neither fraud-flagged nor frozen."""
    return users.filter(
        F.col("first_account_open_date").isNotNull() & not_true("is_fraudster") & not_true("is_frozen")
    ).select("user_ref")


def draw_arms(users: DataFrame, test_share: float = 0.4, control_share: float = 0.4, seed=7) -> DataFrame:
    """Disjoint test and control arms of exact size, plus the rest.

    Sizes are shares of the eligible users, rounded down. The order is the
    seeded hash of the user id, so the same seed always gives the same arms.
    Columns: user_ref, arm.
    """
    eligible = eligible_users(users)
    test, control = arm_sizes(eligible.count(), test_share, control_share)
    return assign_arms(eligible, "user_ref", seed, test, control).select("user_ref", "arm")


def drawn_arms(users: DataFrame, **kwargs) -> DataFrame:
    """``draw_arms`` materialized once in the shared checkpoint folder, for jobs
    that read the assignment several times (baselines, contacts, tests)."""
    shared_dir(users.sparkSession)
    return draw_arms(users, **kwargs).checkpoint(eager=True)


def store_arms(arms: DataFrame, table: str, export_dir: str) -> DataFrame:
    """Store the assignment as a table and export each arm's ids as CSV."""
    stored = save_table(arms, table)
    for arm in ("test", "control"):
        export_csv(stored.filter(F.col("arm") == arm).select("user_ref"), f"{export_dir}/{arm}")
    return stored


def baseline_metrics(customer_days: DataFrame, ids: DataFrame, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per-user baseline over the ``days`` days up to ``as_of``.

    Columns: user_ref, avg_balance, deposits, swipe_amount, swipes.
    """
    window = (F.col("date") > F.date_sub(as_date(as_of), days)) & (F.col("date") <= as_date(as_of))
    return (
        customer_days.filter(window)
        .join(ids.select("user_ref"), "user_ref", "left_semi")
        .groupBy("user_ref")
        .agg(
            F.avg(F.col("balance_eod").cast("double")).alias("avg_balance"),
            F.sum("deposit_amount").cast("decimal(28,2)").alias("deposits"),
            F.sum("swipe_amount").cast("decimal(28,2)").alias("swipe_amount"),
            F.sum("swipe_count").cast("long").alias("swipes"),
        )
    )


BASELINE_MEASURES = ["avg_balance", "deposits", "swipe_amount", "swipes"]


def measured_users(ids: DataFrame, baseline: DataFrame, support_cases: DataFrame, as_of=AS_OF, contact_days: int = 30) -> DataFrame:
    """``ids`` with each user's baseline (null without one) and had_contact, 1 or 0."""
    end = as_ts(as_of)
    contacted = (
        support_cases.filter(
            F.col("user_ref").isNotNull()
            & (F.col("created_ts") >= end - F.expr(f"INTERVAL {contact_days} DAYS"))
            & (F.col("created_ts") < end)
        )
        .select("user_ref")
        .distinct()
        .withColumn("had_contact", F.lit(True))
    )
    return (
        ids.join(baseline, "user_ref", "left")
        .join(contacted, "user_ref", "left")
        .withColumn("had_contact", is_true("had_contact").cast("double"))
    )


def compare_arms(moments: DataFrame, draws: list[str], metric_min_p: float = 0.2, flag_min_p: float = 0.1) -> DataFrame:
    """Test against control and against the population, from moments per arm and measure.

    The population is the combination of all arms. ``draws`` names the columns
    that tell several draws apart. Metrics use a pooled t-test, the contact flag a
    Yates chi-square whose 2x2 table comes from the same moments (n and mean of a
    0/1 value give the true count). Columns: draws, comparison, measure, p_value, passes.
    """
    keys = [*draws, "measure"]
    test = moments.filter(F.col("arm") == "test").drop("arm")
    control = moments.filter(F.col("arm") == "control").drop("arm")
    parts = []
    for name, other in (("test_vs_control", control), ("test_vs_population", combine_moments(moments, keys))):
        t = ttest_from_moments(test, other, keys).filter(F.col("measure") != "had_contact").select(
            *keys, "p_value", (F.col("p_value") > metric_min_p).alias("passes")
        )
        flag = (
            test.filter(F.col("measure") == "had_contact")
            .select(*keys, F.col("n").alias("na"), (F.col("n") * F.col("mean")).alias("ta"))
            .join(
                other.filter(F.col("measure") == "had_contact").select(
                    *keys, F.col("n").alias("nb"), (F.col("n") * F.col("mean")).alias("tb")
                ),
                keys,
                "full",
            )
            .fillna(0, ["na", "ta", "nb", "tb"])
        )
        chi2 = yates_chi2(F.col("ta"), F.col("na") - F.col("ta"), F.col("tb"), F.col("nb") - F.col("tb"))
        c = flag.withColumn("p_value", chi2_pvalue(chi2, 1)).select(
            *keys, "p_value", (F.col("p_value") > flag_min_p).alias("passes")
        )
        parts.append(t.unionByName(c).withColumn("comparison", F.lit(name)))
    return parts[0].unionByName(parts[1]).select(*draws, "comparison", "measure", "p_value", "passes")


def balance_check(arms: DataFrame, baseline: DataFrame, support_cases: DataFrame, as_of=AS_OF) -> DataFrame:
    """Compare test with control, and with the whole population, before launch.

    Users without a baseline are left out of the metrics. A failed check means
    redrawing with the next seed, see ``experiment_design.balanced_arms``.
    Columns: comparison, measure, p_value, passes.
    """
    per_user = measured_users(arms, baseline, support_cases, as_of)
    # The moments table is a handful of rows read by four tests; a checkpoint
    # in the shared folder stops each test from re-deriving the arms.
    shared_dir(per_user.sparkSession)
    moments = group_moments(per_user, "arm", [*BASELINE_MEASURES, "had_contact"], "measure").checkpoint(eager=True)
    return compare_arms(moments, [])


def experiment_readout(
    arms: DataFrame,
    customer_days: DataFrame,
    support_cases: DataFrame,
    start="2024-07-01",
    end="2024-12-31",
) -> DataFrame:
    """Size, total, mean and p-value per arm and measure.

    deposits and swipes are per-user sums over the window (0 without rows),
    tested with a pooled t-test; contacted (any support case in the window)
    with a Yates chi-square. Columns: measure, arm, n, total, mean, p_value.
    """
    in_arms = arms.filter(F.col("arm").isin("test", "control")).select("user_ref", "arm")
    activity = (
        customer_days.filter(F.col("date").between(as_date(start), as_date(end)))
        .groupBy("user_ref")
        .agg(
            F.sum(F.col("deposit_amount").cast("double")).alias("deposits"),
            F.sum(F.col("swipe_count").cast("double")).alias("swipes"),
        )
    )
    contacts = (
        support_cases.filter(F.to_date("created_ts").between(as_date(start), as_date(end)))
        .select("user_ref")
        .distinct()
        .withColumn("contacted", F.lit(1.0))
    )
    per_user = in_arms.join(activity, "user_ref", "left").join(contacts, "user_ref", "left").fillna(
        0.0, ["deposits", "swipes", "contacted"]
    )
    long = per_user.unpivot(["user_ref", "arm"], ["deposits", "swipes", "contacted"], "measure", "value")
    stats = long.groupBy("measure", "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
    )
    a, b = stats.filter(F.col("arm") == "test").alias("a"), stats.filter(F.col("arm") == "control").alias("b")
    pair = a.join(b, "measure", "full")
    t, dof = pooled_t(F.col("a.n"), F.col("a.mean"), F.col("a.var"), F.col("b.n"), F.col("b.mean"), F.col("b.var"))
    chi = yates_chi2(F.col("a.total"), F.col("a.n") - F.col("a.total"), F.col("b.total"), F.col("b.n") - F.col("b.total"))
    p = F.when(F.col("measure") == "contacted", chi2_pvalue(chi, 1)).otherwise(t_pvalue(t, dof))
    tests = pair.select("measure", p.alias("p_value"))
    return stats.join(tests, "measure", "left").select("measure", "arm", "n", "total", "mean", "p_value")


def sample_accounts(accounts: DataFrame, n: int = 1000, seed=3) -> DataFrame:
    """n accounts without replacement, reproducible by seed."""
    return sample_exact(accounts, "account_ref", n, seed).select("account_ref", "type")


# Group comparisons on users


def user_sums(customer_days: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    return (
        customer_days.filter(F.col("date").between(as_date(start), as_date(end)))
        .groupBy("user_ref")
        .agg(
            F.sum(F.col("deposit_amount").cast("double")).alias("deposit_amount"),
            F.sum(F.col("swipe_count").cast("double")).alias("swipe_count"),
        )
    )


def marketing_ttest(customer_days: DataFrame, users: DataFrame) -> DataFrame:
    """Paid against non-paid users on 2024 deposits and swipes."""
    rows = user_sums(customer_days).join(users.select("user_ref", "first_marketing_type"), "user_ref")
    return ttest_two_groups(rows, "first_marketing_type", "paid", "non-paid", ["deposit_amount", "swipe_count"])


def marketing_chi_square(users: DataFrame) -> DataFrame:
    """Paid against non-paid users on product and risk flags."""
    return chi_square_two_groups(
        users, "first_marketing_type", "paid", "non-paid", ["has_protected_account", "has_loan_accounts", "is_fraudster"]
    )


def user_month_panel(customer_days: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """One observation per user-month: deposits, mean balance and swipes."""
    return (
        customer_days.filter(F.col("date").between(as_date(start), as_date(end)))
        .groupBy("user_ref", month_start("date").alias("month"))
        .agg(
            F.sum(F.col("deposit_amount").cast("double")).alias("deposits"),
            F.avg(F.col("balance_eod").cast("double")).alias("balance"),
            F.sum(F.col("swipe_count").cast("double")).alias("swipes"),
        )
        .na.drop(subset=["deposits", "balance", "swipes"])
    )


def deposits_model(customer_days: DataFrame) -> DataFrame:
    """Monthly deposits on mean balance and swipes, with intercept."""
    return regression.ols_table(user_month_panel(customer_days), "deposits", ["balance", "swipes"])


def deposits_by_channel_model(customer_days: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly deposits on balance with dummy-coded first channel.

    The first channel in sorted order is the base level; each other level is
    a term named after the channel.
    """
    panel = user_month_panel(customer_days).join(
        users.filter(F.col("first_channel").isNotNull()).select("user_ref", "first_channel"), "user_ref"
    )
    levels = regression.factor_levels(panel, "first_channel")
    coded, names = regression.dummy_code(panel, "first_channel", levels, "ch")
    table = regression.ols_table(coded, "deposits", ["balance", *names], ["balance", *levels[1:]])
    return table.drop("r2")


def deposits_model_summary(customer_days: DataFrame) -> DataFrame:
    """Full summary of the deposits model."""
    return regression.ols_summary(
        user_month_panel(customer_days), "deposits", ["balance", "swipes"], ["month"], panel_key="user_ref"
    )


def swipes_on_deposits(account_days: DataFrame) -> DataFrame:
    """Per-account swipes on deposits through the origin."""
    per_account = account_days.groupBy("account_ref").agg(
        F.sum(F.coalesce(F.col("deposit_amount"), F.lit(0)).cast("double")).alias("x"),
        F.sum(F.coalesce(F.col("swipe_count"), F.lit(0)).cast("double")).alias("y"),
    )
    return ols_through_origin(per_account, "y", "x")


def feature_revenue_model(customer_days: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Revenue models without intercept.

    Per user over the year: interest = 12 months of interest on the mean
    balance, swipe revenue from swipe counts and volume, goals = the most
    budgeting goals held at once. 'swipe_on_interest' regresses swipe revenue
    on interest; 'log_revenue_on_goals' regresses ln(revenue) on goals,
    dropping users with non-positive revenue.
    Columns: model, n, slope, se, r2, p_value.
    """
    per_user = (
        customer_days.filter(F.col("date").between(as_date(start), as_date(end)))
        .groupBy("user_ref")
        .agg(
            F.avg(F.col("balance_eod").cast("double")).alias("adb"),
            F.sum(F.col("swipe_count").cast("double")).alias("swipes"),
            F.sum(F.col("swipe_amount").cast("double")).alias("volume"),
            F.max(F.col("num_expense_goals") + F.col("num_standard_goals")).cast("double").alias("goals"),
        )
        .withColumn("interest", F.col("adb") * INTEREST_RATE / 12 * 12)
        .withColumn("swipe_rev", F.col("swipes") * SWIPE_FEE + F.col("volume") * SWIPE_VOLUME_RATE)
        .withColumn("revenue", F.col("interest") + F.col("swipe_rev"))
    )
    first = ols_through_origin(per_user, "swipe_rev", "interest").withColumn("model", F.lit("swipe_on_interest"))
    logged = per_user.filter(F.col("revenue") > 0).withColumn("log_revenue", F.log("revenue"))
    second = ols_through_origin(logged, "log_revenue", "goals").withColumn("model", F.lit("log_revenue_on_goals"))
    return first.unionByName(second).select("model", "n", "slope", "se", "r2", "p_value")


# Support contacts


def experiment_arms(client_events: DataFrame, experiment_id: int = EXPERIMENT_ID) -> DataFrame:
    """Each user's variation at their earliest exposure (ties: smallest variation)."""
    exposures = client_events.filter(
        (F.col("experiment_id") == experiment_id) & F.col("user_ref").isNotNull()
    )
    return exposures.groupBy("user_ref").agg(
        F.min_by("variation_id", F.struct("event_ts", "variation_id")).alias("arm")
    )


CONTACT_CHANNELS = ("phone", "chat", "message")


def experiment_contacts(
    arms: DataFrame,
    accounts: DataFrame,
    user_accounts: DataFrame,
    support_cases: DataFrame,
    start="2024-01-01",
    end="2024-06-30",
    end_inclusive: bool = True,
) -> DataFrame:
    """Support contacts per experiment user by channel and new-card topic.

    Every arm user owning an open account gets a row, zeros included.
    Calls and chats count distinct case numbers, messages distinct case ids.
    Columns: user_ref, arm, all_cases, phone_cases, chat_cases,
    message_cases, new_card_phone, new_card_chat, new_card_message.
    """
    open_accounts = accounts.filter(F.col("close_date").isNull()).select("account_ref")
    owners = user_accounts.join(open_accounts, "account_ref", "left_semi").select("user_ref").distinct()
    population = arms.join(owners, "user_ref", "left_semi")
    day = F.to_date("created_ts")
    in_window = (day >= as_date(start)) & ((day <= as_date(end)) if end_inclusive else (day < as_date(end)))
    cases = support_cases.filter(
        (F.col("record_type") == "customer_support") & F.col("origin").isin(*CONTACT_CHANNELS) & in_window
    ).join(population.select("user_ref"), "user_ref", "left_semi")
    new_card = F.coalesce(F.array_contains("contact_reasons", "new card"), F.lit(False))
    origin = F.col("origin")
    # Cases are reduced to one row per user and case number first, so distinct
    # numbers are a count of rows and no distinct aggregate expands the cases.
    numbers = cases.dropDuplicates(["case_id"]).groupBy("user_ref", "case_number").agg(
        F.lit(1).alias("all_cases"),
        F.max((origin == "phone").cast("int")).alias("phone_cases"),
        F.max((origin == "chat").cast("int")).alias("chat_cases"),
        F.count_if(origin == "message").alias("message_cases"),
        F.max(((origin == "phone") & new_card).cast("int")).alias("new_card_phone"),
        F.max(((origin == "chat") & new_card).cast("int")).alias("new_card_chat"),
        F.count_if((origin == "message") & new_card).alias("new_card_message"),
    )
    counts = numbers.groupBy("user_ref").agg(*[F.sum(c).alias(c) for c in numbers.columns[2:]])
    metrics = [c for c in counts.columns if c != "user_ref"]
    return population.join(counts, "user_ref", "left").select(
        "user_ref", F.col("arm").cast("long").alias("arm"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in metrics],
    )


def experiment_contacts_by_platform(
    arms: DataFrame,
    accounts: DataFrame,
    user_accounts: DataFrame,
    support_cases: DataFrame,
    client_events: DataFrame,
    platform: str = "android",
    since="2024-01-01",
    start="2024-01-01",
    end="2024-06-30",
) -> DataFrame:
    """Experiment contacts with an exclusive end, without users seen on one platform since a date."""
    seen = client_events.filter(
        (F.col("client") == platform) & (F.col("event_date") >= as_date(since)) & F.col("user_ref").isNotNull()
    ).select("user_ref")
    kept = arms.join(seen, "user_ref", "left_anti")
    return experiment_contacts(kept, accounts, user_accounts, support_cases, start, end, end_inclusive=False)


def contact_touches(
    users: DataFrame, customer_days: DataFrame, support_cases: DataFrame, as_of=AS_OF, days: int = 30,
    excluded_topic: str = "wallet verification",
) -> DataFrame:
    """Calls plus chat messages per user in the last ``days`` days.

    Population: users not flagged as fraud with a snapshot in the window.
    Calls are phone cases over 30 seconds without the excluded topic.
    Customer-sent chat messages with a subject not mentioning the topic count
    once per user and ISO week. Columns: user_ref, calls, messages, total,
    contacted.
    """
    end_d = as_date(as_of)
    start_d = F.date_sub(end_d, days)
    active = customer_days.filter((F.col("date") >= start_d) & (F.col("date") < end_d)).select("user_ref")
    population = users.filter(not_true("is_fraudster")).select("user_ref").join(active, "user_ref", "left_semi")
    end_ts, start_ts = as_ts(as_of), as_ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    recent = support_cases.filter(
        (F.col("created_ts") >= start_ts) & (F.col("created_ts") < end_ts) & F.col("user_ref").isNotNull()
    )
    topic = F.coalesce(F.array_contains("contact_reasons", excluded_topic), F.lit(False))
    calls = recent.filter((F.col("origin") == "phone") & (F.col("duration_s") > 30) & ~topic)
    messages = recent.filter(
        F.col("origin").isin("message", "chat")
        & (F.col("sender").isNull() | (F.col("sender") == ""))
        & F.col("subject").isNotNull()
        & ~F.lower("subject").contains(excluded_topic)
    )
    per_user = (
        calls.select("user_ref", F.lit(1).alias("call"), F.lit(None).cast("timestamp_ntz").alias("week"))
        .unionByName(
            messages.select(
                "user_ref", F.lit(0).alias("call"), F.date_trunc("week", "created_ts").cast("timestamp_ntz").alias("week")
            )
        )
        .groupBy("user_ref")
        .agg(F.sum("call").alias("calls"), F.count_distinct("week").alias("messages"))
    )
    return (
        population.join(per_user, "user_ref", "left")
        .select(
            "user_ref",
            F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        )
        .withColumn("total", F.col("calls") + F.col("messages"))
        .withColumn("contacted", (F.col("total") > 0).cast("int"))
    )


def contact_flags(users: DataFrame, support_cases: DataFrame, as_of=AS_OF, days: int = 120, prefix: str = "ext_") -> DataFrame:
    """Customer-started chats and phone cases per user, with 0/1 flags.

    A case without a user id takes the prefixed id with the exact prefix
    removed. Every user has a row. Columns: user_ref, chats,
    phone_cases, chat_flag, phone_flag.
    """
    end_ts = as_ts(as_of)
    cases = support_cases.filter(
        (F.col("initiator") == "customer")
        & (F.col("created_ts") >= end_ts - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("created_ts") < end_ts)
    ).withColumn("uid", F.coalesce(F.col("user_ref"), strip_prefix("prefixed_user_ref", prefix)))
    counts = cases.filter(F.col("uid").isNotNull()).groupBy(F.col("uid").alias("user_ref")).agg(
        F.count_distinct(F.when(F.col("origin").isin("chat", "message"), F.col("case_id"))).alias("chats"),
        F.count_distinct(F.when(F.col("origin") == "phone", F.col("case_id"))).alias("phone_cases"),
    )
    return (
        users.select("user_ref")
        .join(counts, "user_ref", "left")
        .select(
            "user_ref",
            F.coalesce("chats", F.lit(0)).cast("long").alias("chats"),
            F.coalesce("phone_cases", F.lit(0)).cast("long").alias("phone_cases"),
        )
        .withColumn("chat_flag", (F.col("chats") > 0).cast("int"))
        .withColumn("phone_flag", (F.col("phone_cases") > 0).cast("int"))
    )


def first_exposure(client_events: DataFrame) -> DataFrame:
    """Each user's earliest exposure per experiment, ties kept.

    Repeated deliveries of one event count once. Columns: user_ref,
    experiment_id, variation_id, event_ts, event_ref.
    """
    exposures = client_events.filter(F.col("experiment_id").isNotNull() & F.col("user_ref").isNotNull())
    firsts = exposures.groupBy("user_ref", "experiment_id").agg(F.min("event_ts").alias("event_ts"))
    return (
        exposures.join(firsts, ["user_ref", "experiment_id", "event_ts"], "left_semi")
        .dropDuplicates(["event_ref"])
        .select("user_ref", "experiment_id", "variation_id", "event_ts", "event_ref")
    )


LANDING_MEANS = {
    "balance": "balance_eod",
    "first_deposit": "first_deposit",
    "swipes": "swipe_count",
    "savings_balance": "protected_balance_eod",
}
LANDING_RATES = {"deposit_rate": "deposited", "swipe_rate": "swiped", "savings_rate": "saved"}


def landing_page_test(
    client_events: DataFrame,
    users: DataFrame,
    customer_days: DataFrame,
    transactions: DataFrame,
    experiment_id: int = EXPERIMENT_ID,
    day: int = 14,
    max_swipes: int = 50,
    compared=(1, 2),
) -> DataFrame:
    """Day-14 outcomes of paid-channel users by first-seen variant.

    The first exposure must precede account opening. Users without a day-14
    snapshot, or with ``max_swipes`` or more swipes on it, drop. The first
    deposit is the earliest deposit above 1 by day 14 (ties: smallest
    transaction id). Means are t-tested and rates chi-square tested
    between the two ``compared`` variants; others are reported without a
    p-value. Output is long: variation_id, measure, users,
    value, p_value.
    """
    paid = users.filter(F.col("first_marketing_type") == "paid").select(
        "user_ref", "first_account_open_ts", "first_account_open_date"
    )
    exposures = client_events.filter((F.col("experiment_id") == experiment_id) & F.col("user_ref").isNotNull())
    first = exposures.groupBy("user_ref").agg(
        F.min_by(F.struct("event_ts", "variation_id"), F.struct("event_ts", "variation_id")).alias("f")
    ).select("user_ref", F.col("f.event_ts").alias("exposed_ts"), F.col("f.variation_id").alias("variation_id"))
    cohort = first.join(paid, "user_ref").filter(F.col("exposed_ts") < F.col("first_account_open_ts"))
    snap = customer_days.select(
        "user_ref", "date", "balance_eod", "swipe_count", "protected_balance_eod"
    ).dropDuplicates(["user_ref", "date"])
    at_day = cohort.join(
        snap,
        (cohort["user_ref"] == snap["user_ref"]) & (snap["date"] == F.date_add(cohort["first_account_open_date"], day)),
    ).drop(snap["user_ref"]).filter(F.col("swipe_count") < max_swipes)
    # Stored once: the deposits, the means and both tests start from these users.
    shared_dir(users.sparkSession)
    at_day = at_day.checkpoint()
    deposits = (
        transactions.filter(F.col("is_deposit") & (F.col("amount") > 1) & F.col("user_ref").isNotNull())
        .join(at_day.select("user_ref", "first_account_open_date"), "user_ref")
        .filter(F.col("transaction_date") <= F.date_add("first_account_open_date", day))
        .groupBy("user_ref")
        .agg(F.min_by("amount", F.struct("transaction_ts", "transaction_id")).alias("first_deposit"))
    )
    per_user = (
        at_day.join(deposits, "user_ref", "left")
        .withColumn("deposited", F.col("first_deposit").isNotNull())
        .withColumn("swiped", F.col("swipe_count") > 0)
        .withColumn("saved", F.col("protected_balance_eod") > 0)
    )
    a, b = compared
    users_per = per_user.groupBy("variation_id").agg(F.count(F.lit(1)).alias("users"))
    means = per_user.groupBy("variation_id").agg(
        *[F.avg(F.col(c).cast("double")).alias(m) for m, c in LANDING_MEANS.items()],
        *[F.avg(F.col(c).cast("double")).alias(m) for m, c in LANDING_RATES.items()],
    )
    long = means.unpivot(["variation_id"], list(LANDING_MEANS) + list(LANDING_RATES), "measure", "value")
    t = ttest_two_groups(per_user, "variation_id", a, b, list(LANDING_MEANS.values()), "column")
    c = chi_square_two_groups(per_user, "variation_id", a, b, list(LANDING_RATES.values()), "column")
    names = {**{v: k for k, v in LANDING_MEANS.items()}, **{v: k for k, v in LANDING_RATES.items()}}
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    pvals = (
        t.select("column", "p_value").unionByName(c.select("column", "p_value"))
        .select(mapping[F.col("column")].alias("measure"), "p_value")
    )
    return (
        long.join(users_per, "variation_id")
        .join(pvals, "measure", "left")
        .select(
            F.col("variation_id").cast("long"), "measure", "users", "value",
            F.when(F.col("variation_id").isin(a, b), F.col("p_value")).alias("p_value"),
        )
    )


# Jobs


def assign_arms_job(spark: SparkSession, data_dir: str, table: str = "experiment_arms") -> DataFrame:
    """Draw the arms, store them as a table and export each arm as CSV."""
    arms = draw_arms(Tables(spark, data_dir).users)
    return store_arms(arms, table, job_path(spark, "exports", table, AS_OF))


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_accounts(Tables(spark, data_dir).accounts)


def baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = t.users.filter(F.col("first_account_open_date") < as_date(AS_OF)).select("user_ref")
    return baseline_metrics(t.customer_days, ids)


def balance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = drawn_arms(t.users)
    baseline = baseline_metrics(t.customer_days, arms)
    return balance_check(arms, baseline, t.support_cases)


def experiment_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiment_readout(drawn_arms(t.users), t.customer_days, t.support_cases)


def stat_ttest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return marketing_ttest(t.customer_days, t.users)


def stat_chi_square_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_chi_square(Tables(spark, data_dir).users)


def stat_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits_model(Tables(spark, data_dir).customer_days)


def stat_ols_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deposits_by_channel_model(t.customer_days, t.users)


def stat_ols_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits_model_summary(Tables(spark, data_dir).customer_days)


def stat_ols_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipes_on_deposits(Tables(spark, data_dir).account_days)


def feature_revenue_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_revenue_model(Tables(spark, data_dir).customer_days)


def experiment_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiment_contacts(experiment_arms(t.client_events), t.accounts, t.user_accounts, t.support_cases)


def experiment_contacts_by_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiment_contacts_by_platform(
        experiment_arms(t.client_events), t.accounts, t.user_accounts, t.support_cases, t.client_events
    )


def contact_touches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return contact_touches(t.users, t.customer_days, t.support_cases)


def contact_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return contact_flags(t.users, t.support_cases)


def first_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_exposure(Tables(spark, data_dir).client_events)


def landing_page_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing_page_test(t.client_events, t.users, t.customer_days, t.transactions)


# Reference SQL (DuckDB dialect) stating what the experiment inputs return.

SAMPLE_EXACT_SQL = """
SELECT account_ref, type FROM accounts ORDER BY md5('3:' || account_ref), account_ref LIMIT 1000
"""

ASSIGN_ARMS_SQL = """
WITH eligible AS (
  SELECT user_ref, row_number() OVER (ORDER BY md5('7:' || user_ref), user_ref) AS r, count(*) OVER () AS n
  FROM users WHERE first_account_open_date IS NOT NULL AND is_fraudster IS NOT TRUE AND is_frozen IS NOT TRUE)
SELECT user_ref, CASE WHEN r <= floor(0.4 * n) THEN 'test' WHEN r <= 2 * floor(0.4 * n) THEN 'control' ELSE 'rest' END AS arm
FROM eligible
"""

BASELINE_METRICS_SQL = """
SELECT cd.user_ref, avg(cd.balance_eod::DOUBLE) AS avg_balance, sum(cd.deposit_amount)::DECIMAL(28,2) AS deposits,
       sum(cd.swipe_amount)::DECIMAL(28,2) AS swipe_amount, sum(cd.swipe_count)::BIGINT AS swipes
FROM customer_days cd
WHERE cd.date > DATE '2025-01-01' - INTERVAL 90 DAY AND cd.date <= DATE '2025-01-01'
  AND cd.user_ref IN (SELECT user_ref FROM users WHERE first_account_open_date < DATE '2025-01-01')
GROUP BY 1
"""

CONTACT_TOUCHES_SQL = """
WITH population AS (
  SELECT user_ref FROM users WHERE is_fraudster IS NOT TRUE
    AND user_ref IN (SELECT user_ref FROM customer_days WHERE date >= DATE '2024-12-02' AND date < DATE '2025-01-01')),
recent AS (
  SELECT * FROM support_cases WHERE created_ts >= TIMESTAMP '2024-12-02' AND created_ts < TIMESTAMP '2025-01-01' AND user_ref IS NOT NULL),
calls AS (
  SELECT user_ref, count(*) AS calls FROM recent
  WHERE origin = 'phone' AND duration_s > 30 AND NOT coalesce(list_contains(contact_reasons, 'wallet verification'), false)
  GROUP BY 1),
messages AS (
  SELECT user_ref, count(DISTINCT date_trunc('week', created_ts)) AS messages FROM recent
  WHERE origin IN ('message', 'chat') AND (sender IS NULL OR sender = '') AND subject IS NOT NULL
    AND NOT contains(lower(subject), 'wallet verification')
  GROUP BY 1)
SELECT p.user_ref, coalesce(c.calls, 0) AS calls, coalesce(m.messages, 0) AS messages,
       coalesce(c.calls, 0) + coalesce(m.messages, 0) AS total,
       (coalesce(c.calls, 0) + coalesce(m.messages, 0) > 0)::INT AS contacted
FROM population p LEFT JOIN calls c USING (user_ref) LEFT JOIN messages m USING (user_ref)
"""

CONTACT_FLAGS_SQL = """
WITH cases AS (
  SELECT case_id, origin,
         coalesce(user_ref, CASE WHEN starts_with(prefixed_user_ref, 'ext_') THEN substr(prefixed_user_ref, 5) ELSE prefixed_user_ref END) AS uid
  FROM support_cases
  WHERE initiator = 'customer' AND created_ts >= TIMESTAMP '2025-01-01' - INTERVAL 120 DAY AND created_ts < TIMESTAMP '2025-01-01'),
counts AS (
  SELECT uid AS user_ref, count(DISTINCT case_id) FILTER (WHERE origin IN ('chat', 'message')) AS chats,
         count(DISTINCT case_id) FILTER (WHERE origin = 'phone') AS phone_cases
  FROM cases WHERE uid IS NOT NULL GROUP BY 1)
SELECT u.user_ref, coalesce(c.chats, 0) AS chats, coalesce(c.phone_cases, 0) AS phone_cases,
       (coalesce(c.chats, 0) > 0)::INT AS chat_flag, (coalesce(c.phone_cases, 0) > 0)::INT AS phone_flag
FROM users u LEFT JOIN counts c USING (user_ref)
"""

_EXPERIMENT_CONTACTS_SQL = """
WITH arms AS (
  SELECT user_ref, arg_min(variation_id, (event_ts, variation_id)) AS arm FROM client_events
  WHERE experiment_id = 9001 AND user_ref IS NOT NULL GROUP BY 1),
population AS (
  SELECT * FROM arms WHERE user_ref IN (
    SELECT ua.user_ref FROM user_accounts ua JOIN accounts a USING (account_ref) WHERE a.close_date IS NULL)
  {extra}),
cases AS (
  SELECT * FROM support_cases
  WHERE record_type = 'customer_support' AND origin IN ('phone', 'chat', 'message') AND {window}),
counts AS (
  SELECT user_ref, count(DISTINCT case_number) AS all_cases,
    count(DISTINCT case_number) FILTER (WHERE origin = 'phone') AS phone_cases,
    count(DISTINCT case_number) FILTER (WHERE origin = 'chat') AS chat_cases,
    count(DISTINCT case_id) FILTER (WHERE origin = 'message') AS message_cases,
    count(DISTINCT case_number) FILTER (WHERE origin = 'phone' AND list_contains(contact_reasons, 'new card')) AS new_card_phone,
    count(DISTINCT case_number) FILTER (WHERE origin = 'chat' AND list_contains(contact_reasons, 'new card')) AS new_card_chat,
    count(DISTINCT case_id) FILTER (WHERE origin = 'message' AND list_contains(contact_reasons, 'new card')) AS new_card_message
  FROM cases GROUP BY 1)
SELECT p.user_ref, p.arm, coalesce(all_cases, 0) AS all_cases, coalesce(phone_cases, 0) AS phone_cases,
  coalesce(chat_cases, 0) AS chat_cases, coalesce(message_cases, 0) AS message_cases,
  coalesce(new_card_phone, 0) AS new_card_phone, coalesce(new_card_chat, 0) AS new_card_chat,
  coalesce(new_card_message, 0) AS new_card_message
FROM population p LEFT JOIN counts USING (user_ref)
"""

EXPERIMENT_CONTACTS_SQL = _EXPERIMENT_CONTACTS_SQL.format(
    extra="", window="created_ts::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"
)

EXPERIMENT_CONTACTS_BY_PLATFORM_SQL = _EXPERIMENT_CONTACTS_SQL.format(
    extra="AND user_ref NOT IN (SELECT user_ref FROM client_events WHERE client = 'android' "
    "AND event_date >= DATE '2024-01-01' AND user_ref IS NOT NULL)",
    window="created_ts::DATE >= DATE '2024-01-01' AND created_ts::DATE < DATE '2024-06-30'",
)

# The statistics below state every column except the p-value, which needs a
# t or chi-square distribution function.

STAT_TTEST_STATISTICS_SQL = """
WITH s AS (
  SELECT user_ref, sum(deposit_amount)::DOUBLE AS deposit_amount, sum(swipe_count)::DOUBLE AS swipe_count
  FROM customer_days WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
j AS (SELECT s.*, u.first_marketing_type AS g FROM s JOIN users u USING (user_ref)),
long AS (
  SELECT g, 'deposit_amount' AS metric, deposit_amount AS v FROM j
  UNION ALL SELECT g, 'swipe_count', swipe_count FROM j),
m AS (
  SELECT metric, count(v) FILTER (WHERE g = 'paid') AS n_a, count(v) FILTER (WHERE g = 'non-paid') AS n_b,
         avg(v) FILTER (WHERE g = 'paid') AS mean_a, avg(v) FILTER (WHERE g = 'non-paid') AS mean_b,
         coalesce(var_samp(v) FILTER (WHERE g = 'paid'), 0) AS va, coalesce(var_samp(v) FILTER (WHERE g = 'non-paid'), 0) AS vb
  FROM long GROUP BY 1)
SELECT metric, n_a, n_b, mean_a, mean_b,
       (mean_a - mean_b) / sqrt(((n_a - 1) * va + (n_b - 1) * vb) / (n_a + n_b - 2) * (1.0 / n_a + 1.0 / n_b)) AS t,
       n_a + n_b - 2 AS df
FROM m
"""

STAT_CHI_SQUARE_STATISTICS_SQL = """
WITH long AS (
  SELECT first_marketing_type AS g, 'has_protected_account' AS flag, has_protected_account AS v FROM users
  UNION ALL SELECT first_marketing_type, 'has_loan_accounts', has_loan_accounts FROM users
  UNION ALL SELECT first_marketing_type, 'is_fraudster', is_fraudster FROM users),
c AS (
  SELECT flag, count(*) FILTER (WHERE g = 'paid' AND v)::DOUBLE AS c_at, count(*) FILTER (WHERE g = 'paid' AND NOT v)::DOUBLE AS c_af,
         count(*) FILTER (WHERE g = 'non-paid' AND v)::DOUBLE AS c_bt, count(*) FILTER (WHERE g = 'non-paid' AND NOT v)::DOUBLE AS c_bf
  FROM long GROUP BY 1),
e AS (SELECT *, c_at + c_af + c_bt + c_bf AS n FROM c)
SELECT flag, c_at::BIGINT AS a_true, c_af::BIGINT AS a_false, c_bt::BIGINT AS b_true, c_bf::BIGINT AS b_false,
  CASE WHEN c_at + c_af = 0 OR c_bt + c_bf = 0 OR c_at + c_bt = 0 OR c_af + c_bf = 0 THEN NULL ELSE
    power(greatest(abs(c_at - (c_at + c_af) * (c_at + c_bt) / n) - 0.5, 0), 2) / ((c_at + c_af) * (c_at + c_bt) / n)
  + power(greatest(abs(c_af - (c_at + c_af) * (c_af + c_bf) / n) - 0.5, 0), 2) / ((c_at + c_af) * (c_af + c_bf) / n)
  + power(greatest(abs(c_bt - (c_bt + c_bf) * (c_at + c_bt) / n) - 0.5, 0), 2) / ((c_bt + c_bf) * (c_at + c_bt) / n)
  + power(greatest(abs(c_bf - (c_bt + c_bf) * (c_af + c_bf) / n) - 0.5, 0), 2) / ((c_bt + c_bf) * (c_af + c_bf) / n) END AS chi2
FROM e
"""

_THROUGH_ORIGIN_SQL = """
WITH obs AS ({observations}),
s AS (SELECT {model} count(*) AS n, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy FROM obs {group})
SELECT {model} n, sxy / sxx AS slope, sqrt(greatest(syy - sxy / sxx * sxy, 0) / (n - 1) / sxx) AS se,
       1 - greatest(syy - sxy / sxx * sxy, 0) / syy AS r2
FROM s
"""

STAT_OLS_ORIGIN_FIT_SQL = _THROUGH_ORIGIN_SQL.format(
    observations="SELECT sum(coalesce(deposit_amount, 0))::DOUBLE AS x, sum(coalesce(swipe_count, 0))::DOUBLE AS y "
    "FROM account_days GROUP BY account_ref",
    model="",
    group="",
)

FEATURE_REVENUE_MODEL_FIT_SQL = _THROUGH_ORIGIN_SQL.format(
    observations="""
  WITH u AS (
    SELECT avg(balance_eod::DOUBLE) * 0.0264 / 12 * 12 AS interest,
           0.22 * sum(swipe_count) + 0.0005 * sum(swipe_amount::DOUBLE) AS swipe_rev,
           max(num_expense_goals + num_standard_goals)::DOUBLE AS goals
    FROM customer_days WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY user_ref)
  SELECT 'swipe_on_interest' AS model, interest AS x, swipe_rev AS y FROM u WHERE interest IS NOT NULL AND swipe_rev IS NOT NULL
  UNION ALL
  SELECT 'log_revenue_on_goals', goals, ln(interest + swipe_rev) FROM u
  WHERE interest + swipe_rev > 0 AND goals IS NOT NULL""",
    model="model,",
    group="GROUP BY model",
)

EXPERIMENT_READOUT_STATISTICS_SQL = f"""
WITH arms AS (SELECT * FROM ({ASSIGN_ARMS_SQL}) WHERE arm IN ('test', 'control')),
activity AS (
  SELECT user_ref, sum(deposit_amount)::DOUBLE AS deposits, sum(swipe_count)::DOUBLE AS swipes FROM customer_days
  WHERE date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' GROUP BY 1),
contacts AS (
  SELECT DISTINCT user_ref FROM support_cases WHERE created_ts::DATE BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'),
per_user AS (
  SELECT a.arm, coalesce(x.deposits, 0) AS deposits, coalesce(x.swipes, 0) AS swipes,
         CASE WHEN c.user_ref IS NULL THEN 0.0 ELSE 1.0 END AS contacted
  FROM arms a LEFT JOIN activity x USING (user_ref) LEFT JOIN contacts c USING (user_ref)),
long AS (
  SELECT arm, 'deposits' AS measure, deposits AS v FROM per_user
  UNION ALL SELECT arm, 'swipes', swipes FROM per_user
  UNION ALL SELECT arm, 'contacted', contacted FROM per_user)
SELECT measure, arm, count(*) AS n, sum(v) AS total, avg(v) AS mean FROM long GROUP BY 1, 2
"""

LANDING_PAGE_STATISTICS_SQL = """
WITH first AS (
  SELECT DISTINCT ON (user_ref) user_ref, event_ts AS exposed_ts, variation_id FROM client_events
  WHERE experiment_id = 9001 AND user_ref IS NOT NULL ORDER BY user_ref, event_ts, variation_id NULLS FIRST),
cohort AS (
  SELECT f.*, u.first_account_open_date FROM first f JOIN users u USING (user_ref)
  WHERE u.first_marketing_type = 'paid' AND f.exposed_ts < u.first_account_open_ts),
at_day AS (
  SELECT c.user_ref, c.variation_id, c.first_account_open_date, s.balance_eod, s.swipe_count, s.protected_balance_eod
  FROM cohort c JOIN (SELECT DISTINCT ON (user_ref, date) * FROM customer_days) s
    ON s.user_ref = c.user_ref AND s.date = c.first_account_open_date + 14
  WHERE s.swipe_count < 50),
deposits AS (
  SELECT DISTINCT ON (t.user_ref) t.user_ref, t.amount AS first_deposit FROM transactions t JOIN at_day a USING (user_ref)
  WHERE t.is_deposit AND t.amount > 1 AND t.transaction_date <= a.first_account_open_date + 14
  ORDER BY t.user_ref, t.transaction_ts, t.transaction_id),
per_user AS (
  SELECT a.*, d.first_deposit FROM at_day a LEFT JOIN deposits d USING (user_ref) WHERE a.variation_id IN (1, 2)),
means AS (
  SELECT variation_id, count(*) AS users, avg(balance_eod::DOUBLE) AS balance, avg(first_deposit::DOUBLE) AS first_deposit,
         avg(swipe_count::DOUBLE) AS swipes, avg(protected_balance_eod::DOUBLE) AS savings_balance,
         avg((first_deposit IS NOT NULL)::DOUBLE) AS deposit_rate, avg((swipe_count > 0)::DOUBLE) AS swipe_rate,
         avg((protected_balance_eod > 0)::DOUBLE) AS savings_rate
  FROM per_user GROUP BY 1)
SELECT variation_id::BIGINT AS variation_id, measure, users, value FROM means
UNPIVOT INCLUDE NULLS (value FOR measure IN (balance, first_deposit, swipes, savings_balance, deposit_rate, swipe_rate, savings_rate))
"""
