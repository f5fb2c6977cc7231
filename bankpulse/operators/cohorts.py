"""Cohort and state operators over users, daily snapshots and change logs.

Anchors (enrollment, sign-up) come from ``users``; ages are counted in days
from the anchor. Each operator is one join of the daily facts with the
anchors followed by one grouped aggregation, so all horizons of a measure are
computed in a single pass rather than one join per horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts, is_true, month_start

# Commit time that means "unknown" in the risk-group change log.
SENTINEL_TS = dt.datetime(2000, 1, 1)


def _next_in_order(rows: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Attach ``value`` of the next row in ``order`` within the same ``keys``."""
    return rows.withColumn(out, F.lead(value).over(Window.partitionBy(*keys).orderBy(*order)))


def changelog_intervals(group_log: DataFrame) -> DataFrame:
    """Validity intervals from an insert/delete change log.

    Backfill rows are dropped; the sentinel commit time is replaced by the
    fallback time (rows without any time drop). Rows of a (user, group) are
    ordered by sequence, then time; each insert is valid from its time to the
    time of the next row (NULL when none), so a following delete closes it.
    Repeated rows are removed on (user, group, sequence).
    Columns: user_ref, group_id, group_name, sequence, valid_from, valid_to.
    """
    eff = F.when(F.col("commit_ts") == as_ts(SENTINEL_TS), F.col("fallback_ts")).otherwise(F.col("commit_ts"))
    rows = (
        group_log.filter(F.col("operation") != "backfill")
        .withColumn("eff_ts", eff)
        .filter(F.col("eff_ts").isNotNull())
        .select("user_ref", "group_id", "group_name", "sequence", "operation", "eff_ts")
        .dropDuplicates(["user_ref", "group_id", "sequence"])
    )
    return (
        _next_in_order(rows, ["user_ref", "group_id"], ["sequence", "eff_ts"], "eff_ts", "valid_to")
        .filter(F.col("operation") == "insert")
        .select("user_ref", "group_id", "group_name", "sequence", F.col("eff_ts").alias("valid_from"), "valid_to")
    )


def _is_midnight(ts) -> Column:
    return F.col(ts) == F.to_date(ts).cast("timestamp_ntz")


def end_of_day_membership(intervals: DataFrame, days: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Per (user_ref, date) of ``days``: is the user in any group at day end?

    For each group, the interval that counts is the last one starting before
    the day ends, an open interval winning a tie; the group counts when that
    interval is still valid at the end of the day. Open intervals end at
    ``as_of``. Days of users without intervals are not flagged.
    Columns: user_ref, date, flagged.

    Days are never paired with intervals. Per (user, group, start) one
    aggregation picks the winning end (``as_of`` if any interval is open,
    else the latest end); the winner governs until the group's next start.
    So each group becomes disjoint date ranges in which it counts, expanded
    only over the user's own first to last requested day and equi-joined with
    the days. A user with a long change log adds at most one row per group
    and day.
    """
    starts = intervals.groupBy("user_ref", "group_id", "valid_from").agg(
        F.when(F.count_if(F.col("valid_to").isNull()) > 0, as_ts(as_of))
        .otherwise(F.max("valid_to"))
        .alias("valid_until")
    )
    segments = _next_in_order(starts, ["user_ref", "group_id"], ["valid_from"], "valid_from", "next_from")
    # A day d counts when its end, midnight of d + 1, is at or after the
    # start, before the next start and at or before the winning end.
    first_day = F.when(_is_midnight("valid_from"), F.date_sub(F.to_date("valid_from"), 1)).otherwise(
        F.to_date("valid_from")
    )
    last_day = F.least(
        F.date_sub(F.to_date("valid_until"), 1),
        F.when(_is_midnight("next_from"), F.date_sub(F.to_date("next_from"), 2)).otherwise(
            F.date_sub(F.to_date("next_from"), 1)
        ),
    )
    day_keys = days.select("user_ref", "date").distinct()
    bounds = day_keys.groupBy("user_ref").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    ranges = (
        segments.join(bounds, "user_ref")
        .select(
            "user_ref",
            F.greatest(first_day, F.col("lo")).alias("from_day"),
            F.least(last_day, F.col("hi")).alias("to_day"),
        )
        .filter(F.col("from_day") <= F.col("to_day"))
    )
    flagged = (
        ranges.select("user_ref", F.explode(F.sequence("from_day", "to_day")).alias("date"))
        .distinct()
        .withColumn("flagged", F.lit(True))
    )
    return day_keys.join(flagged, ["user_ref", "date"], "left").select(
        "user_ref", "date", is_true("flagged").alias("flagged")
    )


def day_n_values(customer_days: DataFrame, users: DataFrame, horizons=(7, 14, 30, 45, 60, 90)) -> DataFrame:
    """Balance, swipes and deposits exactly N days after enrollment.

    One join of the snapshots with the enrollment dates keeps only rows at one
    of the horizons. Columns: user_ref, n, balance_eod, swipe_count,
    deposit_amount.
    """
    anchors = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    rows = customer_days.select("user_ref", "date", "balance_eod", "swipe_count", "deposit_amount").join(
        anchors, "user_ref"
    )
    return (
        rows.withColumn("n", F.datediff("date", "first_account_open_date"))
        .filter(F.col("n").isin(*horizons))
        .dropDuplicates(["user_ref", "n"])
        .select("user_ref", "n", "balance_eod", "swipe_count", "deposit_amount")
    )


def milestone_dates() -> dict[str, Column]:
    """Enrollment milestones of the users table, as dates."""
    return {
        "applied_date": F.col("applied_date"),
        "first_account_open_date": F.col("first_account_open_date"),
        "first_card_activation_ts": F.to_date("first_card_activation_ts"),
        "first_deposit_ts": F.to_date("first_deposit_ts"),
    }


def converted_within(users: DataFrame, anchor: str = "created_date", horizons=(7, 14, 30)) -> DataFrame:
    """Whether each user reached each milestone ever, in the anchor month, on
    day 0, or by day N. "By day N" has no lower bound; a null
    milestone is false everywhere. One row per user and milestone.
    """
    long = users.select(
        "user_ref",
        F.col(anchor).alias("anchor"),
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("milestone"), v.alias("reached")) for k, v in milestone_dates().items()])
        ).alias("m"),
    ).select("user_ref", "anchor", "m.milestone", "m.reached")
    reached = F.col("reached")
    days = F.datediff(reached, F.col("anchor"))
    cols = [
        reached.isNotNull().alias("ever"),
        is_true(month_start(reached) == month_start("anchor")).alias("same_month"),
        is_true(reached == F.col("anchor")).alias("day_0"),
    ] + [is_true(days <= n).alias(f"by_{n}") for n in horizons]
    return long.select("user_ref", "milestone", *cols)


def days_to_milestone(users: DataFrame) -> DataFrame:
    """Days from account opening to first card activation and first deposit.

    Negative values are kept; a missing milestone gives NULL.
    """
    opened = F.col("first_account_open_date")
    return users.filter(opened.isNotNull()).select(
        "user_ref",
        F.datediff(F.to_date("first_card_activation_ts"), opened).alias("days_to_card"),
        F.datediff(F.to_date("first_deposit_ts"), opened).alias("days_to_deposit"),
    )


BANDS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90))


def age_band_activity(
    customer_days: DataFrame, users: DataFrame, intervals: DataFrame, as_of="2025-01-01", min_balance: float = 100
) -> DataFrame:
    """Whether each enrolled user was active in each age band.

    Active: not in a risk group at the end of the band's last day, and a mean
    balance of at least ``min_balance``, or any transaction, or any loan in
    the band. Membership is evaluated only on the bands' last days, not on
    every snapshot. One row per user and band with any snapshot rows.
    Columns: user_ref, band, active.
    """
    anchors = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    age = F.datediff("date", "first_account_open_date")
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(BANDS):
        band = F.when(age.between(lo, hi), F.lit(name)).otherwise(band)
    rows = (
        customer_days.select("user_ref", "date", "balance_eod", "active_transaction_count", "num_loan_accounts")
        .join(anchors, "user_ref")
        .withColumn("band", band)
        .filter(F.col("band").isNotNull())
    )
    per_band = rows.groupBy("user_ref", "band", "first_account_open_date").agg(
        F.avg(F.col("balance_eod").cast("double")).alias("mean_balance"),
        F.sum("active_transaction_count").alias("transactions"),
        F.max("num_loan_accounts").alias("loans"),
    )
    band_end = F.lit(None).cast("int")
    for name, _, hi in BANDS:
        band_end = F.when(F.col("band") == name, F.lit(hi)).otherwise(band_end)
    per_band = per_band.withColumn("date", F.date_add("first_account_open_date", band_end))
    flags = end_of_day_membership(intervals, per_band.select("user_ref", "date").distinct(), as_of)
    busy = (
        is_true(F.col("mean_balance") >= min_balance)
        | is_true(F.col("transactions") > 0)
        | is_true(F.col("loans") > 0)
    )
    return per_band.join(flags, ["user_ref", "date"], "left").select(
        "user_ref", "band", (~is_true("flagged") & busy).alias("active")
    )


def first_month_snapshot(customer_days: DataFrame, users: DataFrame, intervals: DataFrame | None = None, as_of="2025-01-01") -> DataFrame:
    """Each user's state at the end of the enrollment month.

    The snapshot date is the last day of the enrollment month, or the day
    before ``as_of`` while that month is still running. One pass: the
    enrollment-month rows are grouped per user, taking month-to-date totals
    and the values of the row on the snapshot date.
    Columns: user_ref, cohort, snapshot_date, balance_eod,
    protected_balance_eod, num_open_accounts, num_loan_accounts,
    has_protected_account, m0_deposits, m0_swipes, m0_swipe_amount,
    flagged (in a risk group at the end of the snapshot date).
    """
    anchors = (
        users.filter(F.col("first_account_open_date").isNotNull() & (F.col("first_account_open_date") < as_date(as_of)))
        .select("user_ref", month_start("first_account_open_date").alias("cohort"))
        .withColumn("snapshot_date", F.least(F.last_day("cohort"), F.date_sub(as_date(as_of), 1)))
    )
    rows = customer_days.join(anchors, "user_ref").filter(
        (F.col("date") >= F.col("cohort")) & (F.col("date") <= F.col("snapshot_date"))
    )
    at_end = F.col("date") == F.col("snapshot_date")
    snap = rows.groupBy("user_ref", "cohort", "snapshot_date").agg(
        F.max(F.when(at_end, F.col("balance_eod"))).alias("balance_eod"),
        F.max(F.when(at_end, F.col("protected_balance_eod"))).alias("protected_balance_eod"),
        F.max(F.when(at_end, F.col("num_open_accounts"))).alias("num_open_accounts"),
        F.max(F.when(at_end, F.col("num_loan_accounts"))).alias("num_loan_accounts"),
        F.bool_or(F.when(at_end, F.col("has_protected_account"))).alias("has_protected_account"),
        F.sum("deposit_amount").alias("m0_deposits"),
        F.sum("swipe_count").alias("m0_swipes"),
        F.sum("swipe_amount").alias("m0_swipe_amount"),
    )
    if intervals is None:
        return snap.withColumn("flagged", F.lit(None).cast("boolean"))
    flags = end_of_day_membership(
        intervals, snap.select("user_ref", F.col("snapshot_date").alias("date")), as_of
    ).withColumnRenamed("date", "snapshot_date")
    return snap.join(flags, ["user_ref", "snapshot_date"], "left").withColumn(
        "flagged", is_true("flagged")
    )


def first_reached(log: DataFrame, key: str, status: str, when: str, statuses: list[str]) -> DataFrame:
    """One row per key with the first time of each of ``statuses``, in one pass.

    Each status is a column under its own name; one that a key, or nobody, reached
    is null. Other statuses in the log are left out, but their keys keep a row.
    """
    return log.groupBy(key).agg(*[F.min(F.when(F.col(status) == name, F.col(when))).alias(name) for name in statuses])
