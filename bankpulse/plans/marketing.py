"""First-touch marketing attribution: the acquisition funnel by first visit.

Visits made before sign-up count for the user they led to (see ``visitors``).
Each visitor is attributed to the date and the campaign of its first visit. Per
visitor the model measures:

* traffic (one per visitor);
* funnel stages -- sign-up started, credentials created, applied, enrolled --
  reached ever, in the visit month, and by day 0, 1, 3, 7, 14 and 30 after the
  visit (4 x 8 distinct-visitor counts);
* accounts opened in the enrollment month;
* balance, funded accounts, funded users, swipes and users who swiped at the
  end of the first month and on days 7, 14, 30, 45, 60 and 90, counted both
  from enrollment and from the first visit ("no season"): 5 x 7 x 2 measures;
* cards activated within 7, 10, 14, 30, 45, 60 and 90 days of enrollment;
* users in a risk group at the end of the first month and on days 7-90, from
  both anchors (2 x 7);
* active users (not in a risk group; mean balance of at least 100, or any
  transaction, or a loan over the trailing 30 days) at the end of the first
  month and on days 30, 60 and 90, from both anchors (2 x 4).

That is 133 measures. Every horizon of a fact table is computed in one
aggregation per user after one join with the anchors (the join key is the
group key, so the aggregation reuses the join's partitioning); distinct counts
become per-visitor 0/1 flags summed at the report grain. The visitors are
stored once, as every part of the model joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, month_start
from bankpulse.operators.cohorts import changelog_intervals, end_of_day_membership
from bankpulse.plans.customers import CHANGELOG_INTERVALS_SQL
from bankpulse.plans.visitors import CAMPAIGN_COLUMNS, VISITOR_FIRST_TOUCH_SQL, visitor_first_touch
from bankpulse.sources.storage import shared_dir
from bankpulse.sources.tables import Tables

AS_OF = "2025-01-01"
STAGES = ("started_app", "credentials", "applied", "enrolled")
STAGE_HORIZONS = (0, 1, 3, 7, 14, 30)
DAY_HORIZONS = (7, 14, 30, 45, 60, 90)
CARD_HORIZONS = (7, 10, 14, 30, 45, 60, 90)
ACTIVE_HORIZONS = (30, 60, 90)
ANCHORS = {"": "enroll_date", "_no_season": "visit_date"}
ACTIVE_MIN_BALANCE = 100
GRAIN = ["visit_date", *CAMPAIGN_COLUMNS]
SPEND_COLUMNS = ["num_impressions", "num_clicks", "spend_amount"]


def plain_source(c) -> Column:
    """A traffic source without the blanks and ".COM" that some systems add."""
    return F.split_part(F.replace(c, F.lit(" "), F.lit("")), F.lit(".COM"), F.lit(1))


def visitor_anchors(client_events: DataFrame, event_campaigns: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """Visitors with their campaign, stage dates and the two anchors' first-month ends."""
    cards = users.select(
        F.lit("user").alias("id_type"), F.col("user_ref").alias("visitor_ref"),
        F.to_date("first_card_activation_ts").alias("card_date"),
    )
    last_day = F.date_sub(as_date(as_of), 1)
    return (
        visitor_first_touch(client_events, event_campaigns, users)
        .join(cards, ["id_type", "visitor_ref"], "left")
        .withColumn("source", plain_source("source"))
        .select(
            F.concat_ws(":", "id_type", "visitor_ref").alias("identity"),
            F.when(F.col("id_type") == "user", F.col("visitor_ref")).alias("user_ref"),
            F.col("event_date").alias("visit_date"),
            *CAMPAIGN_COLUMNS,
            F.col("started_date").alias("started_app_date"),
            F.col("created_date").alias("credentials_date"),
            "applied_date",
            F.col("first_account_open_date").alias("enrolled_date"),
            "card_date",
            F.col("first_account_open_date").alias("enroll_date"),
        )
        .withColumn("m0_end", F.least(F.last_day("enroll_date"), last_day))
        .withColumn("m0_end_no_season", F.least(F.last_day("visit_date"), last_day))
    )


def _flag(condition: str, name: str) -> str:
    """0/1 column that is 1 where ``condition`` holds (null: 0)."""
    return f"int(coalesce({condition}, false)) AS {name}"


def stage_flags() -> list[str]:
    """4 stages x (ever, visit month, day 0, 1, 3, 7, 14, 30) as 0/1 columns."""
    cols = []
    for stage in STAGES:
        reached = f"{stage}_date"
        cols.append(_flag(f"{reached} IS NOT NULL", stage))
        cols.append(_flag(f"trunc({reached}, 'month') = trunc(visit_date, 'month')", f"{stage}_m0"))
        cols += [_flag(f"datediff({reached}, visit_date) <= {n}", f"{stage}_day_{n}") for n in STAGE_HORIZONS]
    return cols


def _within_horizons():
    """Snapshot rows that any horizon of either anchor can use."""
    last = max(DAY_HORIZONS)
    return F.datediff("date", "enroll_date").between(0, last) | F.datediff("date", "visit_date").between(0, last)


def daily_measures(customer_days: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per user: balances, funded flag, swipes and activity inputs at every horizon
    of both anchors, in one aggregation over the joined snapshot rows."""
    users = anchors.filter(F.col("enroll_date").isNotNull()).select(
        "user_ref", "enroll_date", "visit_date", "m0_end", "m0_end_no_season"
    )
    rows = customer_days.select(
        "user_ref", "date", "balance_eod", "swipe_count", "active_transaction_count", "num_loan_accounts"
    ).join(users, "user_ref").filter(_within_horizons())
    aggs = []
    for suffix, anchor in ANCHORS.items():
        age = f"datediff(date, {anchor})"
        in_m0 = f"date BETWEEN {anchor} AND m0_end{suffix}"
        at = {"m0": f"date = m0_end{suffix}", **{f"day_{n}": f"{age} = {n}" for n in DAY_HORIZONS}}
        upto = {"m0": in_m0, **{f"day_{n}": f"{age} BETWEEN 0 AND {n}" for n in DAY_HORIZONS}}
        for h in at:
            aggs += [
                f"sum(CASE WHEN {at[h]} THEN balance_eod END) AS balance_{h}{suffix}",
                f"max(CASE WHEN {at[h]} THEN int(balance_eod > 0) END) AS funded_user_{h}{suffix}",
                f"sum(CASE WHEN {upto[h]} THEN swipe_count END) AS swipes_{h}{suffix}",
            ]
        trailing = {"m0": in_m0, **{f"day_{n}": f"{age} BETWEEN {n - 29} AND {n}" for n in ACTIVE_HORIZONS}}
        for h, window in trailing.items():
            aggs += [
                f"avg(CASE WHEN {window} THEN double(balance_eod) END) AS _mean_balance_{h}{suffix}",
                f"sum(CASE WHEN {window} THEN active_transaction_count END) AS _transactions_{h}{suffix}",
                f"max(CASE WHEN {window} THEN num_loan_accounts END) AS _loans_{h}{suffix}",
            ]
    return rows.groupBy("user_ref").agg(*map(F.expr, aggs))


def funded_accounts(account_days: DataFrame, user_accounts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per user: accounts with a positive balance at every horizon of both anchors."""
    users = anchors.filter(F.col("enroll_date").isNotNull()).select(
        "user_ref", "enroll_date", "visit_date", "m0_end", "m0_end_no_season"
    )
    owned = user_accounts.select("user_ref", "account_ref").dropDuplicates().join(users, "user_ref")
    rows = account_days.select("account_ref", "date", "ledger_balance_eod").join(owned, "account_ref").filter(
        _within_horizons()
    )
    aggs = []
    for suffix, anchor in ANCHORS.items():
        at = {"m0": f"date = m0_end{suffix}", **{f"day_{n}": f"datediff(date, {anchor}) = {n}" for n in DAY_HORIZONS}}
        aggs += [f"count_if({day} AND ledger_balance_eod > 0) AS funded_accounts_{h}{suffix}" for h, day in at.items()]
    return rows.groupBy("user_ref").agg(*map(F.expr, aggs))


def accounts_opened_m0(accounts: DataFrame, user_accounts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per user: accounts of any type opened in the enrollment month."""
    users = anchors.filter(F.col("enroll_date").isNotNull()).select(
        "user_ref", "enroll_date"
    )
    owned = user_accounts.select("user_ref", "account_ref").dropDuplicates()
    return (
        owned.join(users, "user_ref")
        .join(accounts.select("account_ref", "open_date"), "account_ref")
        .groupBy("user_ref")
        .agg(F.count_if(month_start("open_date") == month_start("enroll_date")).alias("accounts_m0"))
    )


def risk_flags(group_log: DataFrame, anchors: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per user: in a risk group at the end of each horizon day of both anchors."""
    users = anchors.filter(F.col("enroll_date").isNotNull())
    horizons = {"m0": None, **{f"day_{n}": n for n in DAY_HORIZONS}}
    points = []
    for suffix, anchor in ANCHORS.items():
        for h, n in horizons.items():
            day = F.col(f"m0_end{suffix}") if n is None else F.date_add(anchor, n)
            points.append(F.struct(F.lit(f"{h}{suffix}").alias("h"), day.alias("date")))
    days = users.select("user_ref", F.explode(F.array(*points)).alias("p")).select(
        "user_ref", "p.h", "p.date"
    )
    flags = end_of_day_membership(changelog_intervals(group_log), days.select("user_ref", "date").distinct(), as_of)
    labelled = days.join(flags, ["user_ref", "date"], "left")
    names = [f"{h}{s}" for s in ANCHORS for h in horizons]
    return labelled.groupBy("user_ref").agg(
        *[F.expr(f"max(CASE WHEN h = '{name}' THEN int(coalesce(flagged, false)) END) AS fraudster_flag_{name}") for name in names]
    )


def visitor_measures(tables: Tables, as_of=AS_OF) -> DataFrame:
    """One row per visitor with its grain and all 133 measures (before summing)."""
    shared_dir(tables.spark)
    anchors = visitor_anchors(tables.client_events, tables.event_campaigns, tables.users, as_of).checkpoint()
    daily = daily_measures(tables.customer_days, anchors)
    funded = funded_accounts(tables.account_days, tables.user_accounts, anchors)
    opened = accounts_opened_m0(tables.accounts, tables.user_accounts, anchors)
    risk = risk_flags(tables.group_log, anchors, as_of)
    per_user = (
        daily.join(funded, "user_ref", "full")
        .join(opened, "user_ref", "full")
        .join(risk, "user_ref", "full")
        .select(F.concat(F.lit("user:"), "user_ref").alias("identity"), "*")
        .drop("user_ref")
    )
    wide = anchors.join(per_user, "identity", "left")
    measures = ["1 AS traffic", *stage_flags(), "coalesce(accounts_m0, 0) AS accounts_m0"]
    points = [f"{h}{suffix}" for suffix in ANCHORS for h in ["m0", *[f"day_{n}" for n in DAY_HORIZONS]]]
    for at in points:
        measures += [
            f"balance_{at} AS total_balance_{at}",
            f"funded_accounts_{at}",
            f"coalesce(funded_user_{at}, 0) AS funded_users_{at}",
            f"swipes_{at}",
            _flag(f"swipes_{at} > 0", f"swiped_{at}"),
        ]
    measures += [_flag(f"datediff(card_date, enroll_date) <= {n}", f"card_activated_day_{n}") for n in CARD_HORIZONS]
    measures += [f"coalesce(fraudster_flag_{at}, 0) AS fraudster_flag_{at}" for at in points]
    for at in [f"{h}{suffix}" for suffix in ANCHORS for h in ["m0", *[f"day_{n}" for n in ACTIVE_HORIZONS]]]:
        busy = " OR ".join(
            f"coalesce({enough}, false)"
            for enough in (f"_mean_balance_{at} >= {ACTIVE_MIN_BALANCE}", f"_transactions_{at} > 0", f"_loans_{at} > 0")
        )
        measures.append(_flag(f"({busy}) AND coalesce(fraudster_flag_{at}, 0) = 0", f"active_{at}"))
    return wide.selectExpr(*GRAIN, *measures)


def attach_spend(report: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Add a day's impressions, clicks and cost to each row of ``report``.

    A row with an ad group takes the spend of that campaign and ad group. A row
    without one takes the spend that names no ad group (none or 0): of its campaign
    id, or else of its campaign name and source. Rows that differ only in other
    columns repeat the same spend.
    """
    totals = [F.sum(c).alias(c) for c in SPEND_COLUMNS]
    spend = ad_spend.withColumnRenamed("date", "visit_date").withColumn("source", plain_source("source"))
    whole = spend.filter(F.coalesce("ad_group_id", F.lit(0)) == 0)
    group = F.coalesce("ad_group_id", F.lit(0)).alias("_group")
    by_id = spend.groupBy("visit_date", "source_campaign_id", group).agg(*totals, F.lit(True).alias("_found"))
    by_name = whole.groupBy("visit_date", "campaign_name", "source").agg(*totals)
    exact = report.withColumn("_group", F.coalesce("ad_group_ref", F.lit(0))).join(
        by_id, ["visit_date", "source_campaign_id", "_group"], "left"
    )
    named = by_name.select("visit_date", "campaign_name", "source", *[F.col(c).alias(f"_{c}") for c in SPEND_COLUMNS])
    loose = F.col("_found").isNull() & F.col("ad_group_ref").isNull()
    return exact.join(named, ["visit_date", "campaign_name", "source"], "left").select(
        *GRAIN,
        *[F.when(loose, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in SPEND_COLUMNS],
        *[c for c in report.columns if c not in GRAIN],
    )


def marketing_attribution(tables: Tables, as_of=AS_OF) -> DataFrame:
    """The funnel summed per visit date and campaign, with that day's ad spend."""
    per_visitor = visitor_measures(tables, as_of)
    measures = [c for c in per_visitor.columns if c not in GRAIN]
    report = per_visitor.groupBy(*GRAIN).agg(*[F.expr(f"sum({c}) AS {c}") for c in measures])
    return attach_spend(report, tables.ad_spend)


def marketing_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_attribution(Tables(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the attribution report returns,
# generated from the same stage, horizon and anchor lists as the plan.


def _attribution_sql(as_of: str = AS_OF) -> str:
    last_day = f"(DATE '{as_of}' - INTERVAL 1 DAY)::DATE"
    anchors = {"": ("enroll_date", "m0_end"), "_no_season": ("visit_date", "m0_end_no_season")}
    horizons = ["m0", *[f"day_{n}" for n in DAY_HORIZONS]]

    def at(suffix: str, h: str) -> str:
        anchor, m0_end = anchors[suffix]
        return f"d.date = a.{m0_end}" if h == "m0" else f"date_diff('day', a.{anchor}, d.date) = {h[4:]}"

    def upto(suffix: str, h: str) -> str:
        anchor, m0_end = anchors[suffix]
        if h == "m0":
            return f"(d.date >= a.{anchor} AND d.date <= a.{m0_end})"
        return f"date_diff('day', a.{anchor}, d.date) BETWEEN 0 AND {h[4:]}"

    def trailing(suffix: str, h: str) -> str:
        anchor, _ = anchors[suffix]
        if h == "m0":
            return upto(suffix, h)
        n = int(h[4:])
        return f"date_diff('day', a.{anchor}, d.date) BETWEEN {n - 29} AND {n}"

    near = (
        f"(date_diff('day', a.enroll_date, d.date) BETWEEN 0 AND {max(DAY_HORIZONS)} "
        f"OR date_diff('day', a.visit_date, d.date) BETWEEN 0 AND {max(DAY_HORIZONS)})"
    )
    daily_cols, funded_cols, point_rows = [], [], []
    for s in anchors:
        for h in horizons:
            daily_cols += [
                f"sum(d.balance_eod) FILTER (WHERE {at(s, h)}) AS balance_{h}{s}",
                f"max((d.balance_eod > 0)::INT) FILTER (WHERE {at(s, h)}) AS funded_user_{h}{s}",
                f"sum(d.swipe_count) FILTER (WHERE {upto(s, h)}) AS swipes_{h}{s}",
            ]
            funded_cols.append(f"count(*) FILTER (WHERE {at(s, h)} AND d.ledger_balance_eod > 0) AS funded_accounts_{h}{s}")
            anchor, m0_end = anchors[s]
            day = f"a.{m0_end}" if h == "m0" else f"(a.{anchor} + INTERVAL {h[4:]} DAY)::DATE"
            point_rows.append(f"SELECT a.identity AS user_ref, '{h}{s}' AS h, {day} AS date FROM enrolled a")
        for h in ["m0", *[f"day_{n}" for n in ACTIVE_HORIZONS]]:
            daily_cols += [
                f"avg(d.balance_eod::DOUBLE) FILTER (WHERE {trailing(s, h)}) AS mean_balance_{h}{s}",
                f"sum(d.active_transaction_count) FILTER (WHERE {trailing(s, h)}) AS transactions_{h}{s}",
                f"max(d.num_loan_accounts) FILTER (WHERE {trailing(s, h)}) AS loans_{h}{s}",
            ]
    flag_cols = [
        f"max(flagged::INT) FILTER (WHERE h = '{h}{s}') AS fraudster_flag_{h}{s}" for s in anchors for h in horizons
    ]

    measures = ["1 AS traffic"]
    for stage in STAGES:
        reached = f"a.{stage}_date"
        measures += [
            f"({reached} IS NOT NULL)::INT AS {stage}",
            f"coalesce(date_trunc('month', {reached}) = date_trunc('month', a.visit_date), false)::INT AS {stage}_m0",
            *[
                f"coalesce(date_diff('day', a.visit_date, {reached}) <= {n}, false)::INT AS {stage}_day_{n}"
                for n in STAGE_HORIZONS
            ],
        ]
    measures.append("coalesce(o.accounts_m0, 0) AS accounts_m0")
    for s in anchors:
        for h in horizons:
            measures += [
                f"dm.balance_{h}{s} AS total_balance_{h}{s}",
                f"fa.funded_accounts_{h}{s}",
                f"coalesce(dm.funded_user_{h}{s}, 0) AS funded_users_{h}{s}",
                f"dm.swipes_{h}{s}",
                f"coalesce(dm.swipes_{h}{s} > 0, false)::INT AS swiped_{h}{s}",
            ]
    measures += [
        f"coalesce(date_diff('day', a.enroll_date, a.card_date) <= {n}, false)::INT AS card_activated_day_{n}"
        for n in CARD_HORIZONS
    ]
    measures += [f"coalesce(rf.fraudster_flag_{h}{s}, 0) AS fraudster_flag_{h}{s}" for s in anchors for h in horizons]
    for s in anchors:
        for h in ["m0", *[f"day_{n}" for n in ACTIVE_HORIZONS]]:
            busy = (
                f"(coalesce(dm.mean_balance_{h}{s} >= {ACTIVE_MIN_BALANCE}, false) "
                f"OR coalesce(dm.transactions_{h}{s} > 0, false) OR coalesce(dm.loans_{h}{s} > 0, false))"
            )
            measures.append(f"({busy} AND NOT coalesce(rf.fraudster_flag_{h}{s} = 1, false))::INT AS active_{h}{s}")
    names = [m.rsplit(" AS ", 1)[-1] if " AS " in m else m.split(".")[-1] for m in measures]

    plain = "split_part(replace(t.source, ' ', ''), '.COM', 1) AS source"
    campaign = ", ".join(plain if c == "source" else f"t.{c}" for c in CAMPAIGN_COLUMNS)
    grain = ", ".join(f"a.{c}" for c in CAMPAIGN_COLUMNS)
    columns = ", ".join(CAMPAIGN_COLUMNS)
    totals = ", ".join(f"sum({c}) AS {c}" for c in SPEND_COLUMNS)
    return f"""
WITH touches AS ({VISITOR_FIRST_TOUCH_SQL}),
anchors AS (
  SELECT CASE WHEN t.id_type = 'user' THEN t.visitor_ref END AS identity, t.event_date AS visit_date, {campaign},
         t.started_date AS started_app_date, t.created_date AS credentials_date, t.applied_date,
         t.first_account_open_date AS enrolled_date, u.first_card_activation_ts::DATE AS card_date,
         t.first_account_open_date AS enroll_date,
         least(last_day(t.first_account_open_date), {last_day}) AS m0_end,
         least(last_day(t.event_date), {last_day}) AS m0_end_no_season
  FROM touches t LEFT JOIN users u ON t.id_type = 'user' AND u.user_ref = t.visitor_ref),
enrolled AS (SELECT * FROM anchors WHERE enroll_date IS NOT NULL),
daily AS (
  SELECT a.identity, {", ".join(daily_cols)}
  FROM customer_days d JOIN enrolled a ON a.identity = d.user_ref WHERE {near} GROUP BY 1),
owned AS (SELECT DISTINCT user_ref, account_ref FROM user_accounts),
funded AS (
  SELECT a.identity, {", ".join(funded_cols)}
  FROM account_days d JOIN owned o ON o.account_ref = d.account_ref JOIN enrolled a ON a.identity = o.user_ref
  WHERE {near} GROUP BY 1),
opened AS (
  SELECT a.identity, count(*) FILTER (WHERE date_trunc('month', ac.open_date) = date_trunc('month', a.enroll_date)) AS accounts_m0
  FROM owned o JOIN enrolled a ON a.identity = o.user_ref JOIN accounts ac ON ac.account_ref = o.account_ref GROUP BY 1),
spans AS (SELECT * FROM ({CHANGELOG_INTERVALS_SQL})),
points AS ({" UNION ALL ".join(point_rows)}),
point_days AS (SELECT DISTINCT user_ref, date, (date + INTERVAL 1 DAY)::TIMESTAMP AS day_end FROM points),
cand AS (
  SELECT p.user_ref, p.date, p.day_end, sp.valid_to,
         row_number() OVER (PARTITION BY p.user_ref, p.date, sp.group_id
                            ORDER BY sp.valid_from DESC, sp.valid_to DESC NULLS FIRST) AS rn
  FROM point_days p JOIN spans sp ON sp.user_ref = p.user_ref AND sp.valid_from <= p.day_end),
membership AS (
  SELECT p.user_ref, p.date,
         coalesce(bool_or(c.rn = 1 AND coalesce(c.valid_to, TIMESTAMP '{as_of}') >= c.day_end), false) AS flagged
  FROM point_days p LEFT JOIN cand c ON c.user_ref = p.user_ref AND c.date = p.date GROUP BY 1, 2),
risk AS (
  SELECT pt.user_ref AS identity, {", ".join(flag_cols)}
  FROM points pt JOIN membership m ON m.user_ref = pt.user_ref AND m.date = pt.date GROUP BY 1),
per_visitor AS (
  SELECT a.visit_date, {grain}, {", ".join(measures)}
  FROM anchors a LEFT JOIN daily dm ON dm.identity = a.identity LEFT JOIN funded fa ON fa.identity = a.identity
  LEFT JOIN opened o ON o.identity = a.identity LEFT JOIN risk rf ON rf.identity = a.identity),
report AS (SELECT visit_date, {columns}, {", ".join(f"sum({n}) AS {n}" for n in names)} FROM per_visitor GROUP BY ALL),
spend AS (SELECT * REPLACE (split_part(replace(source, ' ', ''), '.COM', 1) AS source, coalesce(ad_group_id, 0) AS ad_group_id) FROM ad_spend),
by_id AS (SELECT date, source_campaign_id, ad_group_id, {totals} FROM spend GROUP BY 1, 2, 3),
by_name AS (SELECT date, campaign_name, source, {totals} FROM spend WHERE ad_group_id = 0 GROUP BY 1, 2, 3)
SELECT r.*, {", ".join(f"CASE WHEN i.date IS NULL THEN n.{c} ELSE i.{c} END AS {c}" for c in SPEND_COLUMNS)}
FROM report r
LEFT JOIN by_id i ON i.date = r.visit_date AND i.source_campaign_id = r.source_campaign_id AND i.ad_group_id = coalesce(r.ad_group_ref, 0)
LEFT JOIN by_name n ON n.date = r.visit_date AND n.campaign_name = r.campaign_name AND n.source = r.source AND r.ad_group_ref IS NULL
"""


MARKETING_ATTRIBUTION_SQL = _attribution_sql()
