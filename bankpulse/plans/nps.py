"""Net promoter score analyses.

Scores are pre-scored responses (-100, 0 or 100); a group's NPS is the mean of
its non-null scores. Contacts are support cases started by the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts, month_start, months_crossed
from bankpulse.sources.tables import Tables


def _responses(nps_scores: DataFrame) -> DataFrame:
    return nps_scores.filter(F.col("nps").isNotNull()).select(
        "user_ref", "recorded_ts", "nps", month_start("recorded_ts").alias("month")
    )


def _customer_contacts(support_cases: DataFrame) -> DataFrame:
    return support_cases.filter(
        (F.col("initiator") == "customer") & F.col("user_ref").isNotNull()
    )


def by_recent_contact(nps_scores: DataFrame, support_cases: DataFrame, since="2023-02-01") -> DataFrame:
    """Monthly NPS split by a customer-started contact in the month before.

    Contacts are reduced to distinct (user, month) first, so one response
    matches at most once however many cases the user opened.
    Columns: month, contacted, responses, nps.
    """
    responses = _responses(nps_scores).filter(F.col("recorded_ts") >= as_ts(since))
    contact_months = (
        _customer_contacts(support_cases)
        .select("user_ref", F.add_months(month_start("created_ts"), 1).alias("month"))
        .distinct()
        .withColumn("contacted", F.lit(True))
    )
    return (
        responses.join(contact_months, ["user_ref", "month"], "left")
        .withColumn("contacted", F.coalesce("contacted", F.lit(False)))
        .groupBy("month", "contacted")
        .agg(F.count(F.lit(1)).alias("responses"), F.avg(F.col("nps").cast("double")).alias("nps"))
    )


def pre_post(monthly: DataFrame, change="2024-01-01") -> DataFrame:
    """Unweighted mean of monthly NPS before and after a change, per contact group."""
    return (
        monthly.withColumn(
            "period", F.when(F.col("month") < as_date(change), F.lit("before")).otherwise(F.lit("after"))
        )
        .groupBy("contacted", "period")
        .agg(F.count(F.lit(1)).alias("months"), F.avg("nps").alias("nps"))
    )


def by_contact_window(
    nps_scores: DataFrame, support_cases: DataFrame, start="2024-01-01", end="2024-03-31"
) -> DataFrame:
    """Later NPS of users who did, or did not, contact support in a window.

    Contacted users (a customer-started case in the window) count responses
    from months strictly after their first contact month in the window, each
    response once. Other users (no case at all in the window) count from the
    window's first month. A user with many cases is reduced to one row
    before the exclusion join. Columns: grp, month, responses, nps.
    """
    responses = _responses(nps_scores)
    any_case = support_cases.filter(
        F.col("user_ref").isNotNull() & F.to_date("created_ts").between(as_date(start), as_date(end))
    )
    in_window = any_case.filter(F.col("initiator") == "customer")
    first_contact = in_window.groupBy("user_ref").agg(F.min(month_start("created_ts")).alias("first_month"))
    contacted = (
        responses.join(first_contact, "user_ref")
        .filter(F.col("month") > F.col("first_month"))
        .withColumn("grp", F.lit("contacted"))
    )
    others = (
        responses.join(any_case.select("user_ref").distinct(), "user_ref", "left_anti")
        .filter(F.col("month") >= month_start(as_date(start)))
        .withColumn("grp", F.lit("not_contacted"))
    )
    cols = ["grp", "month", "nps"]
    return (
        contacted.select(*cols)
        .unionByName(others.select(*cols))
        .groupBy("grp", "month")
        .agg(F.count(F.lit(1)).alias("responses"), F.avg(F.col("nps").cast("double")).alias("nps"))
    )


def cohort_month_scores(nps_scores: DataFrame, users: DataFrame) -> DataFrame:
    """Per cohort year, tenure month and survey month: score_sum and distinct users."""
    enrolled = users.filter(F.col("first_account_open_date").isNotNull()).select(
        "user_ref", "first_account_open_date"
    )
    return (
        _responses(nps_scores)
        .join(enrolled, "user_ref")
        .withColumn("cohort_year", F.year("first_account_open_date"))
        .withColumn("tenure", months_crossed(month_start("first_account_open_date"), F.col("month")))
        .groupBy("cohort_year", "tenure", "month")
        .agg(F.sum("nps").cast("double").alias("score_sum"), F.count_distinct("user_ref").cast("double").alias("users"))
    )


def impute_month(cells: DataFrame, keys: list[str], bad_month, values: list[str]) -> DataFrame:
    """Replace one bad month's cells with the mean of its neighbours.

    Each bad cell takes, per value, the mean over the same keys' cells in the
    months just before and after (fractional). A bad cell with no
    neighbour is dropped, since its own values are not trusted.
    """
    bad = as_date(bad_month)
    neighbours = (
        cells.filter(F.col("month").isin(F.add_months(bad, -1), F.add_months(bad, 1)))
        .groupBy(*keys)
        .agg(*[F.avg(v).alias(v) for v in values])
        .withColumn("month", bad)
    )
    bad_cells = cells.filter(F.col("month") == bad).select(*keys, "month")
    imputed = bad_cells.join(neighbours, keys + ["month"])
    return cells.filter(F.col("month") != bad).unionByName(imputed.select(*cells.columns))


def by_cohort(nps_scores: DataFrame, users: DataFrame, bad_month="2024-02-01") -> DataFrame:
    """NPS by cohort year and tenure: summed scores over summed distinct users.

    Columns: cohort_year, tenure, nps.
    """
    cells = impute_month(
        cohort_month_scores(nps_scores, users), ["cohort_year", "tenure"], bad_month, ["score_sum", "users"]
    )
    return cells.groupBy("cohort_year", "tenure").agg(
        F.try_divide(F.sum("score_sum"), F.sum("users")).alias("nps")
    )


def cohort_pivot(nps_scores: DataFrame, users: DataFrame, bad_month="2024-02-01") -> DataFrame:
    """Wide NPS table: one row per cohort year, one column per tenure year.

    Columns: cohort_year and tenure_year_N for every year of tenure in which
    anybody answered, from the first to the last (year -1 is the one before
    enrollment), each the summed scores over summed distinct users of its
    months; a cohort without responses in a tenure year has NULL there.
    """
    cells = impute_month(
        cohort_month_scores(nps_scores, users), ["cohort_year", "tenure"], bad_month, ["score_sum", "users"]
    ).withColumn("tenure_year", F.floor(F.col("tenure") / 12).cast("int"))
    long = cells.filter("tenure_year IS NOT NULL").groupBy("cohort_year", "tenure_year").agg(
        F.try_divide(F.sum("score_sum"), F.sum("users")).alias("nps")
    )
    first, last = long.agg(F.min("tenure_year"), F.max("tenure_year")).first()
    years = range(first, last + 1) if first is not None else []
    return long.groupBy("cohort_year").agg(
        *[F.max(F.when(F.col("tenure_year") == y, F.col("nps"))).alias(f"tenure_year_{y}") for y in years]
    ) if years else long.select("cohort_year").distinct()


def nps_by_recent_contact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return by_recent_contact(t.nps_scores, t.support_cases)


def nps_pre_post_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pre_post(nps_by_recent_contact_job(spark, data_dir))


def nps_by_contact_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return by_contact_window(t.nps_scores, t.support_cases)


def nps_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return by_cohort(t.nps_scores, t.users)


def nps_cohort_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohort_pivot(t.nps_scores, t.users)


# Reference SQL (DuckDB dialect) stating what the NPS reports return.

_RECENT_CONTACT_SQL = """
  SELECT date_trunc('month', r.recorded_ts)::DATE AS month,
         EXISTS (SELECT 1 FROM support_cases c WHERE c.user_ref = r.user_ref AND c.initiator = 'customer'
                 AND date_trunc('month', c.created_ts) = date_trunc('month', r.recorded_ts) - INTERVAL 1 MONTH) AS contacted,
         r.nps
  FROM nps_scores r WHERE r.nps IS NOT NULL AND r.recorded_ts >= TIMESTAMP '2023-02-01'
"""

BY_RECENT_CONTACT_SQL = f"""
SELECT month, contacted, count(*) AS responses, avg(nps) AS nps FROM ({_RECENT_CONTACT_SQL}) GROUP BY 1, 2
"""

PRE_POST_SQL = f"""
WITH monthly AS (SELECT month, contacted, avg(nps) AS nps FROM ({_RECENT_CONTACT_SQL}) GROUP BY 1, 2)
SELECT contacted, CASE WHEN month < DATE '2024-01-01' THEN 'before' ELSE 'after' END AS period,
       count(*) AS months, avg(nps) AS nps
FROM monthly GROUP BY 1, 2
"""

BY_CONTACT_WINDOW_SQL = """
WITH window_cases AS (
  SELECT * FROM support_cases WHERE user_ref IS NOT NULL AND created_ts::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
first_contact AS (
  SELECT user_ref, min(date_trunc('month', created_ts))::DATE AS first_month FROM window_cases
  WHERE initiator = 'customer' GROUP BY 1),
responses AS (SELECT user_ref, date_trunc('month', recorded_ts)::DATE AS month, nps FROM nps_scores WHERE nps IS NOT NULL),
tagged AS (
  SELECT 'contacted' AS grp, r.month, r.nps FROM responses r JOIN first_contact f USING (user_ref) WHERE r.month > f.first_month
  UNION ALL
  SELECT 'not_contacted', r.month, r.nps FROM responses r
  WHERE r.user_ref NOT IN (SELECT user_ref FROM window_cases) AND r.month >= DATE '2024-01-01')
SELECT grp, month, count(*) AS responses, avg(nps) AS nps FROM tagged GROUP BY 1, 2
"""

_IMPUTED_CELLS_SQL = """
WITH cells AS (
  SELECT year(u.first_account_open_date)::INT AS cohort_year,
         ((year(r.recorded_ts) - year(u.first_account_open_date)) * 12 + month(r.recorded_ts) - month(u.first_account_open_date))::INT AS tenure,
         date_trunc('month', r.recorded_ts)::DATE AS month,
         sum(r.nps)::DOUBLE AS score_sum, count(DISTINCT r.user_ref)::DOUBLE AS users
  FROM nps_scores r JOIN users u USING (user_ref)
  WHERE r.nps IS NOT NULL AND u.first_account_open_date IS NOT NULL GROUP BY 1, 2, 3),
neighbours AS (
  SELECT cohort_year, tenure, avg(score_sum) AS score_sum, avg(users) AS users FROM cells
  WHERE month IN (DATE '2024-01-01', DATE '2024-03-01') GROUP BY 1, 2),
fixed AS (
  SELECT cohort_year, tenure, score_sum, users FROM cells WHERE month <> DATE '2024-02-01'
  UNION ALL
  SELECT c.cohort_year, c.tenure, n.score_sum, n.users FROM cells c JOIN neighbours n USING (cohort_year, tenure)
  WHERE c.month = DATE '2024-02-01')
"""

BY_COHORT_SQL = (
    _IMPUTED_CELLS_SQL
    + "SELECT cohort_year, tenure, sum(score_sum) / nullif(sum(users), 0) AS nps FROM fixed GROUP BY 1, 2\n"
)

COHORT_PIVOT_SQL = (
    _IMPUTED_CELLS_SQL
    + """, years AS (
  SELECT cohort_year, floor(tenure / 12.0)::INT AS tenure_year, sum(score_sum) / nullif(sum(users), 0) AS nps
  FROM fixed WHERE tenure IS NOT NULL GROUP BY 1, 2)
PIVOT (SELECT cohort_year, 'tenure_year_' || tenure_year AS tenure, nps FROM years)
ON tenure USING max(nps) GROUP BY cohort_year
"""
)
