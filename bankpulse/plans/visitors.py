"""Who visited first, and what brought them: one row per visitor.

Visits made before signing up carry only a device or an anonymous id. Such an id
belongs to the user of the earliest event that holds both, so a visit on a user's
own device before sign-up dates that user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.sources.tables import Tables

SIGN_UP_STARTED = "Sign Up Started"
CAMPAIGN_COLUMNS = [
    "channel", "source", "medium", "search_type", "marketing_type", "campaign_type",
    "marketing_product", "campaign_name", "source_campaign_id", "ad_group_ref", "ad_group_name",
]


def _key(kind: str, ref: str, other: str):
    """Join key of an id. Rows without it get a key of their own that matches
    nothing, so that they spread over all partitions."""
    return F.coalesce(F.concat(F.lit(f"{kind}:"), ref), F.concat(F.lit("none:"), other))


def visitors(client_events: DataFrame) -> DataFrame:
    """One row per visitor: id_type, visitor_ref, event_ref and event_date of its
    earliest event, started_date of its earliest sign-up start.

    An id seen with several users belongs to the user of the earliest such event
    (ties: smallest user_ref). Events are first reduced per combination of ids,
    so a busy device is small before any join. Repeated events change nothing;
    events without any id are left out.
    """
    ids = ["user_ref", "device_id", "anonymous_ref"]
    reduced = (
        client_events.filter(F.coalesce(*ids).isNotNull())
        .groupBy(*ids)
        .agg(
            F.min(F.struct("event_ts", "event_ref", "event_date")).alias("first"),
            F.min(F.when(F.col("description") == SIGN_UP_STARTED, F.col("event_date"))).alias("started_date"),
        )
    )

    def owners(kind: str, ref: str, name: str) -> DataFrame:
        known = reduced.filter(F.col(ref).isNotNull() & F.col("user_ref").isNotNull())
        return (
            known.groupBy(F.concat(F.lit(f"{kind}:"), ref).alias(f"{kind}_key"))
            .agg(F.min(F.struct("first.event_ts", "user_ref")).alias("owner"))
            .select(f"{kind}_key", F.col("owner.user_ref").alias(name))
        )

    anonymous = (
        reduced.filter(F.col("user_ref").isNull())
        .withColumn("device_key", _key("device", "device_id", "anonymous_ref"))
        .withColumn("anonymous_key", _key("anonymous", "anonymous_ref", "device_id"))
        .join(owners("device", "device_id", "device_user"), "device_key", "left")
        .join(owners("anonymous", "anonymous_ref", "anonymous_user"), "anonymous_key", "left")
        .withColumn("user_ref", F.coalesce("device_user", "anonymous_user"))
    )
    columns = [*ids, "first", "started_date"]
    every = reduced.filter(F.col("user_ref").isNotNull()).select(columns).union(anonymous.select(columns))
    id_type = F.when(F.col("user_ref").isNotNull(), "user").when(F.col("device_id").isNotNull(), "device")
    return (
        every.groupBy(id_type.otherwise("anonymous").alias("id_type"), F.coalesce(*ids).alias("visitor_ref"))
        .agg(F.min("first").alias("first"), F.min("started_date").alias("started_date"))
        .select("id_type", "visitor_ref", "first.event_ref", "first.event_date", "started_date")
    )


def visitor_first_touch(client_events: DataFrame, event_campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Visitors with the campaign of their first event and the dates of the sign-up steps.

    A sign-up start after the user's credentials were created does not count.
    Campaign columns are null where the first event has no campaign, whatever
    campaigns follow later.
    """
    people = users.select(
        F.lit("user").alias("id_type"), F.col("user_ref").alias("visitor_ref"),
        "created_date", "applied_date", "first_account_open_date",
    )
    late = F.col("started_date") > F.col("created_date")
    return (
        visitors(client_events)
        .join(event_campaigns.select("event_ref", *CAMPAIGN_COLUMNS), "event_ref", "left")
        .join(people, ["id_type", "visitor_ref"], "left")
        .withColumn("started_date", F.when(late, None).otherwise(F.col("started_date")))
        .select(
            "id_type", "visitor_ref", "event_ref", "event_date", *CAMPAIGN_COLUMNS,
            "started_date", "created_date", "applied_date", "first_account_open_date",
        )
    )


def visitor_first_touch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return visitor_first_touch(t.client_events, t.event_campaigns, t.users)


# What the report returns, in DuckDB's SQL.
VISITOR_FIRST_TOUCH_SQL = f"""
WITH device_owner AS (
  SELECT DISTINCT ON (device_id) device_id, user_ref AS owner FROM client_events
  WHERE device_id IS NOT NULL AND user_ref IS NOT NULL ORDER BY device_id, event_ts, user_ref),
anonymous_owner AS (
  SELECT DISTINCT ON (anonymous_ref) anonymous_ref, user_ref AS owner FROM client_events
  WHERE anonymous_ref IS NOT NULL AND user_ref IS NOT NULL ORDER BY anonymous_ref, event_ts, user_ref),
ev AS (
  SELECT e.event_ref, e.event_ts, e.event_date, e.description,
         coalesce(e.user_ref, d.owner, a.owner) AS person, e.device_id, e.anonymous_ref
  FROM client_events e LEFT JOIN device_owner d USING (device_id) LEFT JOIN anonymous_owner a USING (anonymous_ref)),
named AS (
  SELECT *, CASE WHEN person IS NOT NULL THEN 'user' WHEN device_id IS NOT NULL THEN 'device' ELSE 'anonymous' END AS id_type,
         coalesce(person, device_id, anonymous_ref) AS visitor_ref
  FROM ev WHERE coalesce(person, device_id, anonymous_ref) IS NOT NULL),
firsts AS (
  SELECT DISTINCT ON (id_type, visitor_ref) id_type, visitor_ref, event_ref, event_date
  FROM named ORDER BY id_type, visitor_ref, event_ts, event_ref),
starts AS (
  SELECT n.id_type, n.visitor_ref, min(n.event_date) AS started_date
  FROM named n LEFT JOIN users u ON n.id_type = 'user' AND u.user_ref = n.visitor_ref
  WHERE n.description = '{SIGN_UP_STARTED}' AND (u.created_date IS NULL OR n.event_date <= u.created_date) GROUP BY 1, 2)
SELECT f.id_type, f.visitor_ref, f.event_ref, f.event_date, {", ".join(f"c.{name}" for name in CAMPAIGN_COLUMNS)},
       s.started_date, u.created_date, u.applied_date, u.first_account_open_date
FROM firsts f LEFT JOIN event_campaigns c USING (event_ref)
LEFT JOIN starts s ON s.id_type = f.id_type AND s.visitor_ref = f.visitor_ref
LEFT JOIN users u ON f.id_type = 'user' AND u.user_ref = f.visitor_ref
"""
