"""How much users contact support, by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import not_true
from bankpulse.sources.tables import Tables

MIN_CALL_SECONDS = 30


def _week(ts: str):
    return F.date_trunc("week", ts).cast("date").alias("week")


def weekly_contact_load(users: DataFrame, support_calls: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Calls, chats, messages and messages per chat for each user and week (from Monday).

    Users who are fraudsters or unknown are left out. A call counts when it took
    more than 30 seconds and was no wallet verification; a message when the
    customer sent it and its subject is known and no wallet verification. A chat
    thread counts once a week, for the user of its first such message in that week.
    """
    people = users.filter(not_true("is_fraudster")).select("user_ref").distinct()
    seconds = F.coalesce("duration_s", F.expr("timestampdiff(SECOND, created_ts, updated_ts)"))
    ended = F.lower(F.coalesce("last_data", F.lit("")))
    calls = (
        support_calls.filter((seconds > MIN_CALL_SECONDS) & ~ended.contains("apple") & ~ended.contains("android"))
        .groupBy(_week("created_ts"), "user_ref")
        .agg(F.count(F.lit(1)).alias("calls"))
        .join(people, "user_ref", "left_semi")
    )
    sent = chat_messages.filter(
        F.col("sender").isNull() & ~F.lower("subject").contains("wallet verification")
    ).join(people, "user_ref", "left_semi")
    per_thread = sent.groupBy(_week("sent_ts"), "thread_id", "user_ref").agg(
        F.count(F.lit(1)).alias("messages"), F.min(F.struct("sent_ts", "message_id")).alias("first")
    )
    messages = per_thread.groupBy("week", "user_ref").agg(F.sum("messages").alias("messages"))
    chats = (
        per_thread.groupBy("week", "thread_id")
        .agg(F.min(F.struct("first", "user_ref")).alias("opened"))
        .groupBy("week", F.col("opened.user_ref").alias("user_ref"))
        .agg(F.count(F.lit(1)).alias("chats"))
    )
    counts = ["calls", "chats", "messages"]
    return (
        calls.unionByName(messages, allowMissingColumns=True)
        .unionByName(chats, allowMissingColumns=True)
        .groupBy("week", "user_ref")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
        .select(
            "week", "user_ref", *counts,
            F.expr("messages div nullif(chats, 0)").alias("messages_per_chat"),
            (F.col("calls") + F.col("messages")).alias("total_contact"),
        )
    )


def weekly_contact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weekly_contact_load(t.users, t.support_calls, t.chat_messages)


# What the report returns, in DuckDB's SQL.
WEEKLY_CONTACT_LOAD_SQL = """
WITH people AS (SELECT DISTINCT user_ref FROM users WHERE is_fraudster IS NOT TRUE),
calls AS (
  SELECT date_trunc('week', created_ts)::DATE AS week, user_ref FROM support_calls
  WHERE coalesce(duration_s, date_sub('second', created_ts, updated_ts)) > 30
    AND (last_data IS NULL OR NOT regexp_matches(lower(last_data), 'apple|android'))
    AND user_ref IN (SELECT user_ref FROM people)),
sent AS (
  SELECT date_trunc('week', sent_ts)::DATE AS week, user_ref,
         row_number() OVER (PARTITION BY date_trunc('week', sent_ts), thread_id ORDER BY sent_ts, message_id) AS place
  FROM chat_messages WHERE sender IS NULL AND subject IS NOT NULL AND subject NOT ILIKE '%wallet verification%'
    AND user_ref IN (SELECT user_ref FROM people)),
both_kinds AS (
  SELECT week, user_ref, 1 AS call, 0 AS message, 0 AS chat FROM calls
  UNION ALL SELECT week, user_ref, 0, 1, (place = 1)::INT FROM sent)
SELECT week, user_ref, sum(call) AS calls, sum(chat) AS chats, sum(message) AS messages,
       sum(message) // nullif(sum(chat), 0) AS messages_per_chat, sum(call) + sum(message) AS total_contact
FROM both_kinds GROUP BY 1, 2
"""
