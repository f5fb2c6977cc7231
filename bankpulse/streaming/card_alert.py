"""The card-testing alert, run continuously over authorizations as they arrive.

A row may be stamped days earlier than rows already seen, and a merchant may cross
the failure threshold late; its earlier approvals count then too. Three streaming
queries, each with its own checkpoint, keep what that needs in Spark's state:

1. Failures of each merchant and the first approval of each merchant and card are
   one streaming aggregation. A batch returns only what it changed. First approvals
   at merchants over the threshold go on to the next query; when a merchant crosses
   it, its earlier ones are read from the aggregation's state once.
2. Each card's first approval is kept by card. A new or earlier one adds the card to
   its hour and takes it from the hour it was counted in before.
3. These changes are summed by hour. The hourly table is replaced with each batch,
   and hours that newly raise an alert are logged once.

A batch repeated after a failure hands on rows that change nothing, as only earlier
approvals count; the other two queries commit through Spark's file sink and by batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bankpulse.functions.columns import as_ts
from bankpulse.plans.risk import ALERT_SINCE, fill_hours, rolling_alerts

AUTHORIZATION_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("account_ref", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("created_ts", T.TimestampNTZType()),
        T.StructField("response_code", T.StringType()),
        T.StructField("message_function", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)
HOUR_US = 3_600_000_000
FLAGGED = "merchant string, batch_id bigint"
FIRSTS = "card_id bigint, first_us bigint"
CHANGES = "hour bigint, change bigint"
HOURLY = "hour_ts timestamp_ntz, cards bigint"
ALERTS = "hour_ts timestamp_ntz, cards bigint, rolling bigint, alert bigint, batch_id bigint"


def merchant_cards(authorizations: DataFrame, since) -> DataFrame:
    """Failures since a date of each merchant, as a row without a card, and the first approval of each of its cards."""
    failed = (F.col("response_code") == "security_code_failure") & (F.col("created_ts") >= as_ts(since))
    approved = (F.col("response_code") == "approved") & F.col("card_id").isNotNull()
    rows = authorizations.filter(F.col("merchant").isNotNull() & (failed | approved)).select(
        "merchant",
        F.when(approved, F.col("card_id")).alias("card_id"),
        F.when(approved, F.unix_micros(F.col("created_ts").cast("timestamp"))).alias("approved_us"),
    )
    return rows.groupBy("merchant", "card_id").agg(F.count("*").alias("messages"), F.min("approved_us").alias("first_us"))


def hour_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move a card to the hour of its first approval, if that is new or earlier than before."""
    first = min(int(frame["first_us"].min()) for frame in frames)
    before = state.get[0] if state.exists else None
    if before is not None and before <= first:
        return
    state.update((first,))
    hours = [(first // HOUR_US, 1)] + ([(before // HOUR_US, -1)] if before is not None else [])
    if len(hours) == 1 or hours[0][0] != hours[1][0]:
        yield pd.DataFrame(hours, columns=["hour", "change"])


class CardTestingAlertStream:
    """Paths and parameters of one continuously running card-testing alert.

    Without ``now`` the hours run to the present one.
    """

    def __init__(self, state_dir: str, since=ALERT_SINCE, now=None, hours: int = 12, threshold: int = 50, min_fails: int = 1000):
        root = state_dir.rstrip("/")
        self.flagged_path, self.firsts_path, self.changes_path = (f"{root}/{name}" for name in ("flagged_merchants", "first_approvals", "hour_changes"))
        self.hourly_path, self.alerts_path, self.checkpoints = (f"{root}/{name}" for name in ("hourly_counts", "alert_log", "checkpoints"))
        self.since, self.now = since, now
        self.hours, self.threshold, self.min_fails = hours, threshold, min_fails

    def end(self):
        return self.now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)

    def forward_first_approvals(self, changed: DataFrame, batch_id: int) -> None:
        """Hand on what a batch changed at merchants over the threshold, and all that new ones had before."""
        spark = changed.sparkSession
        changed = changed.persist()
        over = changed.filter(F.col("card_id").isNull() & (F.col("messages") > self.min_fails)).select("merchant")
        earlier = spark.read.schema(FLAGGED).parquet(self.flagged_path).filter(F.col("batch_id") < batch_id).select("merchant").distinct()
        new = over.join(earlier, "merchant", "left_anti").persist()
        found = changed.filter(F.col("card_id").isNotNull()).join(earlier.unionAll(new), "merchant", "left_semi").select("card_id", "first_us")
        if new.limit(1).count():
            new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.flagged_path)
            if batch_id:
                state = spark.read.format("statestore").option("batchId", batch_id - 1).load(f"{self.checkpoints}/merchant_cards")
                state = state.select("key.merchant", "key.card_id", F.col("value.min").alias("first_us"))
                found = found.unionAll(state.filter("card_id IS NOT NULL").join(new, "merchant", "left_semi").select("card_id", "first_us"))
        found.groupBy("card_id").agg(F.min("first_us").alias("first_us")).write.mode("append").parquet(self.firsts_path)
        new.unpersist()
        changed.unpersist()

    def scored(self, counts: DataFrame) -> DataFrame:
        return rolling_alerts(fill_hours(counts, self.since, self.end()), self.hours, self.threshold)

    def publish_hours(self, totals: DataFrame, batch_id: int) -> None:
        """Replace the hourly table and log the hours that raise an alert for the first time."""
        spark = totals.sparkSession
        hour = F.timestamp_micros(F.col("hour") * HOUR_US).cast("timestamp_ntz")
        totals.filter("cards > 0").select(hour.alias("hour_ts"), "cards").write.mode("overwrite").parquet(self.hourly_path)
        raised = self.scored(spark.read.schema(HOURLY).parquet(self.hourly_path)).filter(F.col("alert") >= self.threshold)
        logged = spark.read.schema(ALERTS).parquet(self.alerts_path).filter(F.col("batch_id") < batch_id)
        raised = raised.join(logged.select("hour_ts"), "hour_ts", "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        # A repeated batch replaces its own part of the log.
        raised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.alerts_path)

    def run(self, spark: SparkSession, source_dir: str, files_per_batch: int | None = 1, available_now: bool = True) -> list:
        """Start the three queries; with ``available_now``, each processes all that is there and ends."""
        for path, schema in ((self.flagged_path, FLAGGED), (self.firsts_path, FIRSTS), (self.changes_path, CHANGES), (self.hourly_path, HOURLY)):
            if path != self.changes_path:  # the file sink makes its own folder
                spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        spark.createDataFrame([], ALERTS).write.mode("ignore").partitionBy("batch_id").parquet(self.alerts_path)

        def start(writer, name: str):
            writer = writer.queryName(name).option("checkpointLocation", f"{self.checkpoints}/{name}")
            query = (writer.trigger(availableNow=True) if available_now else writer).start()
            if available_now:
                query.awaitTermination()
            return query

        reader = spark.readStream.schema(AUTHORIZATION_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        changed = merchant_cards(reader.parquet(source_dir), self.since)
        queries = [start(changed.writeStream.outputMode("update").foreachBatch(self.forward_first_approvals), "merchant_cards")]

        firsts = spark.readStream.schema(FIRSTS).parquet(self.firsts_path)
        changes = firsts.groupBy("card_id").applyInPandasWithState(hour_changes, CHANGES, "first_us bigint", "append", GroupStateTimeout.NoTimeout)
        queries.append(start(changes.writeStream.outputMode("append").format("parquet").option("path", self.changes_path), "card_hours"))

        totals = spark.readStream.schema(CHANGES).parquet(self.changes_path).groupBy("hour").agg(F.sum("change").alias("cards"))
        queries.append(start(totals.writeStream.outputMode("complete").foreachBatch(self.publish_hours), "hourly"))
        return queries

    def report(self, spark: SparkSession, report_hours: int = 48) -> DataFrame:
        """Every one of the last ``report_hours`` hours: hour_ts, cards, rolling, alert."""
        report_from = as_ts(self.end()) - F.expr(f"INTERVAL {report_hours} HOURS")
        return self.scored(spark.read.schema(HOURLY).parquet(self.hourly_path)).filter(F.col("hour_ts") >= report_from)

    def alert_log(self, spark: SparkSession) -> DataFrame:
        """Every raised alert, once per hour, with the batch that raised it."""
        return spark.read.schema(ALERTS).parquet(self.alerts_path)


def run_card_testing_alert_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = 1, **params) -> DataFrame:
    """Process every authorization file present and return the hourly report.

    Each batch has a fixed cost, so ``files_per_batch`` should grow with the number of files.
    """
    job = CardTestingAlertStream(state_dir, **params)
    job.run(spark, source_dir, files_per_batch)
    return job.report(spark)
