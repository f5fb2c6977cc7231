"""Streaming ingest of client events into a deduplicated event table.

Events arrive as files, in arrival (``received_ts``) order, up to a known
lateness after their ``event_ts``; some are delivered twice as identical copies.
The job keeps one row per ``event_ref``:

* ``dropDuplicatesWithinWatermark`` on ``event_ref`` holds each key in the
  state store only until the watermark (max event time seen minus the allowed
  lateness) passes it, so state stays bounded by the lateness window, not by
  the size of the table. An event arriving within the lateness bound is never
  older than the watermark, so none is lost. That needs batches in arrival order;
  files written together are in none, so a batch takes all files present.
* The parquet file sink and the checkpoint make the output exactly-once: a
  stop and restart resumes from the last committed batch.
* Rows with no event time cannot be placed against the watermark; they go to
  a quarantine sink instead of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIENT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_ref", T.StringType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("anonymous_ref", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_group", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("variation_id", T.LongType()),
        T.StructField("event_value", T.StringType()),
    ]
)

EVENT_TABLE_COLUMNS = ["event_ref", "identity", "event_ts", "event_group", "description", "client", "event_value"]


def read_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Client event files as a stream, with the declared schema."""
    reader = spark.readStream.schema(CLIENT_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def deduplicated_events(events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """One row per event_ref, identity = first non-null of user, device and anonymous id."""
    timed = events.filter(F.col("event_ts").isNotNull()).withColumn(
        "_event_time", F.col("event_ts").cast("timestamp")
    )
    return (
        timed.withWatermark("_event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_ref"])
        .select(
            "event_ref",
            F.coalesce("user_ref", "device_id", "anonymous_ref").alias("identity"),
            *EVENT_TABLE_COLUMNS[2:],
        )
    )


def ingest_client_events(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    lateness: str = "4 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Run the ingest and return the event table.

    With ``available_now`` the stream processes every file present and stops
    (a scheduled incremental run); otherwise it keeps running and the started
    queries are left active. Quarantined rows go to ``<table_path>_quarantine``.
    Limit ``files_per_batch`` only if each file holds later arrivals than the one before.
    """
    events = read_event_stream(spark, source_dir, files_per_batch)
    main = (
        deduplicated_events(events, lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/events")
        .outputMode("append")
    )
    quarantine = (
        events.filter(F.col("event_ts").isNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
        .outputMode("append")
    )
    if available_now:
        main, quarantine = main.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    queries = [main.start(table_path), quarantine.start(f"{table_path.rstrip('/')}_quarantine")]
    if available_now:
        for query in queries:
            query.awaitTermination()
    return spark.read.parquet(table_path).select(*EVENT_TABLE_COLUMNS)
