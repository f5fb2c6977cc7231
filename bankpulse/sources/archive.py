"""Snapshot archive for periodic reports.

A monthly report is stored under the date it was run, partitioned by
``snapshot_date``. Re-running a date overwrites only that date's partition
(dynamic partition overwrite); other snapshots stay. A replay for a stored date
reads the partition back (partition pruning) instead of recomputing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def archive_report(report: DataFrame, archive_path: str, run_date) -> DataFrame:
    """Store ``report`` as the snapshot of ``run_date``, replacing only that snapshot."""
    stamped = report.select(as_date(run_date).alias("snapshot_date"), *report.columns)
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(archive_path)
    )
    return read_snapshot(report.sparkSession, archive_path, run_date)


def read_snapshot(spark: SparkSession, archive_path: str, run_date) -> DataFrame:
    """The stored report of ``run_date``, snapshot_date first."""
    stored = spark.read.parquet(archive_path)
    columns = ["snapshot_date"] + [c for c in stored.columns if c != "snapshot_date"]
    return stored.filter(F.col("snapshot_date") == as_date(run_date)).select(*columns)


def stored_dates(spark: SparkSession, archive_path: str) -> list[dt.date]:
    """Snapshot dates present in the archive (partition values only)."""
    if not _exists(spark, archive_path):
        return []
    rows = spark.read.parquet(archive_path).select("snapshot_date").distinct().collect()
    return sorted(r.snapshot_date for r in rows)


def replay_or_compute(
    spark: SparkSession,
    archive_path: str,
    run_date,
    compute: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Return the archived report of ``run_date``, computing and storing it first
    when it is missing (or when ``refresh`` asks for a recomputation)."""
    day = dt.date.fromisoformat(str(run_date)[:10])
    if not refresh and _exists(spark, f"{archive_path.rstrip('/')}/snapshot_date={day.isoformat()}"):
        return read_snapshot(spark, archive_path, day)
    return archive_report(compute(), archive_path, day)
