"""Sinks: managed tables, CSV exports and the shared work folder.

Jobs that must store a result (a pilot selection, experiment arms, a daily
balance table) write it as a managed table, which lives on the cluster's
shared warehouse storage. Files that are not tables (CSV exports, stream
checkpoints) go under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SAFE = re.compile(r"[^A-Za-z0-9_]")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job files.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder). When neither is set, a folder inside the session's
    warehouse is named as checkpoint folder, so later calls agree. On a cluster
    that fails if the warehouse is a folder of one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        on_cluster = not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if on_cluster and re.match(r"file:|/", warehouse):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, one level per part."""
    return "/".join([shared_dir(spark), *[_SAFE.sub("_", p) for p in parts]])


def save_table(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Store a result as a managed table and return a scan of it.

    ``replace=False`` fails when the table exists, like CREATE TABLE AS.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write id lists or reports as headered CSV; returns the path."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
