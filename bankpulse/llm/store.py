"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bankpulse.sources.storage import job_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a result as Parquet below ``spark.checkpoint.dir`` and return a scan of it.

    Later steps read the files, so a lost executor costs only its running tasks.
    Each call takes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = job_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
