"""Reading the banking tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base path.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so
callers never pre-select columns by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).users`` scans ``users``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
