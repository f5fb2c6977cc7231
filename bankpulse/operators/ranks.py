"""Ranks over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.sources.storage import shared_dir


def rank_with_gaps(df: DataFrame, value: str, name: str = "rank", descending: bool = False) -> DataFrame:
    """Add each row's rank by ``value``: 1 + the number of rows before it, as SQL's RANK.

    Rows with one value are counted first, so a tie is one row however large it is
    and never lies on both sides of a partition's border. The counts are sorted over
    many tasks; each adds up its own part on top of the sum of the parts before.
    Nulls come last and share one rank.
    """
    shared_dir(df.sparkSession)
    order = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    # The checkpoint fixes which part each value is in, also after a lost executor.
    parts = counts.orderBy(order).select("*", F.spark_partition_id().alias("_part")).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.sum("_rows").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before.orderBy("_part")), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum("_rows").over(before.partitionBy("_part").orderBy(order)), F.lit(0))
    ranks = parts.withColumn("_within", within).join(F.broadcast(offsets), "_part")
    ranks = ranks.select("_value", (F.col("_offset") + F.col("_within") + 1).alias(name))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
