"""Exact, interpolated quantiles per group without holding a group in one task.

Spark's exact ``percentile`` buffers every value of a group in one task, which
fails when one group (a month, an account type) holds a large share of all
rows. Here the values are instead sorted globally by (group, value) with a
range exchange, which splits a hot group over many tasks. Each row's rank
within its group is its position inside its sorted partition plus the counts
of the same group in earlier partitions. Only the two rows around each target
rank are kept, and the quantile interpolates linearly between them:
position (n - 1) * p, so 1, 2, 3, 4 gives 1.75, 2.5 and 3.25 for the quartiles.

The sorted, numbered rows are checkpointed to the shared folder so both uses
of them see the same partitioning, also after a lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.sources.storage import shared_dir


def _keys_match(keys: list[str], prefix: str) -> Column:
    conds = [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``probs``.

    Null values are skipped; a group with no values has no row.
    """
    shared_dir(df.sparkSession)
    keys = list(keys)
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    numbered = (
        base.orderBy(*keys, "_v")
        .select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
        .checkpoint(eager=True)
    )
    parts = numbered.groupBy(*keys, "_p").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0")
    )
    by_group = Window.partitionBy(*keys)
    parts = parts.withColumn(
        "_off",
        F.coalesce(F.sum("_c").over(by_group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_c").over(by_group))

    targets = reduce(
        lambda a, b: a.unionByName(b),
        [
            parts.select(*keys, "_p", "_off", "_c", "_m0", "_n").withColumn("_q", F.lit(name)).withColumn(
                "_pos", (F.col("_n") - 1) * F.lit(float(p))
            )
            for name, p in probs.items()
        ],
    ).withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))

    # Only the one or two partitions that hold a target rank are looked at again.
    targets = targets.filter((F.col("_hi") >= F.col("_off")) & (F.col("_lo") < F.col("_off") + F.col("_c"))).select(
        *[F.col(k).alias("_t_" + k) for k in keys], F.col("_p").alias("_tp"),
        "_off", "_m0", "_q", "_pos", "_lo", "_hi",
    )
    joined = numbered.join(
        targets, _keys_match(keys, "_t_") & (F.col("_p") == F.col("_tp"))
    ).select(
        *keys, "_q", "_pos", "_lo", "_hi", "_v",
        (F.col("_off") + F.col("_m") - F.col("_m0")).alias("_r"),
    ).filter((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_hi")))

    per_q = joined.groupBy(*keys, "_q").agg(
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
        F.min(F.when(F.col("_r") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_r") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
    ).withColumn("_val", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))

    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_val"))).alias(name) for name in probs]
    )


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5})
