"""Reproducible exact-size sampling.

Rows are ordered by ``md5(seed:key)`` then key, which is equal in every engine
and independent of partitioning. Small samples use a top-k (each task keeps n
rows, one task merges them). Large samples and arm assignment use a global
rank computed without a single-partition window: rows are bucketed on the
first hex digits of the hash, bucket sizes give each bucket's offset, and rows
are numbered within their bucket only. md5 spreads keys evenly, so no bucket
holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.columns import seeded_hash

# Hex digits of the hash used as rank bucket: 16^4 = 65,536 buckets, a
# bounded table that is safe to broadcast.
BUCKET_DIGITS = 4


def seeded_rank(df: DataFrame, key: str, seed, rank_col: str = "sample_rank") -> DataFrame:
    """Attach the 1-based position of each row in md5(seed:key), key order."""
    h = df.withColumn("_h", seeded_hash(seed, key)).withColumn(
        "_b", F.substring("_h", 1, BUCKET_DIGITS)
    )
    sizes = h.groupBy("_b").count()
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("count").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    return (
        h.join(F.broadcast(offsets), "_b")
        .withColumn(rank_col, (F.col("_off") + within).cast("long"))
        .drop("_h", "_b", "_off")
    )


def sample_exact(df: DataFrame, key: str, n: int, seed) -> DataFrame:
    """n rows without replacement, reproducible by seed; all rows if fewer."""
    return seeded_rank(df, key, seed, "_rank").filter(F.col("_rank") <= n).drop("_rank")


def assign_arms(
    df: DataFrame, key: str, seed, test: int, control: int, arm_col: str = "arm"
) -> DataFrame:
    """Disjoint 'test' and 'control' groups of exact size plus the 'rest'.

    The first ``test`` rows in seeded order are test, the next ``control`` are
    control. Raises when there are too few rows for both groups.
    """
    if df.limit(test + control).count() < test + control:
        raise ValueError(f"{test + control} rows are needed for both groups")
    ranked = seeded_rank(df, key, seed, "_rank")
    return ranked.withColumn(
        arm_col,
        F.when(F.col("_rank") <= test, F.lit("test"))
        .when(F.col("_rank") <= test + control, F.lit("control"))
        .otherwise(F.lit("rest")),
    ).drop("_rank")


def arm_sizes(eligible: int, test_share: float, control_share: float) -> tuple[int, int]:
    """Arm sizes from shares of the eligible count, rounded down."""
    from fractions import Fraction

    test = int(Fraction(str(test_share)) * eligible)
    control = int(Fraction(str(control_share)) * eligible)
    if test + control > eligible:
        raise ValueError("not enough eligible rows for both arms")
    return test, control


def draws_of_arms(df: DataFrame, key: str, seeds: list[int], test: int, control: int) -> DataFrame:
    """The arms that ``assign_arms`` gives for each of several seeds: df's columns, seed, arm.

    A row is in an arm if its hash comes before the arm's last one. Those cut-offs
    are found from bucket sizes and the ranks of the one bucket that each falls in,
    so the rows themselves are never sorted.
    """
    h = df.withColumn("seed", F.explode(F.array(*[F.lit(int(s)).cast("long") for s in seeds])))
    h = h.withColumn("_h", F.md5(F.concat_ws(":", F.col("seed").cast("string"), F.col(key).cast("string"))))
    h = h.withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    by_seed = Window.partitionBy("seed").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    sizes = h.groupBy("seed", "_b").count().withColumn("_upto", F.sum("count").over(by_seed))
    cuts = []
    for name, last in (("_test", test), ("_control", test + control)):
        holds = (F.col("_upto") >= last) & (F.col("_upto") - F.col("count") < last)
        at = F.broadcast(sizes.filter(holds).select("seed", "_b", (last - F.col("_upto") + F.col("count")).alias("_at")))
        order = Window.partitionBy("seed").orderBy("_h", key)
        ranked = h.join(at, ["seed", "_b"]).withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == F.col("_at"))
        cuts.append(ranked.select("seed", F.struct("_h", key).alias(name)))
    ends = F.broadcast(cuts[0].join(cuts[1], "seed", "full"))  # one row for each seed
    place = F.struct("_h", key)
    arm = F.when(place <= F.col("_test"), "test").when(place <= F.col("_control"), "control").otherwise("rest")
    return h.join(ends, "seed", "left").withColumn("arm", arm).drop("_h", "_b", "_test", "_control")
