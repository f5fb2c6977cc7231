"""Profiles of a column: summary statistics and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.operators.quantiles import exact_quantiles


def describe(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per group.

    Quartiles interpolate linearly and come from the distributed exact
    quantile operator, so a group larger than one task's memory is fine.
    """
    v = F.col(value).cast("double")
    base = df.filter(F.col(value).isNotNull())
    moments = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = exact_quantiles(base, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    joined = moments.join(quartiles, [moments[k].eqNullSafe(quartiles[k]) for k in by], "left")
    return joined.select(
        *[moments[k] for k in by], "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram between the minimum and maximum.

    The last bin is closed so the maximum falls in it; empty bins appear with
    0; when all values are equal there is one bin holding all of them.
    Columns: bin, bin_start, bin_end, count.
    """
    v = F.col(value).cast("double")
    values = df.filter(F.col(value).isNotNull()).select(v.alias("v"))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if bounds.lo is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    lo, hi = float(bounds.lo), float(bounds.hi)
    nbins = bins if hi > lo else 1
    width = (hi - lo) / bins
    edges = spark.range(1, nbins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("bin_start"),
        F.when(F.col("id") == nbins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_end"),
    )
    if hi > lo:
        position = F.floor((F.col("v") - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1
        assigned = values.select(F.least(position, F.lit(bins)).cast("int").alias("bin"))
    else:
        assigned = values.select(F.lit(1).alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def summarize_columns(df: DataFrame, by: list[str], leave_out: tuple[str, ...] = ()) -> DataFrame:
    """One summary of every column per group, taken from the table's schema.

    Numbers and flags give their mean (of flags: the share that is true), all other
    columns the number of non-null values, each under the column's own name. A
    column that is added to the table later is summarized without new code.
    Columns that can't be either (arrays, maps, structs) are counted too.
    """

    def summary(field: T.StructField) -> Column:
        if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            flag = F.col(field.name).cast("int") if isinstance(field.dataType, T.BooleanType) else F.col(field.name)
            return F.avg(flag.cast("double")).alias(field.name)
        return F.count(field.name).alias(field.name)

    fields = [f for f in df.schema.fields if f.name not in (*by, *leave_out)]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *[summary(f) for f in fields])
