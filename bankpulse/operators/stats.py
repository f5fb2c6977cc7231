"""Statistical tests as Spark aggregations.

Every test first reduces fact rows to a handful of moments per group with one
aggregation (partial aggregation runs map-side), then finishes the statistic
with column arithmetic. Only the final p-value runs in Python, on one row per
test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.pvalues import chi2_pvalue, t_pvalue


def pooled_t(n1, m1, v1, n2, m2, v2) -> tuple[Column, Column]:
    """Pooled-variance t statistic and degrees of freedom from group moments.

    A group of one has no sample variance; it adds nothing to the pooled sum.
    An empty group or a zero pooled variance gives NULL.
    """
    n1, n2 = n1.cast("double"), n2.cast("double")
    dof = n1 + n2 - 2
    ss = (n1 - 1) * F.coalesce(v1, F.lit(0.0)) + (n2 - 1) * F.coalesce(v2, F.lit(0.0))
    s2 = F.when((n1 > 0) & (n2 > 0) & (dof > 0), ss / dof)
    t = F.when(s2 > 0, (m1 - m2) / F.sqrt(s2 * (1.0 / n1 + 1.0 / n2)))
    return t, F.when((n1 > 0) & (n2 > 0) & (dof > 0), dof.cast("long"))


def yates_chi2(a_true, a_false, b_true, b_false) -> Column:
    """Yates-corrected chi-square of a 2x2 table; NULL on a zero margin."""
    cells = [c.cast("double") for c in (a_true, a_false, b_true, b_false)]
    at, af, bt, bf = cells
    n = at + af + bt + bf
    rows = (at + af, bt + bf)
    cols = (at + bt, af + bf)
    observed = ((at, 0, 0), (af, 0, 1), (bt, 1, 0), (bf, 1, 1))
    terms = []
    for o, i, j in observed:
        e = rows[i] * cols[j] / n
        terms.append(F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), 2) / e)
    zero_margin = (rows[0] == 0) | (rows[1] == 0) | (cols[0] == 0) | (cols[1] == 0)
    return F.when(~zero_margin, reduce(lambda x, y: x + y, terms))


def ttest_two_groups(
    df: DataFrame, group_col: str, a, b, metrics: list[str], name: str = "metric"
) -> DataFrame:
    """Two-sided pooled-variance t-test of each metric between groups a and b.

    Nulls are omitted per metric. Columns: metric, n_a, n_b, mean_a, mean_b, t,
    df, p_value.
    """
    long = (
        df.select(group_col, *[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot([group_col], metrics, name, "value")
        .filter(F.col(group_col).isin(a, b) & F.col("value").isNotNull())
    )
    in_a = F.col(group_col) == F.lit(a)
    in_b = F.col(group_col) == F.lit(b)
    moments = long.groupBy(name).agg(
        F.count(F.when(in_a, 1)).alias("n_a"),
        F.count(F.when(in_b, 1)).alias("n_b"),
        F.avg(F.when(in_a, F.col("value"))).alias("mean_a"),
        F.avg(F.when(in_b, F.col("value"))).alias("mean_b"),
        F.var_samp(F.when(in_a, F.col("value"))).alias("var_a"),
        F.var_samp(F.when(in_b, F.col("value"))).alias("var_b"),
    )
    names = df.sparkSession.createDataFrame([(m,) for m in metrics], f"{name} string")
    moments = names.join(moments, name, "left").fillna(0, ["n_a", "n_b"])
    t, dof = pooled_t(
        F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b")
    )
    return (
        moments.withColumn("t", t)
        .withColumn("df", dof)
        .withColumn("p_value", t_pvalue(F.col("t"), F.col("df")))
        .select(name, "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value")
    )


def chi_square_two_groups(
    df: DataFrame, group_col: str, a, b, flags: list[str], name: str = "flag"
) -> DataFrame:
    """Yates-corrected 2x2 chi-square of each boolean flag between groups.

    Rows with a null flag are omitted for that flag. Columns: flag, a_true,
    a_false, b_true, b_false, chi2, p_value.
    """
    long = (
        df.select(group_col, *[F.col(f).cast("boolean").alias(f) for f in flags])
        .unpivot([group_col], flags, name, "value")
        .filter(F.col(group_col).isin(a, b) & F.col("value").isNotNull())
    )
    in_a = F.col(group_col) == F.lit(a)
    in_b = F.col(group_col) == F.lit(b)
    v = F.col("value")
    counts = long.groupBy(name).agg(
        F.count_if(in_a & v).alias("a_true"),
        F.count_if(in_a & ~v).alias("a_false"),
        F.count_if(in_b & v).alias("b_true"),
        F.count_if(in_b & ~v).alias("b_false"),
    )
    names = df.sparkSession.createDataFrame([(f,) for f in flags], f"{name} string")
    counts = names.join(counts, name, "left").fillna(0, ["a_true", "a_false", "b_true", "b_false"])
    chi2 = yates_chi2(F.col("a_true"), F.col("a_false"), F.col("b_true"), F.col("b_false"))
    return (
        counts.withColumn("chi2", chi2)
        .withColumn("p_value", chi2_pvalue(F.col("chi2"), 1))
        .select(name, "a_true", "a_false", "b_true", "b_false", "chi2", "p_value")
    )


def ols_through_origin(df: DataFrame, y: str, x: str) -> DataFrame:
    """One-predictor least squares without intercept, from one aggregation.

    slope = Sxy / Sxx; SSE = Syy - slope * Sxy; r2 is uncentered
    (1 - SSE / Syy); se = sqrt(SSE / (n - 1) / Sxx); p is two-sided on n - 1 df.
    Columns: n, slope, se, r2, p_value.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sums = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xs * ys).alias("sxy"),
        F.sum(xs * xs).alias("sxx"),
        F.sum(ys * ys).alias("syy"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return (
        sums.withColumn("slope", slope)
        .withColumn("sse", sse)
        .withColumn("r2", F.when(F.col("syy") > 0, 1.0 - F.col("sse") / F.col("syy")))
        .withColumn(
            "se",
            F.when((F.col("n") > 1) & (F.col("sxx") > 0), F.sqrt(F.col("sse") / (F.col("n") - 1) / F.col("sxx"))),
        )
        .withColumn("t", F.when(F.col("se") > 0, F.col("slope") / F.col("se")))
        .withColumn("p_value", t_pvalue(F.col("t"), F.col("n") - 1))
        .select("n", "slope", "se", "r2", "p_value")
    )


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def group_moments(df: DataFrame, groups: str | list[str], metrics: list[str], name: str = "metric") -> DataFrame:
    """Count, mean and M2 (sum of squared deviations) per group and metric.

    One aggregation; nulls are omitted per metric. Moments of several groups
    combine exactly with ``combine_moments``, so comparisons against unions of
    groups need no second pass over the rows.
    Columns: the groups, name, n, mean, m2.
    """
    groups = _as_list(groups)
    long = df.select(*groups, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        groups, metrics, name, "value"
    ).filter(F.col("value").isNotNull())
    return long.groupBy(*groups, name).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        (F.coalesce(F.var_samp("value"), F.lit(0.0)) * (F.count(F.lit(1)) - 1)).alias("m2"),
    )


def combine_moments(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge groups' (n, mean, m2) into one per ``keys`` (parallel variance formula)."""
    total = moments.groupBy(*keys).agg(
        F.sum("n").alias("_n"), F.sum(F.col("n") * F.col("mean")).alias("_s")
    )
    joined = moments.join(total, keys).withColumn("_mean", F.col("_s") / F.col("_n"))
    return joined.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_mean"), 2)).alias("m2"),
    )


def ttest_from_moments(a: DataFrame, b: DataFrame, name: str | list[str] = "metric") -> DataFrame:
    """Pooled two-sided t-test per metric from two frames of (name, n, mean, m2).

    ``name`` may be several columns; each combination is one test.

    A metric missing on one side counts as an empty group (NULL result).
    Columns: name, n_a, n_b, mean_a, mean_b, t, df, p_value.
    """
    names = _as_list(name)
    left = a.select(*names, F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("m2").alias("m2_a"))
    right = b.select(*names, F.col("n").alias("n_b"), F.col("mean").alias("mean_b"), F.col("m2").alias("m2_b"))
    both = left.join(right, names, "full").fillna(0, ["n_a", "n_b"])
    var_a = F.when(F.col("n_a") > 1, F.col("m2_a") / (F.col("n_a") - 1))
    var_b = F.when(F.col("n_b") > 1, F.col("m2_b") / (F.col("n_b") - 1))
    t, dof = pooled_t(F.col("n_a"), F.col("mean_a"), var_a, F.col("n_b"), F.col("mean_b"), var_b)
    return (
        both.withColumn("t", t)
        .withColumn("df", dof)
        .withColumn("p_value", t_pvalue(F.col("t"), F.col("df")))
        .select(*names, "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value")
    )
