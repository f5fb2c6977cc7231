"""Least-squares regression with MLlib's normal-equation solver.

``LinearRegression(solver="normal")`` aggregates X'X and X'y across the
cluster in one pass, so the data never leaves the executors; only the fitted
coefficients (a few numbers) come back to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.pvalues import chi2_upper, f_upper
from bankpulse.sources.storage import shared_dir


MAX_LEVELS = 200


def _design(df: DataFrame, y: str, xs: list[str], keep: list[str] = ()) -> DataFrame:
    """The complete rows with their label and features, stored once: fitting and
    the summary statistics pass over them several times."""
    shared_dir(df.sparkSession)
    cols = [F.col(y).cast("double").alias("label")] + [F.col(x).cast("double").alias(x) for x in xs]
    data = df.select(*keep, *cols).na.drop(subset=["label", *xs]).checkpoint()
    return VectorAssembler(inputCols=xs, outputCol="features").transform(data)


def fit_ols(df: DataFrame, y: str, xs: list[str], intercept: bool = True):
    """Fit y on xs by ordinary least squares; returns (model, design frame)."""
    data = _design(df, y, xs)
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=intercept,
        standardization=False,
    ).fit(data)
    return model, data


def coefficient_rows(model, xs: list[str], names: list[str] | None = None, intercept: bool = True):
    """(term, estimate, std_error, t, p_value) per term, intercept first."""
    s = model.summary
    names = names or xs
    se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    rows = []
    if intercept:
        rows.append(("intercept", float(model.intercept), se[-1], tv[-1], pv[-1]))
    for i, name in enumerate(names):
        rows.append((name, float(model.coefficients[i]), se[i], tv[i], pv[i]))
    return rows


def ols_table(df: DataFrame, y: str, xs: list[str], names: list[str] | None = None) -> DataFrame:
    """Multiple regression with intercept: one row per term, r2 repeated."""
    spark = df.sparkSession
    model, _ = fit_ols(df, y, xs)
    r2 = float(model.summary.r2)
    rows = [r + (r2,) for r in coefficient_rows(model, xs, names)]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t double, p_value double, r2 double"
    )


def factor_levels(df: DataFrame, factor: str, most: int = MAX_LEVELS) -> list:
    """Sorted levels of a factor without null.

    Each level becomes a column and a coefficient, so a factor with more than
    ``most`` levels (an id, a free text) is an error, raised before any fitting.
    """
    levels = [row[0] for row in df.select(factor).na.drop().distinct().limit(most + 1).collect()]
    if len(levels) > most:
        raise ValueError(f"{factor} has more than {most} levels; group the rare ones before fitting")
    return sorted(levels)


def dummy_code(df: DataFrame, factor: str, levels: list[str], prefix: str | None = None):
    """Indicator columns for every level but the first (the base, T5)."""
    prefix = prefix or factor
    names = []
    for level in levels[1:]:
        name = f"{prefix}_{level}"
        df = df.withColumn(name, (F.col(factor) == F.lit(level)).cast("double"))
        names.append(name)
    return df, names


def ols_summary(
    df: DataFrame, y: str, xs: list[str], order_keys: list[str], panel_key: str | None = None
) -> DataFrame:
    """Full regression summary: one row per term with model statistics.

    Per term: estimate, std_error, t, p_value, 95% interval. Repeated on each
    row: n, r2, adj_r2, F and its p-value, log-likelihood, AIC, BIC, residual
    skewness and excess kurtosis, Jarque-Bera and its p-value, and the
    Durbin-Watson statistic of residuals taken in ``order_keys`` order within
    each ``panel_key`` (consecutive observations of one entity).
    """
    spark = df.sparkSession
    keep = list(dict.fromkeys(order_keys + ([panel_key] if panel_key else [])))
    data = _design(df, y, xs, keep)
    model = LinearRegression(
        solver="normal", regParam=0.0, fitIntercept=True, standardization=False
    ).fit(data)
    s = model.summary
    n = int(s.numInstances)
    k = len(xs)
    resid = model.transform(data).withColumn("e", F.col("label") - F.col("prediction"))
    # Durbin-Watson needs consecutive residuals of one entity; without a panel
    # key it is left out rather than ordering every observation in one task.
    if panel_key:
        w = Window.partitionBy(panel_key).orderBy(*order_keys)
        resid = resid.withColumn("de", F.col("e") - F.lag("e").over(w))
    else:
        resid = resid.withColumn("de", F.lit(None).cast("double"))
    diag = (
        resid
        .agg(
            F.sum(F.col("e") * F.col("e")).alias("sse"),
            F.sum(F.col("de") * F.col("de")).alias("sdd"),
            F.skewness("e").alias("skew"),
            F.kurtosis("e").alias("kurt"),
            F.sum((F.col("label") - F.lit(0.0)) * F.col("label")).alias("syy"),
            F.avg("label").alias("ybar"),
        )
        .first()
    )
    sse = float(diag["sse"])
    tss = float(diag["syy"]) - n * float(diag["ybar"]) ** 2
    r2 = 1.0 - sse / tss if tss > 0 else None
    dof = n - k - 1
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
    f_stat = ((tss - sse) / k) / (sse / dof) if (dof > 0 and sse > 0 and k > 0) else None
    f_p = f_upper(f_stat, k, dof) if f_stat is not None else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1) if sse > 0 else None
    aic = -2 * llf + 2 * (k + 1) if llf is not None else None
    bic = -2 * llf + math.log(n) * (k + 1) if llf is not None else None
    skew = diag["skew"]
    kurt = diag["kurt"]
    jb = n / 6.0 * (skew**2 + kurt**2 / 4.0) if skew is not None and kurt is not None else None
    jb_p = chi2_upper(jb, 2) if jb is not None else None
    dw = float(diag["sdd"]) / sse if (diag["sdd"] is not None and sse > 0) else None
    t_crit = _t_quantile_975(dof)
    rows = []
    for term, est, se, tv, pv in coefficient_rows(model, xs):
        lo = est - t_crit * se if t_crit is not None else None
        hi = est + t_crit * se if t_crit is not None else None
        rows.append(
            (term, est, se, tv, pv, lo, hi, n, r2, adj, f_stat, f_p, llf, aic, bic,
             skew, kurt, jb, jb_p, dw)
        )
    schema = (
        "term string, estimate double, std_error double, t double, p_value double, "
        "ci_low double, ci_high double, n bigint, r2 double, adj_r2 double, f_stat double, "
        "f_p_value double, log_likelihood double, aic double, bic double, resid_skew double, "
        "resid_kurtosis double, jarque_bera double, jb_p_value double, durbin_watson double"
    )
    return spark.createDataFrame(rows, schema)


def _t_quantile_975(dof: int) -> float | None:
    """Upper 2.5% point of Student t by bisection on the two-sided p-value."""
    from bankpulse.functions.pvalues import t_two_sided

    if dof <= 0:
        return None
    lo, hi = 0.0, 1000.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided(mid, dof) > 0.05:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
