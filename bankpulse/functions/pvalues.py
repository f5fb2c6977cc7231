"""p-values for test statistics, as vectorized pandas UDFs.

Spark SQL has no error function or incomplete beta function, so the last step
of each test (statistic to p-value) runs in Python. It is applied only to
already aggregated rows (one per test), never to fact rows.

* Student t, two-sided:  p = I_{df/(df+t^2)}(df/2, 1/2)
* F upper tail:          p = I_{d2/(d2+d1 F)}(d2/2, d1/2)
* chi-square, 1 df:      p = erfc(sqrt(chi2 / 2))
* chi-square, k df:      regularized upper incomplete gamma Q(k/2, chi2/2)
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the tasks, so executors need no installed copy
# of the library to evaluate the p-value UDFs.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

_EPS = 1e-15
_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def gammainc_upper_regularized(s: float, x: float) -> float:
    """Q(s, x) = Gamma(s, x) / Gamma(s)."""
    if x <= 0.0:
        return 1.0
    if x < s + 1.0:
        term = total = 1.0 / s
        k = s
        for _ in range(1000):
            k += 1.0
            term *= x / k
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + s * math.log(x) - math.lgamma(s))
    b = x + 1.0 - s
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(-x + s * math.log(x) - math.lgamma(s)) * h


def t_two_sided(t: float, df: float) -> float | None:
    if t is None or df is None or not np.isfinite(t) or df <= 0:
        return None
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float, d1: float, d2: float) -> float | None:
    if f is None or not np.isfinite(f) or d1 <= 0 or d2 <= 0 or f < 0:
        return None
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x: float, k: float = 1.0) -> float | None:
    if x is None or not np.isfinite(x) or x < 0 or k <= 0:
        return None
    if k == 1.0:
        return math.erfc(math.sqrt(x / 2.0))
    return gammainc_upper_regularized(k / 2.0, x / 2.0)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(t_two_sided, t, df)


@pandas_udf(DoubleType())
def _chi2_p_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _apply(chi2_upper, x, k)


def _double(c) -> Column:
    if isinstance(c, (int, float)):
        c = F.lit(float(c))
    elif isinstance(c, str):
        c = F.col(c)
    return c.cast("double")


def t_pvalue(t, df) -> Column:
    """Two-sided Student t p-value column; NULL when t or df is NULL."""
    return _t_p_udf(_double(t), _double(df))


def chi2_pvalue(x, k=1) -> Column:
    """Upper-tail chi-square p-value column with k degrees of freedom."""
    return _chi2_p_udf(_double(x), _double(k))
