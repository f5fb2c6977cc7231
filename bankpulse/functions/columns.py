"""Column expressions shared by the analyses.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue model of a customer month: interest earned on the average balance
# (annual rate 2.64%, one month of it), 22 cents of interchange per swipe and
# 5 basis points of swipe volume. A month at or above 5 dollars is "target".
INTEREST_RATE = 0.0264
SWIPE_FEE = 0.22
SWIPE_VOLUME_RATE = 0.0005
TARGET_REVENUE = 5.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_ts(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col_(c), "month")


def year_start(c) -> Column:
    return F.trunc(col_(c), "year")


def months_crossed(start, end) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    Jan 31 to Feb 1 is 1, unlike ``months_between``.
    """
    s, e = col_(start), col_(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def seeded_hash(seed, key) -> Column:
    """Reproducible sampling key: md5 hex of ``seed:key``.

    The order it induces depends only on the values, never on partitioning.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), col_(key).cast("string")))


def identity(*cols) -> Column:
    """First non-null of several ids (user, device, anonymous visitor)."""
    return F.coalesce(*[col_(c) for c in cols])


def monthly_revenue(avg_balance, swipes, swipe_amount) -> Column:
    """Revenue of one customer month from its mean balance and swipe totals."""
    return (
        col_(avg_balance).cast("double") * INTEREST_RATE / 12
        + col_(swipes).cast("double") * SWIPE_FEE
        + col_(swipe_amount).cast("double") * SWIPE_VOLUME_RATE
    )


def pct(num, den) -> Column:
    """100 * num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double") * 100.0, col_(den).cast("double"))


def ratio(num, den) -> Column:
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def not_true(c) -> Column:
    """True for false and NULL, the meaning of ``x IS NOT TRUE``."""
    return ~F.coalesce(col_(c), F.lit(False))


def is_true(c) -> Column:
    return F.coalesce(col_(c), F.lit(False))


def strip_prefix(c, prefix: str) -> Column:
    """Remove an exact leading text, never a set of characters."""
    c = col_(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
