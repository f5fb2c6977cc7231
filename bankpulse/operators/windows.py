"""Window building blocks over per-entity time series.

All frames are ROWS frames partitioned by the entity key, so each window is
evaluated inside one entity's rows after a single shuffle on that key.
Snapshot tables may miss days; a row frame then spans more than N days, which
is the intended meaning ("the last N snapshots").
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _spec(partition, order):
    partition = [partition] if isinstance(partition, (str, Column)) else list(partition or [])
    order = [order] if isinstance(order, (str, Column)) else list(order)
    w = Window.partitionBy(*partition) if partition else Window
    return w.orderBy(*order)


def rolling_sum(col, partition, order, n: int) -> Column:
    """Sum over the current row and the n - 1 rows before it."""
    return F.sum(col).over(_spec(partition, order).rowsBetween(1 - n, 0))


def running_sum(col, partition, order) -> Column:
    """Sum from the first row through the current one."""
    return F.sum(col).over(_spec(partition, order).rowsBetween(Window.unboundedPreceding, 0))


def prior_max(col, partition, order, n: int) -> Column:
    """Maximum of the n rows before the current one, current excluded."""
    return F.max(col).over(_spec(partition, order).rowsBetween(-n, -1))


def previous(col, partition, order, default=None) -> Column:
    """The previous row's value."""
    return F.lag(col, 1, default).over(_spec(partition, order))


def forward_fill(col, partition, order) -> Column:
    """Last non-null value on or before the current row."""
    return F.last(col, ignorenulls=True).over(
        _spec(partition, order).rowsBetween(Window.unboundedPreceding, 0)
    )
