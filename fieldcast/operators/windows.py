"""Order-dependent per-series features: trailing windows and recency counters.

Every frame counts rows, not calendar days: a missing date does not shorten a
window. All features of one series share one window spec, so Spark plans them
as a single exchange and a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order_by: Sequence[str | Column]) -> WindowSpec:
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and up to ``n - 1`` earlier rows."""
    return w.rowsBetween(1 - n, 0)


def rolling_mean(c: Column, w: WindowSpec, n: int) -> Column:
    """Mean of the non-NULL values over the trailing ``n`` rows (NULL if none)."""
    return F.avg(c).over(trailing(w, n))


def rolling_sum(c: Column, w: WindowSpec, n: int) -> Column:
    """Sum of the non-NULL values over the trailing ``n`` rows (NULL if none)."""
    return F.sum(c).over(trailing(w, n))


def rows_since(event: Column, w: WindowSpec, before_first: str = "count") -> Column:
    """Rows since the latest row where ``event`` is true (0 on such a row).

    ``before_first='null'`` gives NULL before the first event; ``'count'``
    counts 1, 2, 3... from the start of the series, as if an event had
    happened just before the first row. A NULL event counts as false.
    """
    rn = F.row_number().over(w)
    last_hit = F.max(F.when(F.coalesce(event, F.lit(False)), rn)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    if before_first == "null":
        return (rn - last_hit).cast("int")
    return (rn - F.coalesce(last_hit, F.lit(0))).cast("int")


def previous_value(c: Column, w: WindowSpec, default: float = 0.0) -> Column:
    """The previous row's value; ``default`` on the first row or when it is NULL."""
    return F.coalesce(F.lag(c, 1).over(w), F.lit(default))
