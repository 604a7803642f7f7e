"""Keeping the newest version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(order_by: Sequence[str]) -> Column:
    if len(order_by) == 1:
        return F.col(order_by[0])
    return F.struct(*[F.col(c) for c in order_by])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   count_versions: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    Written as a hash aggregate rather than a ranking window: it combines
    map-side, so exact copies and older revisions are dropped before the
    shuffle and a key with many copies never lands whole in one task. Each
    value column is taken with its own ``max_by`` on a single primitive
    ordering column, which keeps the aggregation buffer fixed-width so Spark
    can use the hash-based (not the sort-based) aggregate. Rows tied on every
    ``order_by`` column must be identical copies, which makes the per-column
    picks consistent.

    ``count_versions`` adds the number of distinct ``order_by[0]`` values seen
    for the key (for example, distinct fetch times).
    """
    values = [c for c in df.columns if c not in keys]
    order = _order_key(order_by)
    aggs = [F.max_by(F.col(c), order).alias(c) if c not in order_by or len(order_by) > 1
            else F.max(F.col(c)).alias(c) for c in values]
    if count_versions:
        aggs.append(F.count_distinct(F.col(order_by[0])).cast("int").alias(count_versions))
    return df.groupBy(*keys).agg(*aggs).select(*keys, *values, *([count_versions] if count_versions else []))
