"""Exact-size random splits that repeat under any partitioning.

Each row gets a seeded hash of its key (see :mod:`fieldcast.functions.hashing`)
and is ranked by (hash, key). A global ``row_number`` would run in one task,
so ranks are built from bucket offsets instead: rows are bucketed by the top
bits of the hash, rows per bucket are counted (a small aggregate), cumulative
offsets are joined back, and rows are numbered within their bucket only.
Membership depends only on the seed and the keys, never on row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.hashing import seeded_hash

#: Hash ranges that are sorted on their own, so up to so many tasks can rank. Ranks don't depend on it.
RANK_BUCKETS = 1 << 16


def exact_rank(df: DataFrame, hash_col: str, tiebreak: Sequence[str], groups: Sequence[str] = (),
               buckets: int = RANK_BUCKETS, rank_col: str = "_rank", size_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based rank by (hash, tiebreak) within ``groups``.

    ``hash_col`` must be a bigint in [0, 2^32). With ``size_col`` the group's
    row count is added as well. Only one bucket's rows are ever sorted
    together, and the offsets table has one row per (group, bucket).
    """
    shift = 32 - int(math.log2(buckets))
    b = df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift) if buckets > 1 else F.lit(0))
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wg = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = counts.select(
        *groups, "_bucket",
        (F.sum("_n").over(wg.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        *([F.sum("_n").over(Window.partitionBy(*groups)).alias(size_col)] if size_col else []))
    offsets = offsets.fillna(0, subset=["_off"])
    wb = Window.partitionBy(*groups, "_bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tiebreak])
    ranked = b.join(offsets, [*groups, "_bucket"]).withColumn(
        rank_col, (F.col("_off") + F.row_number().over(wb)).cast("long"))
    return ranked.drop("_bucket", "_off")


def holdout_split(df: DataFrame, keys: Sequence[str], test_frac: float = 0.25, seed: int = 42,
                  groups: Sequence[str] = (), buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``split``: exactly ceil(test_frac * n) 'test' rows per group, the rest 'train'."""
    h = seeded_hash(seed, list(keys), salt="holdout")
    ranked = exact_rank(df.withColumn("_h", h), "_h", keys, groups, buckets, "_rank", "_n")
    n_test = F.ceil(F.col("_n").cast("double") * F.lit(float(test_frac)))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
            .drop("_h", "_rank", "_n"))


def kfold_assign(df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = 42,
                 groups: Sequence[str] = (), buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``fold`` in 0..k-1: folds 0..(n mod k)-1 get floor(n/k)+1 rows, others floor(n/k)."""
    h = seeded_hash(seed, list(keys), salt="kfold")
    ranked = exact_rank(df.withColumn("_h", h), "_h", keys, groups, buckets, "_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_h", "_rank")


def local_rank(keys: Sequence[str], groups: Sequence[str], seed: int, salt: str) -> Column:
    """Rank by seeded hash within small groups (for example, one site's rows)."""
    w = Window.partitionBy(*groups).orderBy(seeded_hash(seed, list(keys), salt=salt), *[F.col(c) for c in keys])
    return F.row_number().over(w)
