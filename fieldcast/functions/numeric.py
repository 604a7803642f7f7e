"""Numeric column expressions: NaN handling, rounding and guarded division."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """Map NaN to NULL so comparisons and aggregates treat it as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half-to-even at ``places`` decimals.

    ``rint(x * 10^d) / 10^d`` rounds the scaled binary value to the nearest
    even integer, the same rule as NumPy's ``round``. Spark's ``round`` rounds
    half away from zero and ``bround`` rounds the decimal text, so both give
    different answers on ties.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in skip]


def round_doubles(df: DataFrame, places: int, exclude: Iterable[str] = ()) -> DataFrame:
    """Round every double column of ``df`` half-to-even, keeping column order."""
    cols = set(double_columns(df, exclude))
    return df.select([round_half_even(F.col(c), places).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is NULL or 0 (never an ANSI error)."""
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(num / den)


def exact_mean(c: Column, scale: int = 6) -> Column:
    """Mean of the non-NULL values, summed exactly and rounded once to a double.

    Readings with a few decimals often average exactly onto a rounding tie
    (24 one-decimal values give multiples of 1/240). A floating-point sum
    lands on either side of the tie depending on summation order, and so on
    partitioning; summing in decimal makes the mean independent of both. Values
    are taken at ``scale`` decimals.
    """
    return F.avg(c.cast(f"decimal(24,{scale})")).cast("double")
