"""Seeded, partition-independent pseudo-random numbers.

Spark's ``rand`` depends on partitioning, so a rerun on a different cluster
would give a different split. These hashes depend only on the seed and the row
key: the first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned
32-bit integer. DuckDB computes the same value, which keeps oracles simple.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(cols: Sequence[Column | str]) -> Column:
    """Stable text form of a composite key (NULL parts become an empty field)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("|", *parts)


def seeded_hash(seed: int | str, cols: Sequence[Column | str], salt: str = "") -> Column:
    """Unsigned 32-bit hash of (seed, salt, key) as a bigint in [0, 2^32)."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    digest = F.md5(F.concat(F.lit(prefix), key_text(cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, cols: Sequence[Column | str], salt: str = "") -> Column:
    """A double in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, cols, salt).cast("double") / F.lit(4294967296.0)


def seeded_integer(seed: int | str, cols: Sequence[Column | str], low: int, high: int,
                   salt: str = "") -> Column:
    """A uniform integer in [low, high], both bounds inclusive.

    Uses the full 128-bit digest folded to 60 bits so the modulo bias is far
    below any test's resolution.
    """
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    digest = F.md5(F.concat(F.lit(prefix), key_text(cols)))
    big = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    span = high - low + 1
    return (F.lit(low) + F.pmod(big, F.lit(span))).cast("int")
