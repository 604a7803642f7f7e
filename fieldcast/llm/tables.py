"""Intermediate tables in the shared work folder, and names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and columns such as ``monotonically_increasing_id`` keep
    the values they were written with.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], number: str, name: str) -> DataFrame:
    """Store ``df`` with a long column that increases in the order of the ``order`` columns.

    The rows are range-partitioned, so no task sorts them all. Numbers are
    unique and keep the order, but leave gaps between partitions.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn(number, F.monotonically_increasing_id()), name)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
