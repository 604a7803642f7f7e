"""Reading the input tables of a data folder, and what earlier runs of a job wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning pushed into the scan, so callers
    should select only what they need and let Catalyst prune the rest.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows that earlier runs wrote to ``path``; none where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
