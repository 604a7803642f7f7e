"""Headed CSV and JSON record files: writing, reading back and checking."""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcast.session import local_path


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and root of a folder that all executors reach, created where it is missing.

    ``path`` is local or mounted, or a URI that Arrow opens, such as HDFS or S3.
    """
    if "://" in path and not path.startswith("file:"):
        filesystem, root = fs.FileSystem.from_uri(path)
    else:
        filesystem, root = fs.LocalFileSystem(), local_path(path)
    filesystem.create_dir(root, recursive=True)
    return filesystem, root


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write headed CSV files (one header line per file), dates as yyyy-MM-dd.

    NULL becomes an empty field; doubles are written in a form that parses back
    to the same value. Column order is the DataFrame's.
    """
    (df.write.mode(mode)
     .option("header", "true")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("nullValue", "")
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str | list[str], columns: Sequence[str]) -> DataFrame:
    """Read headed CSV files of one or more folders back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.option("header", "true").option("enforceSchema", "false").schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = (),
             schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV, failing clearly when a required column is absent."""
    reader = spark.read.option("header", "true")
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path} must contain column(s) {', '.join(missing)}")
    return df


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back with a declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_weather_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed daily weather CSV; it must exist and have a ``date`` column (parsed as a date)."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"weather file not found: {path}")
    df = read_csv(spark, path, ["date"], schema)
    return df.withColumn("date", F.to_date(F.col("date")))


def read_irrigation_csv_if_present(spark: SparkSession, path: str,
                                   schema: T.StructType | None = None) -> DataFrame | None:
    """A headed irrigation log CSV, or None when there is no file (no log means the proxy target).

    When present it must have ``date`` and ``irrigation_amount`` columns.
    """
    if not _exists(spark, path):
        return None
    df = read_csv(spark, path, ["date", "irrigation_amount"], schema)
    return df.withColumns({"date": F.to_date(F.col("date")),
                           "irrigation_amount": F.col("irrigation_amount").cast("double")})
