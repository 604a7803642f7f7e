"""Folders of headed CSV files from tools outside the cluster, loaded by column name with bad lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcast.plans.weather import DAILY_RENAMES
from fieldcast.session import materialize

WEATHER_FIELDS = "date date, " + ", ".join(f"{c} double" for c in DAILY_RENAMES.values())
LOG_FIELDS = ("date date, field_name string, irrigation_amount double, irrigation_unit string, pivot_runtime_hours double, "
              "pivot_speed_pct double, notes string, entered_at timestamp")
#: A comma with an even number of quotes up to the line's end: one between fields.
COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
PROBLEMS = {T.DateType: "bad_date", T.TimestampType: "bad_time", T.DoubleType: "bad_number"}


def _fields(line: Column) -> Column:
    """The fields of a CSV line without their quotes."""
    return F.transform(F.split(line, COMMA, -1), lambda x: F.replace(F.regexp_replace(F.trim(x), '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))


def _parsed(text: Column, kind: T.DataType) -> Column:
    """The typed value, NULL where the text isn't one; numbers must be finite and dates complete."""
    if isinstance(kind, T.DoubleType):
        number = text.try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    return text.try_cast(kind)


def read_feed(spark: SparkSession, folder: str, fields: str, required: list[str]) -> DataFrame:
    """Every line below the headers of a folder's CSV files: ``file``, the typed fields, ``problem`` and ``raw_line``.

    Each file's own header says where its columns are; absent ones are NULL, others are
    left out. ValueError names the files without a required column. A line whose
    number of fields differs from its header's has the problem 'field_count', one with
    an unreadable value 'bad_number', 'bad_date' or 'bad_time'. Such lines come back whole
    in ``raw_line``, with NULL fields. A record is one line; quotes protect commas.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv").select(
        F.regexp_extract("_metadata.file_name", r"^(.*)\.csv$", 1).alias("file"), "_metadata.file_path", "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"), "value")
    # A file's first line has the smallest number of its first block.
    headers = materialize(lines.where("file_block_start = 0").groupBy("file_path").agg(
        F.min("number").alias("header_number"), F.min_by("value", "number").alias("header"))
        .withColumn("names", F.transform(_fields(F.regexp_replace("header", "^﻿", "")), F.lower)))
    lacking = headers.where(~F.forall(F.array(*map(F.lit, required)), lambda c: F.array_contains("names", c))).select("file_path").limit(5).collect()
    if lacking:
        raise ValueError(f"no column {' or '.join(required)} in {', '.join(r.file_path for r in lacking)}")

    schema = T._parse_datatype_string(fields)
    rows = lines.join(headers, "file_path").where("number > header_number or file_block_start > 0").withColumn("fields", _fields(F.col("value")))
    texts = {f.name: F.nullif(F.get("fields", F.array_position("names", f.name).cast("int") - 1), F.lit("")) for f in schema}
    texts = {name: F.when(F.array_contains("names", name), text) for name, text in texts.items()}
    problem = F.when(F.size("fields") != F.size("names"), "field_count")
    for kind, name in PROBLEMS.items():
        for f in schema:
            if isinstance(f.dataType, kind):
                problem = problem.when(texts[f.name].isNotNull() & _parsed(texts[f.name], f.dataType).isNull(), name)
    rows = rows.withColumn("problem", problem)
    good = F.col("problem").isNull()
    return rows.select("file", *(F.when(good, _parsed(texts[f.name], f.dataType)).alias(f.name) for f in schema), "problem",
                       F.when(~good, F.col("value")).alias("raw_line"))


def load_weather_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather of one CSV file per site, named after the site's id."""
    rows = read_feed(spark, folder, WEATHER_FIELDS, ["date"])
    return rows.select(F.col("file").cast("bigint").alias("site_id"), *rows.columns[1:])


def load_irrigation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Irrigation log entries of one CSV file per site, named after the site's id."""
    rows = read_feed(spark, folder, LOG_FIELDS, ["date", "irrigation_amount"])
    return rows.select(F.col("file").cast("bigint").alias("site_id"), *rows.columns[1:])


def with_quarantine(loaded: DataFrame, path: str) -> DataFrame:
    """The loaded rows, once those with a problem have been written to ``path`` for repair."""
    loaded = materialize(loaded)
    loaded.where("problem is not null").select("site_id", "problem", "raw_line").write.parquet(path)
    return loaded
