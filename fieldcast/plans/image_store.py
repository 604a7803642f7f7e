"""An image dataset in one folder that several runs write to.

Every run writes its images, manifest and counts to a new ``run=<id>/`` folder
and is recorded in ``runs/`` once all of them are complete. A run may start the
dataset afresh: readers then no longer see what was written before it. Nothing
is deleted, so a run that fails, or readers still at work, lose nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.plans.crops import MANIFEST_COLUMNS, split_counts, write_image_dataset
from fieldcast.sources.files import read_csv_text, write_csv
from fieldcast.sources.tables import read_written

RUNS_SCHEMA = "run string, afresh boolean, finished_at timestamp"


def add_run(dataset: DataFrame, classes: DataFrame, split_rows: DataFrame, folder: str, clear: bool = False) -> None:
    """Write prepared images (see :func:`fieldcast.plans.crops.image_dataset`) as a run of the dataset in ``folder``.

    With ``clear`` the dataset consists of this run alone from then on;
    otherwise it replaces images of the same output path and adds the others.
    """
    spark, run = dataset.sparkSession, uuid.uuid4().hex
    out = write_image_dataset(dataset, f"{folder}/run={run}")
    manifest = read_csv_text(spark, out["manifest"], MANIFEST_COLUMNS)
    write_csv(split_counts(classes, split_rows, manifest), f"{folder}/run={run}/counts")
    (spark.range(1).select(F.lit(run).alias("run"), F.lit(clear).alias("afresh"), F.current_timestamp().alias("finished_at"))
     .write.mode("append").parquet(f"{folder}/runs"))


def _current(spark: SparkSession, folder: str) -> tuple[list[str], DataFrame]:
    """The runs that make up the dataset, and the newest manifest row of each output path with its run."""
    runs = read_written(spark, f"{folder}/runs", RUNS_SCHEMA)
    afresh = runs.where("afresh").agg(F.max("finished_at")).first()[0]
    if afresh:
        runs = runs.where(F.col("finished_at") >= F.lit(afresh))
    names = [r.run for r in runs.select("run").collect()]
    if not names:
        raise FileNotFoundError(f"no finished run of an image dataset in {folder}")
    rows = (read_csv_text(spark, [f"{folder}/run={name}/manifest" for name in names], MANIFEST_COLUMNS)
            .select("*", _run_of_file()).join(runs, "run"))
    newest = Window.partitionBy("output_path").orderBy(F.desc("finished_at"), F.desc("run"))
    return names, rows.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age", "finished_at")


def _run_of_file() -> F.Column:
    return F.regexp_extract("_metadata.file_path", "/run(?:=|%3D)([0-9a-f]{32})/", 1).alias("run")


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the images that the dataset in ``folder`` consists of now."""
    _, rows = _current(spark, folder)
    return rows.select("source_path", "split", "class_name", "output_path",
                       *[F.col(c).cast("int").alias(c) for c in MANIFEST_COLUMNS[4:]])


def current_images(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's images now: output path, split, class, size, channels and pixels."""
    names, rows = _current(spark, folder)
    images = spark.read.option("recursiveFileLookup", "true").parquet(*[f"{folder}/run={name}/images/status=ok" for name in names])
    return (images.select("output_path", "height", "width", "channels", "pixels", _run_of_file())
            .join(rows.select("run", "output_path", "split", "class_name"), ["run", "output_path"]).drop("run"))
