"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fieldcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so shuffle partitions coalesce at run time and skewed joins
    split; the session time zone is UTC so timestamps print the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only on a local master with nothing configured is a
    fresh folder created, so that single-machine runs work out of the box.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    path = tempfile.mkdtemp(prefix="fieldcast-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and continue from the files.

    Used for intermediate results that later steps read several times: no
    executor memory stays pinned, and the lineage is cut, so a lost executor
    costs a re-read of checkpoint files rather than a recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python stages that run within the block get at most ``rows`` rows in one Arrow batch.

    For jobs whose rows are large, such as images: a Python worker holds two or
    three copies of a batch. The session's own setting holds again afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one job run."""
    base = work_dir(spark)
    return f"{base}/fieldcast-out/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on a local master can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path



def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs with Python stages (``mapInPandas``, ``applyInPandas``, pandas UDFs)
    unpickle functions of this package on the executors. Where the package is
    not installed there, a zip of it is added with ``addPyFile``, which copies
    it to every executor as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty("fieldcast.shipped") == "1" or getattr(sc, "_fieldcast_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="fieldcast-py-")
    archive = shutil.make_archive(os.path.join(target, "fieldcast"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="fieldcast")
    sc.addPyFile(archive)
    sc._fieldcast_shipped = True
