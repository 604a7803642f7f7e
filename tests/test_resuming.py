"""A second run of a job on the same folder does only what is missing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.plans import crops, image_store
from tests.compare import assert_frames_match, spark_to_pandas
from tests.conftest import tables_dir


def test_weather_is_fetched_once(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/payloads"

    def fetch(request: dict) -> tuple[int, str]:
        return 200, '{"daily": {}}'

    assert jobs.weather_fetch(spark, d, folder, fetch).count() > 0
    assert jobs.weather_fetch(spark, d, folder, fetch).count() == 0


def test_a_stopped_fetch_keeps_its_answers(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/payloads"
    planned = jobs.weather_fetch_plan(spark, d).orderBy("site_id").collect()
    stop = f"{scratch}/stop"
    open(stop, "w").close()

    def fetch(request: dict) -> tuple[int, str]:
        if os.path.exists(stop) and request["latitude"] == planned[-1].latitude:
            raise SystemExit("stopped for the test")
        return 200, '{"daily": {}}'

    with pytest.raises(Exception):
        jobs.weather_fetch(spark, d, folder, fetch, wave=1)
    stored = spark.read.parquet(folder).count()
    assert 0 < stored < len(planned)
    os.remove(stop)
    assert jobs.weather_fetch(spark, d, folder, fetch, wave=1).count() == len(planned) - stored
    assert spark.read.parquet(folder).count() == len(planned)


def test_image_dataset_starts_afresh_on_request(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/images"
    files, picked, split = jobs._class_split(spark, d)
    first = {r.output_path for r in jobs.image_dataset(spark, d, folder).collect()}
    few = split.where("split = 'val'")
    broken = crops.image_dataset(files, few).withColumn("error", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        image_store.add_run(broken, picked, few, folder, clear=True)
    assert {r.output_path for r in image_store.current_images(spark, folder).collect()} == first
    image_store.add_run(crops.image_dataset(files, few), picked, few, folder)
    assert {r.output_path for r in image_store.current_images(spark, folder).collect()} == first
    image_store.add_run(crops.image_dataset(files, few), picked, few, folder, clear=True)
    left = image_store.current_images(spark, folder).collect()
    assert {r.output_path for r in left} == {p for p in first if p.startswith("val/")} and len(left[0].pixels) == 160 * 160 * 3


def test_failed_downloads_are_tried_again(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/photos"

    def fetch(url: str) -> bytes:
        if sum(url.encode()) % 3 == 0:
            raise OSError("unreachable")
        return url.encode()

    first = jobs.image_download(spark, d, folder, fetch)
    failed = first.where("status = 'failed'").count()
    assert 0 < failed < first.count()
    second = jobs.image_download(spark, d, folder, str.encode)
    assert second.count() == second.where("status = 'ok'").count() == failed


def test_vectors_are_computed_once(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/vectors"
    first = spark_to_pandas(jobs.embed_images(spark, d, folder))
    second = spark_to_pandas(jobs.embed_images(spark, d, folder))
    assert len(first) > 0 and sorted(first.computed_at) == sorted(second.computed_at)


def test_stream_goes_on_from_its_state(spark, scratch):
    d, folder = tables_dir("sf0.001"), f"{scratch}/state"
    first = jobs.daily_weather_current(spark, d, folder)
    files = sorted(first.inputFiles())
    again = jobs.daily_weather_current(spark, d, folder)
    assert files and sorted(again.inputFiles()) == files
    assert_frames_match(spark_to_pandas(again), spark_to_pandas(first), ["site_id", "date"])
