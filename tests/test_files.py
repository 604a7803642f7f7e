"""CSV and JSON files: export round trip, required columns, optional logs."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldcast import jobs
from fieldcast.plans import dataset as ds
from fieldcast.sources import files
from tests.conftest import tables_dir


def test_export_reads_back_to_same_values(spark):
    d = tables_dir("sf0.01")
    text = jobs.model_dataset_export(spark, d)
    assert text.columns == ds.PROXY_COLUMNS
    data = {(r.site_id, r.date): r for r in jobs.proxy_dataset(spark, d).collect()}
    rows = text.collect()
    assert len(rows) == len(data)
    for r in rows[:300]:
        want = data[(int(r.site_id), dt.date.fromisoformat(r.date))]
        for c in ("irrigation_amount", "mean_humidity_pct", "temp_3day_avg_f"):
            assert (r[c] is None and want[c] is None) or float(r[c]) == want[c]


def test_weather_and_log_csv_loading(spark, scratch):
    # Made-up rows for the test.
    spark.createDataFrame([("2024-05-01", 0.2, 0.0), ("2024-05-02", 0.1, None)],
                          "date string, et0_in double, precip_in double").coalesce(1) \
        .write.option("header", "true").csv(f"{scratch}/weather")
    w = files.read_weather_csv(spark, f"{scratch}/weather")
    assert dict(w.dtypes)["date"] == "date" and w.count() == 2
    with pytest.raises(FileNotFoundError):
        files.read_weather_csv(spark, f"{scratch}/missing")
    assert files.read_irrigation_csv_if_present(spark, f"{scratch}/no_log") is None
    spark.createDataFrame([("2024-05-01", "1.5")], "date string, amount string").coalesce(1) \
        .write.option("header", "true").csv(f"{scratch}/bad_log")
    with pytest.raises(ValueError, match="irrigation_amount"):
        files.read_irrigation_csv_if_present(spark, f"{scratch}/bad_log")


def test_metadata_json_round_trip(spark):
    meta = jobs.dataset_metadata(spark, tables_dir("sf0.01")).orderBy("site_id").collect()
    assert meta and all(r.target_col == "irrigation_amount" and r.using_proxy_target for r in meta)
    assert all(r.feature_cols == ds.FEATURE_COLUMNS for r in meta)
