"""The daily weather table and the proxy model dataset against check SQL and hand-worked series."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldcast import jobs
from fieldcast.plans import dataset as ds
from fieldcast.plans import weather as wx
from tests.compare import assert_frames_match, spark_to_pandas
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_table_matches_sql(spark, folder):
    d = tables_dir(folder)
    got = spark_to_pandas(jobs.weather_table_from_feeds(spark, d))
    want = duck(d).execute(wx.WEATHER_TABLE_FROM_FEEDS_SQL).df()
    assert list(got.columns) == ["site_id", *wx.WEATHER_COLUMNS]
    # Means of tie values may round either way depending on summation order:
    # allow one unit in the last rounded place.
    assert_frames_match(got, want, ["site_id", "date"], rel=0, abs_tol=1.0001e-3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proxy_dataset_matches_sql(spark, folder):
    d = tables_dir(folder)
    got = spark_to_pandas(jobs.model_dataset_proxy(spark, d))
    want = duck(d).execute(ds.MODEL_DATASET_PROXY_SQL).df()
    assert list(got.columns) == ds.PROXY_COLUMNS
    assert_frames_match(got, want, ["site_id", "date"], rel=0, abs_tol=1.0001e-3)


def test_hand_worked_features(spark):
    """Six rows with the rain threshold on row 3 and the irrigation threshold on row 6."""
    rows = [(1, dt.date(2024, 5, 1), 60.0, 0.0, 0.2), (1, dt.date(2024, 5, 2), 62.0, None, 0.1),
            (1, dt.date(2024, 5, 3), None, 0.01, 0.01), (1, dt.date(2024, 5, 4), 68.0, 0.009, None),
            (1, dt.date(2024, 5, 5), 70.0, 0.5, 0.3), (1, dt.date(2024, 5, 6), 71.0, 0.0, 0.001)]
    gappy = [(2, r[1] + dt.timedelta(days=3 * i), *r[2:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows + gappy, "site_id long, date date, mean_temp_f double, precip_in double, et0_in double")
    df = df.withColumns({c: df["mean_temp_f"] * 0 + 1.0 for c in ["max_temp_f", "min_temp_f", "mean_humidity_pct", "avg_wind_mph", "max_wind_mph"]})
    w = wx.add_weather_features(df)
    p = ds.model_dataset_proxy(df)
    for site in (1, 2):
        wr = [r.asDict() for r in w.where(f"site_id = {site}").orderBy("date").collect()]
        pr = [r.asDict() for r in p.where(f"site_id = {site}").orderBy("date").collect()]
        assert [r["days_since_rain"] for r in wr] == [None, None, 0, 1, 0, 1]
        assert [round(r["temp_3day_avg_f"], 4) for r in wr] == [60, 61, 61, 65, 69, 69.6667]
        assert [round(r["precip_3day_sum_in"], 4) for r in wr] == [0, 0, 0.01, 0.019, 0.519, 0.509]
        assert [r["irrigation_amount"] for r in pr] == [0.2, 0.1, 0, 0, 0, 0.001]
        assert [r["days_since_rain"] for r in pr] == [1, 2, 0, 1, 0, 1]
        assert [r["previous_irrigation_amount"] for r in pr] == [0, 0.2, 0.1, 0, 0, 0]
        assert [r["days_since_irrigation"] for r in pr] == [0, 0, 1, 2, 3, 4]


def test_rain_on_the_first_row(spark):
    """Three days with a gap between them: counters go by rows, and the first row has rain and needs water."""
    days = [(7, dt.date(2024, 6, 1), 50.0, 0.2, 0.9), (7, dt.date(2024, 6, 9), None, None, None),
            (7, dt.date(2024, 6, 10), 54.0, 0.0, 0.4)]
    df = spark.createDataFrame(days, "site_id long, date date, mean_temp_f double, precip_in double, et0_in double")
    df = df.selectExpr("*", *(f"1D as {c}" for c in ("max_temp_f", "min_temp_f", "mean_humidity_pct", "avg_wind_mph", "max_wind_mph")))
    rows = ds.model_dataset_proxy(df).orderBy("date").collect()
    assert [r.irrigation_amount for r in rows] == [0.7, 0, 0.4]
    assert [r.days_since_rain for r in rows] == [0, 1, 2]
    assert [r.days_since_irrigation for r in rows] == [0, 1, 0]
    assert [r.temp_3day_avg_f for r in rows] == [50, 50, 52]
    assert [r.precip_3day_sum_in for r in rows] == [0.2, 0.2, 0.2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measured_dataset_matches_sql(spark, folder):
    d = tables_dir(folder)
    got = spark_to_pandas(jobs.model_dataset_measured(spark, d))
    want = duck(d).execute(ds.MODEL_DATASET_MEASURED_SQL).df()
    assert list(got.columns) == list(want.columns)
    key = ["site_id", "field_name", "date", "irrigation_amount", "notes", "irrigation_unit",
           "pivot_runtime_hours", "pivot_speed_pct", "previous_irrigation_amount"]
    assert_frames_match(got.fillna({"notes": "", "irrigation_unit": ""}), want.fillna({"notes": "", "irrigation_unit": ""}),
                        key, rel=0, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_to_daily_matches_sql(spark, folder):
    d = tables_dir(folder)
    got = spark_to_pandas(jobs.hourly_to_daily(spark, d))
    want = duck(d).execute(wx.HOURLY_TO_DAILY_SQL).df()
    assert_frames_match(got, want, ["site_id", "date"])
