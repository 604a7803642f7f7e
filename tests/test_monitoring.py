"""Gap filling, anomalies, drift, forecasts, the backtest and the label review: small made-up series and laws."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.operators import linear as lin
from fieldcast.plans import label_review
from fieldcast.plans import modelling as mdl
from fieldcast.plans.backtest import walk_forward
from fieldcast.plans.weather import DAILY_MEASURES
from tests.conftest import tables_dir

DAILY = "site_id long, farm_id long, date date, " + ", ".join(f"{c} double" for c in DAILY_MEASURES) + ", fetched_at timestamp"
PAYLOADS = "payload_id long, site_id long, requested_start date, requested_end date, fetched_at timestamp, http_status int, body string"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour)


def feed(spark, rows: list[tuple]):
    """(site, day number, six measures, fetch hour) as rows of the daily feed."""
    return spark.createDataFrame([(site, 1, day(n), *map(lambda v: None if v is None else float(v), values), at(hour))
                                  for site, n, values, hour in rows], DAILY)


def payload(number: int, values: dict[int, float | None], hour: int, status: int = 200) -> tuple:
    """An archive answer for site 1 whose six measures all have the day's value."""
    body = {"daily": {"time": [str(day(n)) for n in values], **{c: list(values.values()) for c in DAILY_MEASURES}},
            "hourly": {"time": [], "relative_humidity_2m": [], "wind_speed_10m": []}}
    return number, 1, day(0), day(9), at(hour), status, json.dumps(body)


def test_forecast_equals_the_saved_model_on_the_added_row(spark, scratch):
    weather = jobs._weather(spark, tables_dir("sf0.01")).cache()
    path = f"{scratch}/model"
    mdl.linear_irrigation_model(jobs.ds.model_dataset_proxy(weather), save_path=path)
    got = {r.site_id: r for r in jobs.irrigation_forecast(spark, tables_dir("sf0.01"), path).collect()}
    series = weather.toPandas().sort_values("date")
    model = lin.load_model(path)
    for site, own in series.groupby("site_id"):
        last, row = own.iloc[-1], got[site]
        assert (row.base_date, row.forecast_date) == (last.date, last.date + dt.timedelta(days=1))
        assert row.temp_3day_avg_f == pytest.approx(np.nanmean([*own.mean_temp_f.iloc[-2:], last.mean_temp_f]), abs=1e-4)
        one = spark.createDataFrame([tuple(float(row[c]) for c in mdl.WEATHER_FEATURES)], ", ".join(f"{c} double" for c in mdl.WEATHER_FEATURES))
        assert row.forecast_need_in == pytest.approx(lin.predict_clipped(model, one).first().predicted_irrigation, rel=1e-9)


def test_backtest_equals_direct_fits(spark):
    data = jobs.proxy_dataset(spark, tables_dir("sf0.01")).cache()
    got = {r.test_year: r for r in walk_forward(data).collect()}
    rows = mdl.model_rows(data, mdl.WEATHER_FEATURES).toPandas()
    rows["year"] = [d.year for d in rows.date]
    assert sorted(got) == sorted(rows.year.unique())[1:]
    for year, r in got.items():
        train, test = rows[rows.year < year], rows[rows.year == year]
        x = np.column_stack((np.ones(len(train)), train[mdl.WEATHER_FEATURES]))
        weights = np.linalg.lstsq(x, train.irrigation_amount, rcond=None)[0]
        error = np.maximum(np.column_stack((np.ones(len(test)), test[mdl.WEATHER_FEATURES])) @ weights, 0) - test.irrigation_amount
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert r.mae == pytest.approx(np.abs(error).mean(), rel=1e-8) and r.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-8)
        assert r.r2 == pytest.approx(1 - (error ** 2).mean() / test.irrigation_amount.var(ddof=0), rel=1e-7)
    first = min(got)
    earlier = walk_forward(data.where(F.year("date") <= first)).collect()
    assert len(earlier) == 1 and earlier[0].mae == pytest.approx(got[first].mae, rel=1e-12)


def test_a_photo_does_not_vouch_for_its_label(spark):
    random = np.random.default_rng(5)
    label = np.arange(200) % 2
    vectors = random.normal(size=(200, 4)) + 3 * label[:, None]
    wrong = [3, 50, 117]
    vocabulary = spark.createDataFrame([(0, "alfalfa"), (1, "garbanzo")], "class_index int, class_name string")
    rows = [(f"p{i}", v.tolist(), int(1 - y if i in wrong else y)) for i, (v, y) in enumerate(zip(vectors, label))]
    examples = spark.createDataFrame(rows, "path string, embedding array<float>, label int")
    got = {r.image: r for r in label_review.doubtful_labels(examples, vocabulary).collect()}
    assert len(got) == 200 and {f"p{i}" for i in wrong} <= {i for i, r in got.items() if r.doubtful}
    assert all((r.label_probability <= 0.5) if r.doubtful else (r.label_probability >= 0.5) for r in got.values())
    again = label_review.doubtful_labels(examples.repartition(7), vocabulary).collect()
    assert all(r.label_probability == pytest.approx(got[r.image].label_probability, abs=1e-6) for r in again)
    # A label changes nothing about its own photo's score, only about others'.
    turned = spark.createDataFrame([(p, v, 1 - y if p == "p8" else y) for p, v, y in rows], examples.schema)
    other = next(r for r in label_review.doubtful_labels(turned, vocabulary).collect() if r.image == "p8")
    assert other.label_probability == pytest.approx(1 - got["p8"].label_probability, abs=1e-6)
