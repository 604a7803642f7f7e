"""The data-parallel neural regression: gradients, learning curve and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.operators import mlp
from fieldcast.plans import modelling as mdl
from tests.compare import spark_to_pandas
from tests.conftest import tables_dir


def test_backprop_matches_finite_differences():
    rng = np.random.default_rng(1)
    p, h = 3, 4
    x, y = rng.normal(size=(16, p)), rng.normal(size=16)
    theta = rng.normal(size=p * h + 2 * h + 1)

    def loss(th):
        return np.mean(np.abs(mlp._forward(x, *mlp._unflat(th, p, h))[2] - y))

    grad = mlp.error_gradient(x, y, theta, h) / len(y)
    eps = 1e-6
    num = np.array([(loss(theta + eps * e) - loss(theta - eps * e)) / (2 * eps) for e in np.eye(len(theta))])
    assert np.allclose(grad, num, atol=1e-5)


@pytest.fixture(scope="module")
def data(spark):
    return jobs.proxy_dataset(spark, tables_dir("sf0.01")).persist()


def test_mlp_laws(spark, data, scratch):
    split = mdl.holdout(data).persist()
    preds, model = mdl.mlp_irrigation_model(data, epochs=30, split_rows=split)
    got = spark_to_pandas(preds)
    n = split.count()
    assert len(got) == math.ceil(0.25 * n)
    train = spark_to_pandas(split.where(F.col("split") == "train"))
    assert not set(zip(got.site_id, got.date)) & set(zip(train.site_id, train.date))
    baseline = np.mean(np.abs(train.irrigation_amount.mean() - got.actual_irrigation))
    assert np.mean(np.abs(got.error)) < baseline
    assert [e for e, *_ in model.history] == list(range(1, 31))
    assert all(tr >= 0 and va >= 0 for _, tr, va in model.history)
    flagged = spark_to_pandas(mdl.with_validation_flag(split))
    val = flagged[flagged.is_val]
    assert len(val) == len(flagged) - math.floor(0.8 * len(flagged))
    pred_val = spark_to_pandas(spark.createDataFrame(val[["site_id", "date"] + mdl.WEATHER_FEATURES + ["irrigation_amount"]])
                               .select("irrigation_amount", model.value().alias("v")))
    val_mae = np.mean(np.abs(pred_val.v - pred_val.irrigation_amount))
    assert math.isclose(model.history[-1][2], val_mae, rel_tol=1e-6)
    path = mlp.save_mlp(model, spark, f"{scratch}/mlp")
    again = mlp.load_mlp(spark, path)
    assert again.features == model.features and np.allclose(again.w1, model.w1)


@pytest.mark.parametrize("steps", [1, 3])
def test_model_does_not_depend_on_partitions(spark, steps):
    rng = np.random.default_rng(5)
    rows = [(*map(float, x), float(abs(x[0]) + 0.3 * x[1]), i % 5 == 0) for i, x in enumerate(rng.normal(size=(400, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, y double, is_val boolean")
    one, eight = (mlp.train_mlp(df.repartition(n), ["a", "b"], "y", epochs=12, steps_per_epoch=steps) for n in (1, 8))
    assert np.allclose(one.w1, eight.w1, atol=1e-6) and np.allclose(one.w2, eight.w2, atol=1e-6)
    assert np.allclose(one.history, eight.history, atol=1e-6)
    assert len(one.history) == 12 and one.history[-1][1] < one.history[0][1]


def test_scenarios_scored_by_a_network(spark):
    model = mlp.MLPModel(["max_temp_f", "temp_3day_avg_f"], [80.0, 70.0], [10.0, 10.0], np.array([[1.0, 0.0], [0.0, 2.0]]),
                         np.zeros(2), np.array([0.5, 0.25]), 0.1)
    latest = spark.createDataFrame([(1, 60.0, 60.0)], "site_id long, max_temp_f double, temp_3day_avg_f double").withColumn(
        "date", F.to_date(F.lit("2024-06-01")))
    grid = spark.createDataFrame([(1, 90.0, 40.0, 5.0, 0.0), (2, 50.0, 40.0, 5.0, 0.0)],
                                 "scenario_id int, max_temp_f double, mean_humidity_pct double, avg_wind_mph double, precip_in double")
    got = {r.scenario_id: r.predicted_irrigation_in for r in mdl.score_scenarios(latest, grid, model).collect()}
    assert got == pytest.approx({1: 0.1 + 0.5 * 1 + 0.25 * 2, 2: 0.1})


def test_parameter_bounds(data):
    with pytest.raises(ValueError):
        mlp.train_mlp(data.withColumn("is_val", F.lit(False)), ["max_temp_f"], "irrigation_amount", hidden=64)
