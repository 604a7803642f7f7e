"""Splits, noise controls, linear fits, metrics and the subset search, checked
against laws of their definitions and against direct NumPy least squares."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.operators import linear as lin
from fieldcast.operators import sampling
from fieldcast.operators import subsets as sub
from fieldcast.operators.metrics import regression_metrics
from fieldcast.plans import dataset as ds
from fieldcast.plans import modelling as mdl
from tests.compare import spark_to_pandas
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def data(spark):
    return jobs.proxy_dataset(spark, tables_dir("sf0.01")).persist()


def _lstsq_predict(train, test, features, target="irrigation_amount"):
    x = np.column_stack([np.ones(len(train)), train[features].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, train[target].to_numpy(float), rcond=None)
    xt = np.column_stack([np.ones(len(test)), test[features].to_numpy(float)])
    return np.maximum(xt @ beta, 0.0)


@pytest.mark.parametrize("n,k", [(1, 5), (7, 5), (2192, 5), (100, 3)])
def test_kfold_sizes_exact_and_partition_free(spark, n, k):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = spark_to_pandas(sampling.kfold_assign(df, ["key"], k, 42, buckets=8))
    b = spark_to_pandas(sampling.kfold_assign(df.repartition(5).orderBy(F.rand(3)), ["key"], k, 42, buckets=16))
    sizes = a.groupby("fold").size().reindex(range(k), fill_value=0).tolist()
    assert sizes == [n // k + (1 if f < n % k else 0) for f in range(k)]
    assert a.set_index("key").fold.sort_index().tolist() == b.set_index("key").fold.sort_index().tolist()


@pytest.mark.parametrize("n", [1, 4, 5, 2192, 1001])
def test_holdout_sizes_and_seed(spark, n):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = spark_to_pandas(sampling.holdout_split(df, ["key"], 0.25, 42))
    assert (a.split == "test").sum() == math.ceil(0.25 * n)
    c = spark_to_pandas(sampling.holdout_split(df.repartition(7), ["key"], 0.25, 42, buckets=4))
    assert sorted(a[a.split == "test"].key) == sorted(c[c.split == "test"].key)
    if n > 100:
        d = spark_to_pandas(sampling.holdout_split(df, ["key"], 0.25, 43))
        assert sorted(a[a.split == "test"].key) != sorted(d[d.split == "test"].key)


def test_noise_features_bounds_and_uniformity(spark, data):
    noise = spark_to_pandas(mdl.noise_features(data))
    assert len(noise) == data.count()
    for name, (lo, hi) in mdl.NOISE_COLUMNS.items():
        col = noise[name]
        assert col.min() >= lo and col.max() <= hi
        counts = col.value_counts().reindex(range(lo, hi + 1), fill_value=0)
        p = 1 / (hi - lo + 1)
        se = math.sqrt(len(col) * p * (1 - p))
        assert (abs(counts - len(col) * p) <= 5 * se).all()
    again = spark_to_pandas(mdl.noise_features(data.repartition(3)))
    merged = noise.merge(again, on=["site_id", "date"], suffixes=("", "_b"))
    assert (merged.lucky_number == merged.lucky_number_b).all()


def test_linear_model_matches_lstsq(spark, data, scratch):
    preds, model = mdl.linear_irrigation_model(data, save_path=f"{scratch}/m")
    got = spark_to_pandas(preds)
    split = spark_to_pandas(mdl.holdout(data).select("site_id", "date", "split"))
    full = spark_to_pandas(data)
    rows = full.merge(split, on=["site_id", "date"])
    train, test = rows[rows.split == "train"], rows[rows.split == "test"].copy()
    test["want"] = _lstsq_predict(train, test, mdl.WEATHER_FEATURES)
    merged = got.merge(test, on=["site_id", "date"])
    assert len(got) == len(test) == math.ceil(0.25 * len(rows))
    assert np.allclose(merged.predicted_irrigation, merged.want, rtol=1e-6, atol=1e-9)
    assert np.allclose(merged.error, merged.predicted_irrigation - merged.actual_irrigation)
    reloaded = lin.load_model(f"{scratch}/m")
    assert lin.model_features(reloaded) == mdl.WEATHER_FEATURES
    with pytest.raises(Exception):
        lin.save_model(model, f"{scratch}/m")
    lin.save_model(model, f"{scratch}/m", overwrite=True)


def test_empty_feature_list_rejected(data):
    with pytest.raises(ValueError):
        mdl.linear_irrigation_model(data, features=[])


def test_regression_metrics_formulas(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.0), (None, 2.0), (4.0, None)]
    m = regression_metrics(spark.createDataFrame(rows, "actual_irrigation double, predicted_irrigation double")).first()
    y, p = np.array([1.0, 2.0, 3.0]), np.array([1.5, 1.0, 3.0])
    assert m.n == 3
    assert math.isclose(m.mae, np.mean(np.abs(p - y)))
    assert math.isclose(m.rmse, math.sqrt(np.mean((p - y) ** 2)))
    assert math.isclose(m.r2, 1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual_irrigation double, predicted_irrigation double")
    assert regression_metrics(flat).first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 2.5), (2.0, 2.0)], "actual_irrigation double, predicted_irrigation double")
    assert regression_metrics(off).first().r2 == 0.0


def test_subset_search_matches_direct_fits(spark, data):
    feats = ["max_temp_f", "mean_humidity_pct", "precip_in", "day_of_year"]
    rows = mdl.kfold(data, feats)
    res = spark_to_pandas(sub.search(spark, rows, feats, "irrigation_amount", max_features=2))
    assert len(res) == 4 + 6
    pdf = spark_to_pandas(rows)
    for _, r in res.iterrows():
        cols = r.features.split(", ")
        r2s, rmses = [], []
        for f in range(5):
            tr, te = pdf[pdf.fold != f], pdf[pdf.fold == f]
            x = np.column_stack([np.ones(len(tr)), tr[cols].to_numpy(float)])
            beta, *_ = np.linalg.lstsq(x, tr.irrigation_amount.to_numpy(float), rcond=None)
            pred = np.column_stack([np.ones(len(te)), te[cols].to_numpy(float)]) @ beta
            y = te.irrigation_amount.to_numpy(float)
            sse = np.sum((y - pred) ** 2)
            r2s.append(1 - sse / np.sum((y - y.mean()) ** 2))
            rmses.append(math.sqrt(sse / len(y)))
        assert math.isclose(r.cv_r2_mean, np.mean(r2s), rel_tol=1e-8)
        assert math.isclose(r.cv_rmse_mean, np.mean(rmses), rel_tol=1e-8)
        assert math.isclose(r.cv_r2_std, np.std(r2s), rel_tol=1e-6, abs_tol=1e-12)


def test_subset_sizes_and_names(spark):
    assert sub.feature_subsets(spark, 17).count() == 131071
    assert sub.feature_subsets(spark, 17, 1, 2).count() == 153
    assert sub.size_range(17, 0, 40) == (1, 17)


def test_per_site_models_laws(spark, data):
    got = spark_to_pandas(mdl.per_site_linear_models(data))
    full = spark_to_pandas(lin.complete_rows(data, ["irrigation_amount", *mdl.WEATHER_FEATURES]))
    for _, r in got.iterrows():
        n = (full.site_id == r.site_id).sum()
        assert r.n_train + r.n_test == n and r.n_test == math.ceil(0.25 * n)
    one = data.where(F.col("site_id") == int(got.site_id.iloc[0]))
    alone = spark_to_pandas(mdl.per_site_linear_models(one)).iloc[0]
    assert math.isclose(alone.mae, got.mae.iloc[0], rel_tol=1e-9)
