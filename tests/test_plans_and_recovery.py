"""Plan shape of the dataset jobs, and feature recovery by the subset search."""

from __future__ import annotations

import numpy as np
import pytest

from fieldcast import jobs
from fieldcast.operators import sampling
from fieldcast.operators import subsets as sub
from fieldcast.plans import dataset as ds
from fieldcast.plans import weather as wx
from tests.conftest import tables_dir


@pytest.mark.parametrize("build", [
    lambda s, d: jobs.proxy_dataset(s, d),
    lambda s, d: wx.weather_table_from_feeds(s.read.parquet(f"{d}/daily_weather.parquet"),
                                             s.read.parquet(f"{d}/hourly_weather.parquet")),
    lambda s, d: ds.model_dataset_measured(jobs._weather(s, d), s.read.parquet(f"{d}/irrigation_log.parquet")),
])
def test_dataset_plans_stay_in_the_jvm_and_partitioned(spark, build):
    plan = build(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_search_recovers_planted_features(spark):
    rng = np.random.default_rng(3)
    n, p = 600, 6
    x = rng.normal(size=(n, p))
    # Made-up data for the test: only x1 and x4 drive the target.
    y = 2.0 * x[:, 1] - 3.0 * x[:, 4] + rng.normal(scale=0.1, size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    names = [f"x{j}" for j in range(p)]
    df = spark.createDataFrame(rows, ["key", *names, "y"])
    folded = sampling.kfold_assign(df, ["key"], 5, 42)
    res = sub.search(spark, folded, names, "y").toPandas()
    assert len(res) == 2 ** p - 1
    best_pair = res[res.n_features == 2].sort_values("cv_r2_mean", ascending=False).iloc[0]
    assert best_pair.features == "x1, x4" and best_pair.cv_r2_mean > 0.99
    top = sub.top_subsets(spark.createDataFrame(res), 1).first()
    assert "x1" in top.features and "x4" in top.features
    noise_only = res[~res.features.str.contains("x1") & ~res.features.str.contains("x4")]
    assert noise_only.cv_r2_mean.max() < 0.05
