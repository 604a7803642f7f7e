"""How the linear irrigation model does on years it has not seen."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators import linear as lin
from fieldcast.operators.metrics import regression_metrics
from fieldcast.plans.dataset import TARGET_COL
from fieldcast.plans.modelling import WEATHER_FEATURES, model_rows
from fieldcast.session import materialize


def _fitted(gram: np.ndarray) -> tuple[list[float], float]:
    """Coefficients and intercept of least squares on standardised features, in the features' own units."""
    _, mean, cross = lin.centred(gram)
    spread = np.sqrt(np.diag(cross)[:-1])
    scale = np.where(spread > 0, spread, 1.0)
    a, b = cross[:-1, :-1] / np.outer(scale, scale), cross[:-1, -1] / scale
    weights = lin.solve_ols(a, b, lin.well_conditioned(a)) / scale
    return weights.tolist(), float(mean[-1] - weights @ mean[:-1])


def walk_forward(dataset: DataFrame, features: Sequence[str] = WEATHER_FEATURES, target: str = TARGET_COL) -> DataFrame:
    """Per calendar year, the quality of a model fitted on all earlier years.

    One pass sums a Gram matrix per year. Running totals of these few small
    matrices give every fit, so the number of years adds no passes; a second pass
    scores all years at once. Of equally good fits, the one with the smallest
    coefficients on standardised features counts.
    """
    rows = materialize(model_rows(dataset, features, target).select(
        F.year("date").alias("test_year"), *(F.col(c).cast("double") for c in [*features, target])))
    years = rows.groupBy("test_year").agg(*lin.gram_aggregates([*features, target])).orderBy("test_year").collect()
    fits, total = [], np.zeros((len(features) + 2,) * 2)
    for year in years:
        if total[0, 0]:
            fits.append((year.test_year, int(total[0, 0]), *_fitted(total)))
        total = total + lin.gram_from_row(year, len(features) + 1)
    models = rows.sparkSession.createDataFrame(fits, "test_year int, n_train long, weights array<double>, intercept double")
    value = F.col("intercept")
    for i, feature in enumerate(features):
        value = value + F.col("weights")[i] * F.col(feature)
    scored = rows.join(models, "test_year").withColumn("predicted", F.greatest(value, F.lit(0.0)))
    return (regression_metrics(scored, target, "predicted", ["test_year", "n_train"])
            .select("test_year", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2"))
