"""Least-squares irrigation models.

Pooled fits use an MLlib pipeline: a scaling stage that standardises each
feature with the training mean and population standard deviation, a vector
assembler and ``LinearRegression`` with the normal-equation solver and no
regularisation (ordinary least squares with intercept). The pipeline saves and
reloads as one unit, feature list and scaler included.

Many small fits (per site, per feature subset) instead use sufficient
statistics: one aggregation of the Gram matrix ``Z'Z`` of ``[1, x..., y]`` per
group, solved per group with NumPy. The number of passes over the rows then
does not depend on the number of fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION = "model_value"


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def require_features(features: Sequence[str]) -> list[str]:
    feats = list(features)
    if not feats:
        raise ValueError("a model needs at least one feature")
    return feats


def scaler_statistics(train: DataFrame, features: Sequence[str]) -> tuple[list[float], list[float]]:
    """Training means and population standard deviations (0 becomes 1)."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = train.agg(*aggs).first()
    means = [float(row[2 * i]) for i in range(len(features))]
    scales = [float(row[2 * i + 1]) if row[2 * i + 1] else 1.0 for i in range(len(features))]
    return means, scales


def _scaler_stage(features: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> SQLTransformer:
    exprs = ", ".join(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{c}__z`"
                      for c, m, s in zip(features, means, scales))
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def fit_linear(train: DataFrame, features: Sequence[str], target: str) -> PipelineModel:
    """Fit scaler + OLS on ``train`` (complete rows); returns a PipelineModel."""
    feats = require_features(features)
    means, scales = scaler_statistics(train, feats)
    pipeline = Pipeline(stages=[
        _scaler_stage(feats, means, scales),
        VectorAssembler(inputCols=[f"{c}__z" for c in feats], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=target, predictionCol=PREDICTION,
                         solver="normal", regParam=0.0, elasticNetParam=0.0,
                         fitIntercept=True, standardization=False),
    ])
    return pipeline.fit(train)


def model_features(model: PipelineModel) -> list[str]:
    """The feature list of a fitted linear pipeline, in fit order."""
    return [c[: -len("__z")] for c in model.stages[1].getInputCols()]


def predict_clipped(model: PipelineModel, df: DataFrame, out_col: str = "predicted_irrigation") -> DataFrame:
    """Score ``df``; ``out_col`` = max(model value, 0), NULL when a feature is NULL."""
    feats = model_features(model)
    ok = F.lit(True)
    for c in feats:
        ok = ok & F.col(c).isNotNull()
    scorable = df.where(ok)
    scored = model.transform(scorable)
    z_cols = [f"{c}__z" for c in feats]
    return scored.withColumn(out_col, F.greatest(F.col(PREDICTION), F.lit(0.0))).drop(PREDICTION, "_features", *z_cols)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save; an existing path is replaced only when ``overwrite`` is set."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str, session=None) -> PipelineModel:
    """Load a saved pipeline, optionally through another session."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


# ----- sufficient statistics -------------------------------------------------

def gram_aggregates(columns: Sequence[str]) -> list:
    """Aggregates of the upper triangle of Z'Z for Z = [1, columns...]."""
    z = [F.lit(1.0)] + [F.col(c).cast("double") for c in columns]
    m = len(z)
    return [F.sum(z[i] * z[j]).alias(f"g_{i}_{j}") for i in range(m) for j in range(i, m)]


def gram_from_row(row, n_cols: int) -> np.ndarray:
    """Rebuild the symmetric (n_cols + 1) matrix from a row of :func:`gram_aggregates`."""
    m = n_cols + 1
    g = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else float(v)
    return g


def centred(gram: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """(row count, means, centred cross-products) of a Gram matrix of [1, x..., y].

    A column that varies by no more than rounding errors has cross-products of 0.
    """
    n = gram[0, 0]
    mean = gram[0, 1:] / max(n, 1)
    cross = gram[1:, 1:] - n * np.outer(mean, mean)
    varies = np.diag(cross) > 1e-12 * np.diag(gram)[1:]
    return n, mean, cross * np.outer(varies, varies)


def well_conditioned(a: np.ndarray, least: float = 1e-8) -> bool:
    """Whether features with these centred cross-products are clearly independent.

    Every subset of such features then is as well, since the smallest eigenvalue
    of a correlation matrix can only grow when features are left out.
    """
    spread = np.sqrt(np.maximum(np.diag(a), 0))
    if not np.all(spread > 1e-6 * spread.max(initial=0)) or not spread.size:
        return False
    return bool(np.linalg.eigvalsh(a / np.outer(spread, spread))[0] > least)


def solve_ols(a: np.ndarray, b: np.ndarray, independent: bool) -> np.ndarray:
    """Least-squares coefficients from centred cross-products, batched over leading axes.

    Unless the features are known to be independent, this is the solution of least
    norm, so a constant feature gets coefficient 0.
    """
    if independent:
        return np.linalg.solve(a, b[..., None])[..., 0]
    return np.einsum("...ij,...j->...i", np.linalg.pinv(a, rcond=1e-12, hermitian=True), b)
