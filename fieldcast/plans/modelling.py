"""Regression jobs on the model dataset: splits, noise controls, linear fits,
per-site fits, scenario scoring and the save/reload check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.hashing import seeded_hash, seeded_integer
from fieldcast.operators import linear as lin
from fieldcast.operators import sampling
from fieldcast.operators.metrics import regression_metrics
from fieldcast.operators.mlp import MLPModel, train_mlp
from fieldcast.plans.dataset import FEATURE_COLUMNS, TARGET_COL
from fieldcast.session import materialize, ship_package

KEYS = ["site_id", "date"]
# Weather features of the linear model by default: the day's own measures and the trailing temperature.
WEATHER_FEATURES = ["max_temp_f", "mean_humidity_pct", "avg_wind_mph", "precip_in", "temp_3day_avg_f"]
# Negative-control columns and their inclusive bounds.
NOISE_COLUMNS = {
    "lucky_number": (1, 99),
    "barn_cat_naps": (0, 11),
    "dice_roll": (1, 6),
    "tractor_color_code": (1, 5),
    "songs_on_radio": (0, 39),
}
NOISE_SEED = 7
SPLIT_SEED = 42
TEST_FRACTION = 0.25


def _noise_columns(seed: int, keys: Sequence[str]) -> dict:
    return {name: seeded_integer(seed, list(keys), lo, hi, salt=name) for name, (lo, hi) in NOISE_COLUMNS.items()}


def noise_features(dataset: DataFrame, seed: int = NOISE_SEED, keys: Sequence[str] = KEYS) -> DataFrame:
    """Five seeded uniform integers per row: features that should predict nothing.

    Each column hashes (seed, column name, row key), so values do not depend
    on partitioning, on the weather or on each other.
    """
    cols = _noise_columns(seed, keys)
    return dataset.select(*keys, *[cols[n].alias(n) for n in NOISE_COLUMNS])


def with_noise(dataset: DataFrame, seed: int = NOISE_SEED, keys: Sequence[str] = KEYS) -> DataFrame:
    """The dataset with the noise columns added in place (they depend only on the row key)."""
    return dataset.withColumns(_noise_columns(seed, keys))


def model_rows(dataset: DataFrame, features: Sequence[str], target: str = TARGET_COL) -> DataFrame:
    """Rows complete in the target and the features."""
    return lin.complete_rows(dataset, [target, *features])


def holdout(dataset: DataFrame, features: Sequence[str] = WEATHER_FEATURES, test_frac: float = TEST_FRACTION,
            seed: int = SPLIT_SEED) -> DataFrame:
    """Complete rows with ``split`` 'test' (exactly ceil(test_frac n)) or 'train'."""
    rows = model_rows(dataset, lin.require_features(features))
    return sampling.holdout_split(rows, KEYS, test_frac, seed)


def kfold(dataset: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, k: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Complete rows with ``fold`` in 0..k-1 of exact, balanced sizes."""
    return sampling.kfold_assign(model_rows(dataset, features), KEYS, k, seed)


def linear_fit(split_rows: DataFrame, features: Sequence[str], target: str = TARGET_COL) -> PipelineModel:
    return lin.fit_linear(split_rows.where(F.col("split") == "train"), features, target)


def holdout_predictions(model: PipelineModel, split_rows: DataFrame, target: str = TARGET_COL) -> DataFrame:
    """Clipped predictions of the test rows with the signed error."""
    test = split_rows.where(F.col("split") == "test")
    scored = lin.predict_clipped(model, test)
    return scored.select(*KEYS, F.col(target).alias("actual_irrigation"), "predicted_irrigation",
                         (F.col("predicted_irrigation") - F.col(target)).alias("error"))


def linear_irrigation_model(dataset: DataFrame, features: Sequence[str] = WEATHER_FEATURES,
                            save_path: str | None = None, overwrite: bool = False
                            ) -> tuple[DataFrame, PipelineModel]:
    """Holdout predictions of OLS on standardised features, and the fitted model.

    The split rows are materialised once: the fit and the scoring both read them.
    """
    split_rows = materialize(holdout(dataset, features))
    model = linear_fit(split_rows, features)
    if save_path:
        lin.save_model(model, save_path, overwrite)
    return holdout_predictions(model, split_rows), model


def model_roundtrip(dataset: DataFrame, model: PipelineModel, reloaded: PipelineModel) -> DataFrame:
    """Clipped predictions of a model before saving and after reloading."""
    feats = lin.model_features(model)
    if lin.model_features(reloaded) != feats:
        raise ValueError("the reloaded model reports a different feature list")
    rows = model_rows(dataset, feats).select(*KEYS, *feats)
    before = lin.predict_clipped(model, rows, "before").select(*KEYS, "before")
    after = lin.predict_clipped(reloaded, rows, "after").select(*KEYS, "after")
    return before.join(after, KEYS)


def score_scenarios(latest: DataFrame, scenarios: DataFrame, model: PipelineModel | MLPModel,
                    noise_columns: Sequence[str] = tuple(NOISE_COLUMNS)) -> DataFrame:
    """Score what-if weather for every site's latest row with a linear or a neural model.

    Each scenario replaces four weather inputs and sets temp_3day_avg_f to
    max_temp_f - 10. The output has sites x scenarios rows by definition.
    """
    neural = isinstance(model, MLPModel)
    feats = model.features if neural else lin.model_features(model)
    uses_noise = any(c in noise_columns for c in feats)
    grid = scenarios.select(
        "scenario_id",
        F.col("max_temp_f").cast("double").alias("_s_max"),
        F.col("mean_humidity_pct").cast("double").alias("_s_hum"),
        F.col("avg_wind_mph").cast("double").alias("_s_wind"),
        F.col("precip_in").cast("double").alias("_s_precip"))
    base = latest.withColumnRenamed("date", "base_date")
    changed = (base.crossJoin(grid)
               .withColumns({"max_temp_f": F.col("_s_max"), "mean_humidity_pct": F.col("_s_hum"),
                             "avg_wind_mph": F.col("_s_wind"), "precip_in": F.col("_s_precip"),
                             "temp_3day_avg_f": F.col("_s_max") - 10.0})
               .drop("_s_max", "_s_hum", "_s_wind", "_s_precip"))
    ok = F.lit(True)
    for c in feats:
        ok = ok & F.col(c).isNotNull()
    scored = (changed.where(ok).withColumn("predicted_irrigation_in", F.greatest(model.value(), F.lit(0.0))) if neural
              else lin.predict_clipped(model, changed.where(ok), "predicted_irrigation_in"))
    unscorable = changed.where(~ok).withColumn("predicted_irrigation_in", F.lit(None).cast("double"))
    out = scored.unionByName(unscorable, allowMissingColumns=True)
    return out.select("site_id", F.col("scenario_id").cast("int"), "base_date", "max_temp_f", "mean_humidity_pct",
                      "avg_wind_mph", "precip_in", "temp_3day_avg_f", "predicted_irrigation_in",
                      F.lit(uses_noise).alias("uses_noise"))


# ----- per-site fits from sufficient statistics --------------------------------

def per_site_linear_models(dataset: DataFrame, features: Sequence[str] = WEATHER_FEATURES,
                           min_rows: int = 8, test_frac: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Holdout quality of a separate OLS fit per site.

    Each site gets its own exact holdout (ranked within the site) and fit.
    Fitting is one aggregation of each site's training Gram matrix, a tiny
    solve per site in Arrow batches, and a join of the coefficients back to
    the test rows; no site's rows are ever gathered in one place.
    Standardisation does not change least-squares predictions, so the
    features are used as they are.
    """
    feats = lin.require_features(features)
    rows = model_rows(dataset, feats).select(*KEYS, TARGET_COL, *feats)
    rank = sampling.local_rank(KEYS, ["site_id"], seed, "holdout")
    n = F.count(F.lit(1)).over(Window.partitionBy("site_id"))
    split = (rows.withColumn("_rank", rank).withColumn("_n", n)
             .where(F.col("_n") >= min_rows)
             .withColumn("split", F.when(F.col("_rank") <= F.ceil(F.col("_n") * float(test_frac)), "test")
                         .otherwise("train"))
             .drop("_rank", "_n"))
    grams = (split.where(F.col("split") == "train").groupBy("site_id")
             .agg(*lin.gram_aggregates([*feats, TARGET_COL])))
    p = len(feats)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                g = lin.gram_from_row(row, p + 1)
                _, mean, cross = lin.centred(g)
                beta = lin.solve_ols(cross[:p, :p], cross[:p, p], lin.well_conditioned(cross[:p, :p]))
                out.append([row["site_id"], float(mean[p] - mean[:p] @ beta), *map(float, beta)])
            yield pd.DataFrame(out, columns=["site_id", *[f"b{i}" for i in range(p + 1)]])

    schema = "site_id long, " + ", ".join(f"b{i} double" for i in range(p + 1))
    ship_package(dataset.sparkSession)
    coefs = grams.mapInPandas(solve, schema)
    value = F.col("b0")
    for i, c in enumerate(feats):
        value = value + F.col(f"b{i + 1}") * F.col(c).cast("double")
    test = (split.where(F.col("split") == "test").join(coefs, "site_id")
            .select("site_id", F.col(TARGET_COL).alias("actual_irrigation"),
                    F.greatest(value, F.lit(0.0)).alias("predicted_irrigation")))
    metrics = regression_metrics(test, groups=["site_id"]).select("site_id", F.col("n").alias("n_test"), "mae", "r2")
    counts = split.groupBy("site_id").agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"))
    return counts.join(metrics, "site_id").select("site_id", "n_train", "n_test", "mae", "r2")



# ----- neural regression and feature-set comparison --------------------------------

VALIDATION_FRACTION = 0.2


def with_validation_flag(split_rows: DataFrame, fraction: float = VALIDATION_FRACTION,
                         seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows with ``is_val``: n - floor((1 - fraction) n) of them held for validation."""
    train = split_rows.where(F.col("split") == "train")
    h = seeded_hash(seed, KEYS, salt="validation")
    ranked = sampling.exact_rank(train.withColumn("_h", h), "_h", KEYS, (), rank_col="_rank", size_col="_n")
    n_fit = F.floor(F.col("_n").cast("double") * (1 - fraction))
    return ranked.withColumn("is_val", F.col("_rank") > n_fit).drop("_h", "_rank", "_n")


def mlp_irrigation_model(dataset: DataFrame, features: Sequence[str] = WEATHER_FEATURES, hidden: int = 8,
                         epochs: int = 80, learning_rate: float = 0.01, split_rows: DataFrame | None = None):
    """Holdout predictions of the neural regression, and the trained model (with its history)."""
    feats = lin.require_features(features)
    rows = split_rows if split_rows is not None else materialize(holdout(dataset, feats))
    model = train_mlp(with_validation_flag(rows), feats, TARGET_COL, hidden=hidden, epochs=epochs,
                      learning_rate=learning_rate)
    test = rows.where(F.col("split") == "test")
    pred = F.greatest(model.value(), F.lit(0.0))
    out = test.select(*KEYS, F.col(TARGET_COL).alias("actual_irrigation"), pred.alias("predicted_irrigation"))
    return out.withColumn("error", F.col("predicted_irrigation") - F.col("actual_irrigation")), model


FEATURE_SETS = {
    "weather": WEATHER_FEATURES,
    "noise": list(NOISE_COLUMNS),
    "mixed": WEATHER_FEATURES + list(NOISE_COLUMNS),
}


def feature_set_comparison(dataset: DataFrame, feature_sets: dict | None = None, models=("linear", "mlp"),
                           epochs: int = 80) -> DataFrame:
    """Holdout scores of each named feature set under each model, on one shared split."""
    sets = feature_sets or FEATURE_SETS
    for name, feats in sets.items():
        if not feats:
            raise ValueError(f"feature set {name!r} is empty")
    every = sorted({c for feats in sets.values() for c in feats})
    data = with_noise(dataset)
    split_rows = materialize(holdout(data, every))
    counts = split_rows.groupBy().agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                                      F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    results = []
    for name, feats in sets.items():
        for kind in models:
            if kind == "linear":
                preds = holdout_predictions(linear_fit(split_rows, feats), split_rows)
            else:
                preds, _ = mlp_irrigation_model(data, feats, epochs=epochs, split_rows=split_rows)
            m = regression_metrics(preds).select(F.lit(name).alias("feature_set"), F.lit(kind).alias("model"),
                                                 "mae", "r2")
            results.append(m.crossJoin(counts))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("feature_set", "model", "n_train", "n_test", "mae", "r2")
