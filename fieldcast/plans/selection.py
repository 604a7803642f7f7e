"""Feature selection: exhaustive cross-validated subset search, its ranking,
per-site winners, and the tuned final fit of the winning subset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.operators import sampling
from fieldcast.operators import subsets as sub
from fieldcast.plans.dataset import FEATURE_COLUMNS, TARGET_COL
from fieldcast.plans.modelling import KEYS, SPLIT_SEED, kfold, model_rows
from fieldcast.session import materialize


def best_subset_search(spark: SparkSession, dataset: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                       min_features: int = 1, max_features: int | None = 0, folds: int = 5,
                       seed: int = SPLIT_SEED, partitions: int | None = None) -> DataFrame:
    """CV metrics of every candidate subset on the pooled complete rows.

    Folds are assigned once (exact sizes, seeded) and shared by all subsets.
    """
    rows = kfold(dataset, features, folds, seed)
    return sub.search(spark, rows, features, TARGET_COL, "fold", min_features, max_features, partitions)


def top_subsets(results: DataFrame, k: int = 15) -> DataFrame:
    return sub.top_subsets(results, k)


def best_subset_by_site(dataset: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, min_rows: int = 10,
                        folds: int = 5, seed: int = SPLIT_SEED, min_features: int = 1,
                        max_features: int | None = 0) -> DataFrame:
    """The winning subset of each site's own cross-validated search."""
    feats = list(features)
    rows = model_rows(dataset, feats)
    n = F.count(F.lit(1)).over(Window.partitionBy("site_id"))
    rank = sampling.local_rank(KEYS, ["site_id"], seed, "kfold")
    rows = (rows.withColumn("_n", n).where(F.col("_n") >= min_rows)
            .withColumn("fold", F.pmod(rank - 1, F.lit(folds)).cast("int")).drop("_n"))
    return sub.best_subset_per_group(rows, feats, TARGET_COL, ["site_id"], "fold", min_features, max_features)


def tune_and_finalize(dataset: DataFrame, features: Sequence[str], folds: int = 5, seed: int = SPLIT_SEED,
                      reg_params: Sequence[float] = (0.0, 0.001, 0.01, 0.1),
                      elastic_net: Sequence[float] = (0.0, 0.5)):
    """Compare a baseline and a tuned linear model by k-fold R² and refit the best.

    Features are standardised inside the solver. The baseline is plain least
    squares (regParam 0); the tuned model searches a small regularisation
    grid with the same folds. Returns (scores table, chosen fitted model).
    """
    feats = list(features)
    rows = materialize(kfold(dataset, feats, folds, seed))
    assembled = VectorAssembler(inputCols=feats, outputCol="_features").transform(rows)
    lr = LinearRegression(featuresCol="_features", labelCol=TARGET_COL, solver="normal", standardization=True)
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.elasticNetParam, list(elastic_net)).build())
    # The elastic-net mix means nothing without regularisation: keep one baseline.
    grid = [pm for pm in grid if pm[lr.regParam] > 0 or pm[lr.elasticNetParam] == 0]
    evaluator = RegressionEvaluator(labelCol=TARGET_COL, predictionCol="prediction", metricName="r2")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=folds, parallelism=4)
    model = cv.fit(assembled)
    spark = dataset.sparkSession
    scores = []
    best_i = int(max(range(len(grid)), key=lambda i: model.avgMetrics[i]))
    for i, pm in enumerate(grid):
        reg = pm[lr.regParam]
        en = pm[lr.elasticNetParam]
        name = "baseline" if reg == 0.0 and en == 0.0 else "tuned"
        scores.append((name, float(reg), float(en), float(model.avgMetrics[i]),
                       float(model.stdMetrics[i]) if model.stdMetrics else None, i == best_i, ", ".join(feats)))
    table = spark.createDataFrame(scores, "candidate string, reg_param double, elastic_net_param double, "
                                          "cv_r2_mean double, cv_r2_std double, chosen boolean, features string")
    return table, model.bestModel
