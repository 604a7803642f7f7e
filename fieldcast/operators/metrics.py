"""Holdout and classifier metrics as single aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, actual: str = "actual_irrigation",
                       predicted: str = "predicted_irrigation", groups: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE and R² of rows where both values are present.

    R² = 1 - SSE/SST with SST about the mean of the actual values; when SST is
    0 it is 1 for a perfect fit and 0 otherwise.
    """
    both = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(predicted) - F.col(actual)
    agg = both.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(actual)).alias("_var"))
    r2 = (F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var"))
          .when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*groups, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def classifier_metrics(df: DataFrame, label: str = "label", probability: str = "probability",
                       groups: Sequence[str] = (), eps: float = 1e-7) -> DataFrame:
    """n, accuracy (p >= 0.5 means class 1) and mean binary cross-entropy."""
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    correct = ((F.col(probability) >= 0.5).cast("int") == F.col(label).cast("int")).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"),
                                   F.avg(loss).alias("log_loss"))
