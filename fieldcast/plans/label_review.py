"""Photos whose folder label the crop classifier doubts, each scored by a model that never saw it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.sampling import kfold_assign
from fieldcast.plans.classifier import CropClassifier, adam, class_one_probability, decode_predictions, summed
from fieldcast.session import materialize, ship_package


def cross_fit(examples: DataFrame, folds: int, epochs: int = 50, learning_rate: float = 0.1, penalty: float = 0.01) -> list[CropClassifier]:
    """One sigmoid unit per fold, fitted on all other folds.

    ``examples`` has embedding, label and fold. All units are trained in the same
    passes over the rows: a task returns the summed gradient of each.
    """
    rows = examples.select("embedding", F.col("label").cast("double").alias("label"), "fold")
    ship_package(examples.sparkSession)

    def moments(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        return np.stack([np.concatenate(([len(part)], part.sum(0), (part ** 2).sum(0))) for part in (x[fold != k] for k in range(folds))]).ravel()

    totals = summed(rows, moments).reshape(folds, -1)
    if not totals.size or not totals[:, 0].all():
        raise ValueError("every fold needs photos outside it")
    n = totals[:, :1]
    mean, square = np.split(totals[:, 1:] / n, 2, axis=1)
    spread = square - mean ** 2
    scale = np.sqrt(np.where(spread > 1e-9 * square, spread, 1.0))

    theta = np.zeros((folds, mean.shape[1] + 1))
    step = adam(theta, learning_rate)
    for _ in range(epochs):
        def gradients(x: np.ndarray, y: np.ndarray, fold: np.ndarray, theta: np.ndarray = theta) -> np.ndarray:
            found = []
            for k in range(folds):
                z = np.column_stack(((x - mean[k]) / scale[k], np.ones(len(x))))[fold != k]
                found.append((1 / (1 + np.exp(-z @ theta[k])) - y[fold != k]) @ z)
            return np.concatenate(found)

        shrink = np.column_stack((theta[:, :-1], np.zeros(folds)))
        theta = step(summed(rows, gradients).reshape(folds, -1) / n + penalty * shrink)
    weights = theta[:, :-1] / scale
    return [CropClassifier(w.tolist(), float(t[-1] - w @ m)) for w, t, m in zip(weights, theta, mean)]


def doubtful_labels(examples: DataFrame, vocabulary: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Per photo, the probability of its folder's label and the label that the photo itself suggests.

    ``examples`` has path, embedding and label (the class index). Photos are dealt into
    folds of equal size by a seeded hash of their paths; each is scored by the
    classifier fitted without its fold.
    """
    dealt = materialize(kfold_assign(examples.select("path", "embedding", "label"), ["path"], folds, seed))
    scored = None
    for fold, model in enumerate(cross_fit(dealt, folds)):
        part = class_one_probability(model, dealt.where(F.col("fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    named = decode_predictions(scored, vocabulary, "probability").join(
        vocabulary.select(F.col("class_index").alias("label"), F.col("class_name").alias("folder_label")), "label")
    return named.select(
        F.col("path").alias("image"), "folder_label",
        F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability")).alias("label_probability"),
        F.col("predicted_label").alias("suggested_label"), (F.col("predicted_label") != F.col("folder_label")).alias("doubtful"))
