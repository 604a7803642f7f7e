"""A one-hidden-layer regression network trained on gradients summed by Spark.

Each Adam step is one pass over cached rows: every task adds up the gradient of
the mean absolute error over its Arrow batches, and the driver sums the few
hundred numbers of each task and updates the weights. Rows are dealt to the
steps of an epoch by a hash of their values, so the model depends neither on
partitions nor on cores. Scoring is plain column arithmetic, so predictions
never leave the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.session import ship_package


@dataclass
class MLPModel:
    features: list[str]
    means: list[float]
    scales: list[float]
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    history: list[tuple[int, float, float]] = field(default_factory=list)

    def value(self) -> Column:
        """The network's output for a row, as a JVM column expression."""
        z = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(self.features, self.means, self.scales)]
        out = F.lit(float(self.b2))
        for j in range(self.w1.shape[1]):
            pre = F.lit(float(self.b1[j]))
            for i, zi in enumerate(z):
                pre = pre + zi * F.lit(float(self.w1[i, j]))
            out = out + F.greatest(pre, F.lit(0.0)) * F.lit(float(self.w2[j]))
        return out

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "scales": self.scales,
                           "w1": self.w1.tolist(), "b1": self.b1.tolist(), "w2": self.w2.tolist(),
                           "b2": float(self.b2)})

    @staticmethod
    def from_json(text: str) -> "MLPModel":
        d = json.loads(text)
        return MLPModel(d["features"], d["means"], d["scales"], np.array(d["w1"]), np.array(d["b1"]),
                        np.array(d["w2"]), d["b2"])


def _flat(w1, b1, w2, b2) -> np.ndarray:
    return np.concatenate([w1.ravel(), b1, w2, [b2]])


def _unflat(v: np.ndarray, p: int, h: int):
    w1 = v[: p * h].reshape(p, h)
    b1 = v[p * h: p * h + h]
    w2 = v[p * h + h: p * h + 2 * h]
    return w1, b1, w2, float(v[-1])


def _forward(x, w1, b1, w2, b2):
    a = x @ w1 + b1
    hdn = np.maximum(a, 0.0)
    return a, hdn, hdn @ w2 + b2


def error_gradient(x: np.ndarray, y: np.ndarray, theta: np.ndarray, hidden: int) -> np.ndarray:
    """Gradient of the summed absolute error by the flat parameters."""
    w1, b1, w2, b2 = _unflat(theta, x.shape[1], hidden)
    a, hdn, out = _forward(x, w1, b1, w2, b2)
    g_out = np.sign(out - y)
    g_a = np.outer(g_out, w2) * (a > 0)
    return _flat(x.T @ g_a, g_a.sum(axis=0), hdn.T @ g_out, g_out.sum())


def _summed(data: DataFrame, theta: np.ndarray, p: int, hidden: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """One pass: the mean gradient over the step's fitting rows, and the mean errors of fitting and validation rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, counts = np.zeros(theta.size), np.zeros(5)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, p)
            y, steps = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            error = np.abs(_forward(x, *_unflat(theta, p, hidden))[2] - y)
            mine, held = steps == step, steps < 0
            gradient += error_gradient(x[mine], y[mine], theta, hidden)
            counts += mine.sum(), (~held).sum(), held.sum(), error[~held].sum(), error[held].sum()
        yield pa.RecordBatch.from_arrays([pa.array([gradient.tolist()]), pa.array([counts.tolist()])], ["gradient", "counts"])

    rows = data.mapInArrow(run, "gradient array<double>, counts array<double>").collect()
    n_step, n_fit, n_val, fit, val = np.sum([r.counts for r in rows], axis=0)
    errors = np.array([fit / max(n_fit, 1), val / n_val if n_val else np.nan])
    return np.sum([r.gradient for r in rows], axis=0) / max(n_step, 1), errors


def train_mlp(rows: DataFrame, features: Sequence[str], target: str, val_flag: str = "is_val",
              hidden: int = 8, epochs: int = 80, learning_rate: float = 0.01, steps_per_epoch: int = 1,
              seed: int = 42) -> MLPModel:
    """Fit the network on rows where ``val_flag`` is false, monitoring the others.

    ``rows`` are the training rows with their validation flag. Features are
    standardised with the fitting rows' mean and population deviation. The
    output starts at the fitting rows' mean target. More steps in an epoch mean
    smaller batches and as many more passes.
    """
    if not (2 <= hidden <= 32 and 1 <= epochs <= 250 and 1e-4 <= learning_rate <= 1e-1):
        raise ValueError("hidden units 2-32, epochs 1-250 and learning rate 1e-4 to 1e-1 are supported")
    feats = list(features)
    p = len(feats)
    stats = rows.where(~F.col(val_flag)).agg(
        *[f(F.col(c).cast("double")) for c in feats for f in (F.avg, F.stddev_pop)], F.avg(target)).first()
    if stats[-1] is None:
        raise ValueError("there are no rows to fit")
    means = [float(stats[2 * i]) for i in range(p)]
    scales = [float(stats[2 * i + 1]) or 1.0 for i in range(p)]
    z = F.array(*[(F.col(c).cast("double") - F.lit(mu)) / F.lit(sd) for c, mu, sd in zip(feats, means, scales)])
    step = F.pmod(F.xxhash64(*feats, target), F.lit(steps_per_epoch)).cast("int")
    data = rows.select(z.alias("x"), F.col(target).cast("double").alias("y"),
                       F.when(F.col(val_flag), -1).otherwise(step).alias("step")).persist()
    ship_package(rows.sparkSession)

    rng = np.random.default_rng(seed)
    lim1, lim2 = np.sqrt(6 / (p + hidden)), 0.1
    theta = _flat(rng.uniform(-lim1, lim1, (p, hidden)), np.zeros(hidden), rng.uniform(-lim2, lim2, hidden), float(stats[-1]))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    history = []
    for t in range(epochs * steps_per_epoch + 1):
        gradient, errors = _summed(data, theta, p, hidden, t % steps_per_epoch)
        if t and t % steps_per_epoch == 0:
            history.append((t // steps_per_epoch, *map(float, errors)))
        if t < epochs * steps_per_epoch:
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient ** 2
            theta = theta - learning_rate * (mean / (1 - 0.9 ** (t + 1))) / (np.sqrt(square / (1 - 0.999 ** (t + 1))) + 1e-7)
    data.unpersist()
    return MLPModel(feats, means, scales, *_unflat(theta, p, hidden), history)


def save_mlp(model: MLPModel, spark, path: str) -> str:
    """Write the weights with the scaler and feature list as one JSON record."""
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.text(path)
    return path


def load_mlp(spark, path: str) -> MLPModel:
    return MLPModel.from_json(spark.read.text(path).first()[0])
