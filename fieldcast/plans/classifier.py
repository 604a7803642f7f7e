"""Crop classifier on frozen image features: embedding, augmentation, training,
scoring and evaluation.

The backbone is frozen, so each image's feature vector is computed once and
stored; the trainable part is one sigmoid unit. Each epoch of its training is
one pass over all examples in which every task sums its gradient.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.hashing import seeded_uniform
from fieldcast.operators.metrics import classifier_metrics
from fieldcast.session import ship_package

IMAGE_SIZE = 160
EMBED_DIM = 32
#: Name that vectors of the default backbone are stored under.
BACKBONE = "random_features_v1"


# ----- embeddings ---------------------------------------------------------------

def latest_embeddings(embeddings: DataFrame) -> DataFrame:
    """One embedding per path: the most recently computed one."""
    return (embeddings.groupBy("path")
            .agg(F.max_by("embedding", "computed_at").alias("embedding"),
                 F.max_by("backbone", "computed_at").alias("backbone"),
                 F.max("computed_at").alias("computed_at")))


def random_feature_backbone(dim: int = EMBED_DIM, pool: int = 8, seed: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """A frozen backbone: pixels scaled to [-1, 1], average-pooled, projected, tanh.

    Deterministic for a seed; stands in where no pretrained network is at
    hand. Any callable mapping (n, 160, 160, 3) uint8 to (n, dim) works.
    """
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(pool * pool * 3, dim)) / np.sqrt(pool * pool * 3)

    def run(batch: np.ndarray) -> np.ndarray:
        n, h, w, c = batch.shape
        pooled = np.empty((n, pool * pool * c))
        for i, image in enumerate(batch):  # one by one, since doubles take eight times the room of pixels
            x = image.astype(np.float64) / 127.5 - 1.0
            pooled[i] = x.reshape(pool, h // pool, pool, w // pool, c).mean(axis=(1, 3)).reshape(-1)
        return np.tanh(pooled @ weights).astype(np.float32)
    return run


def onnx_backbone(model_path: str, input_name: str | None = None) -> Callable[[np.ndarray], np.ndarray]:
    """A backbone from an ONNX file: float input x / 127.5 - 1, output averaged over space."""
    state = {}

    def run(batch: np.ndarray) -> np.ndarray:
        import onnxruntime as ort

        if "s" not in state:
            state["s"] = ort.InferenceSession(model_path)
        sess = state["s"]
        name = input_name or sess.get_inputs()[0].name
        out = sess.run(None, {name: batch.astype(np.float32) / 127.5 - 1.0})[0]
        return out.reshape(out.shape[0], -1, out.shape[-1]).mean(axis=1) if out.ndim > 2 else out
    return run


def embed_images(normalized: DataFrame, backbone: Callable[[np.ndarray], np.ndarray] | None = None,
                 backbone_name: str = BACKBONE, existing: DataFrame | None = None,
                 batch_size: int = 64) -> DataFrame:
    """One feature vector per decodable image, skipping paths already embedded.

    ``normalized`` holds path, status and 160 x 160 RGB ``pixels``. Images are
    run through the backbone in Arrow batches on executors.
    """
    net = backbone or random_feature_backbone()
    todo = normalized.where(F.col("status") == "ok").select("path", "pixels")
    if existing is not None:
        todo = todo.join(existing.where(F.col("backbone") == backbone_name).select("path"), "path", "left_anti")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for s in range(0, len(pdf), batch_size):
                part = pdf.iloc[s: s + batch_size]
                arr = np.stack([np.frombuffer(b, dtype=np.uint8).reshape(IMAGE_SIZE, IMAGE_SIZE, 3)
                                for b in part["pixels"]])
                emb = net(arr)
                yield pd.DataFrame({"path": part["path"].to_numpy(), "embedding": list(emb.astype(np.float32))})

    ship_package(normalized.sparkSession)
    out = todo.mapInPandas(run, "path string, embedding array<float>")
    return out.select("path", F.lit(backbone_name).alias("backbone"), "embedding",
                      F.current_timestamp().alias("computed_at"))


# ----- augmentation ---------------------------------------------------------------

def _affine(img: np.ndarray, flip: bool, turns: float, zoom: float) -> np.ndarray:
    """Flip, rotate by ``turns`` of a full turn and zoom, sampling with reflection."""
    h, w, _ = img.shape
    if flip:
        img = img[:, ::-1]
    theta = 2 * np.pi * turns
    cy, cx = (h - 1) / 2, (w - 1) / 2
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    ys, xs = (yy - cy) / zoom, (xx - cx) / zoom
    src_y = np.cos(theta) * ys + np.sin(theta) * xs + cy
    src_x = -np.sin(theta) * ys + np.cos(theta) * xs + cx

    def reflect(v, n):
        period = 2 * n
        v = np.mod(np.rint(v).astype(int), period)
        return np.where(v >= n, period - 1 - v, v)
    return img[reflect(src_y, h), reflect(src_x, w)]


def augment_images(train_images: DataFrame, copies: int = 2, seed: int = 42, max_turn: float = 0.08,
                   max_zoom: float = 0.10) -> DataFrame:
    """Randomly flipped, rotated (up to +-max_turn of a turn) and zoomed copies.

    Parameters come from seeded hashes of (path, copy), so reruns repeat.
    ``train_images`` holds source_path and 160 x 160 RGB ``pixels``.
    """
    rows = train_images.select("source_path", "pixels").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    key = ["source_path", "copy"]
    rows = rows.withColumns({
        "flipped": seeded_uniform(seed, key, "flip") < 0.5,
        "rotation_turns": (seeded_uniform(seed, key, "rotate") * 2 - 1) * max_turn,
        "zoom": 1 + (seeded_uniform(seed, key, "zoom") * 2 - 1) * max_zoom,
    })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                img = np.frombuffer(r.pixels, dtype=np.uint8).reshape(IMAGE_SIZE, IMAGE_SIZE, 3)
                aug = _affine(img, bool(r.flipped), float(r.rotation_turns), float(r.zoom))
                out.append((r.source_path, int(r.copy), bool(r.flipped), float(r.rotation_turns), float(r.zoom),
                            np.ascontiguousarray(aug).tobytes()))
            yield pd.DataFrame(out, columns=["source_path", "copy", "flipped", "rotation_turns", "zoom", "pixels"])

    ship_package(train_images.sparkSession)
    return rows.mapInPandas(run, "source_path string, copy int, flipped boolean, rotation_turns double, "
                                 "zoom double, pixels binary")


# ----- training, scoring, evaluation --------------------------------------------------

def training_examples(embeddings: DataFrame, split_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Latest embedding per path joined to its class index and split."""
    latest = latest_embeddings(embeddings)
    return (latest.join(split_rows.select("path", "class_name", "split"), "path")
            .join(vocabulary, "class_name")
            .select("path", "split", F.col("class_index").alias("label"), "embedding"))


@dataclass
class CropClassifier:
    """A sigmoid unit on an embedding; ``history`` has (epoch, split, n, loss, accuracy) of its training."""

    weights: list[float]
    bias: float
    history: list[tuple[int, str, int, float | None, float | None]] = field(default_factory=list)


def summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One pass over (embedding, label, part): ``sums`` of every Arrow batch, added up; empty without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [sums(b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1).astype(np.float64),
                      b.column(1).to_numpy(), b.column(2).to_numpy(zero_copy_only=False)) for b in batches if len(b)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tolist()])], ["sums"])

    found = [r.sums for r in rows.mapInArrow(run, "sums array<double>").collect()]
    return np.sum(found, axis=0) if found else np.empty(0)


def adam(theta: np.ndarray, learning_rate: float) -> Callable[[np.ndarray], np.ndarray]:
    """A function from the next gradient to the next parameters, by Adam's update rule."""
    moving, moving_square, steps = np.zeros_like(theta), np.zeros_like(theta), 0

    def step(gradient: np.ndarray) -> np.ndarray:
        nonlocal theta, moving, moving_square, steps
        steps += 1
        moving = 0.9 * moving + 0.1 * gradient
        moving_square = 0.999 * moving_square + 0.001 * gradient ** 2
        theta = theta - learning_rate * (moving / (1 - 0.9 ** steps)) / (np.sqrt(moving_square / (1 - 0.999 ** steps)) + 1e-7)
        return theta
    return step


def fit_classifier(examples: DataFrame, epochs: int = 50, learning_rate: float = 0.1,
                   penalty: float = 0.01) -> CropClassifier:
    """Fit the unit on the 'train' rows with one Adam step an epoch, and score 'train' and 'val' after each.

    Embeddings are standardised with the training rows' mean and deviation;
    ``penalty`` is the weight of the squared weights. Rows without an
    embedding are left out.
    """
    rows = examples.where(F.col("split").isin("train", "val") & F.col("embedding").isNotNull()).select(
        "embedding", F.col("label").cast("double").alias("label"), (F.col("split") == "train").alias("train"))
    ship_package(examples.sparkSession)
    totals = summed(rows, lambda x, y, train: np.concatenate(([train.sum()], x[train].sum(0), (x[train] ** 2).sum(0))))
    if not totals.size or not totals[0]:
        raise ValueError("there are no rows to fit")
    n, (mean, square) = totals[0], totals[1:].reshape(2, -1) / totals[0]
    spread = square - mean ** 2
    scale = np.sqrt(np.where(spread > 1e-9 * square, spread, 1.0))

    theta = np.zeros(mean.size + 1)
    step, history = adam(theta, learning_rate), []
    for epoch in range(epochs + 1):
        def sums(x: np.ndarray, y: np.ndarray, train: np.ndarray, theta: np.ndarray = theta) -> np.ndarray:
            z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
            p = 1 / (1 + np.exp(-z @ theta))
            sure = np.clip(p, 1e-7, 1 - 1e-7)
            loss, right = -np.log(np.where(y == 1, sure, 1 - sure)), (p >= 0.5) == (y == 1)
            scores = [v for rows in (train, ~train) for v in (rows.sum(), loss[rows].sum(), right[rows].sum())]
            return np.concatenate((scores, (p - y)[train] @ z[train]))

        totals = summed(rows, sums)
        if epoch:
            for split, (count, loss, right) in zip(("train", "val"), totals[:6].reshape(2, 3).tolist()):
                history.append((epoch, split, int(count), *((loss / count, right / count) if count else (None, None))))
        if epoch < epochs:
            gradient = totals[6:] / n + penalty * np.append(theta[:-1], 0.0)
            theta = step(gradient)
    weights = theta[:-1] / scale
    return CropClassifier(weights.tolist(), float(theta[-1] - weights @ mean), history)


def class_one_probability(model: CropClassifier, df: DataFrame, out_col: str = "probability") -> DataFrame:
    """Add the probability of class 1, computed from ``embedding`` by column arithmetic."""
    terms = F.zip_with("embedding", F.lit(model.weights), lambda x, w: x.cast("double") * w)
    return df.withColumn(out_col, 1 / (1 + F.exp(-F.aggregate(terms, F.lit(model.bias), lambda a, b: a + b))))


def learning_history(spark: SparkSession, model: CropClassifier) -> DataFrame:
    """Loss and accuracy on the training and validation photos after each epoch."""
    return spark.createDataFrame(model.history, "epoch int, split string, n long, loss double, accuracy double")


def save_classifier(model: CropClassifier, vocabulary: DataFrame, path: str) -> str:
    """Save the weights, the history and the class list as JSON records below ``path``."""
    spark = vocabulary.sparkSession
    unit = json.dumps({"weights": model.weights, "bias": model.bias})
    spark.createDataFrame([(unit,)], "model string").coalesce(1).write.text(f"{path}/model")
    learning_history(spark, model).coalesce(1).write.json(f"{path}/history")
    vocabulary.orderBy("class_index").coalesce(1).write.json(f"{path}/class_names")
    return path


def load_classifier(spark: SparkSession, path: str) -> tuple[CropClassifier, DataFrame]:
    """The saved unit, without its history, and its class list."""
    vocab = spark.read.schema("class_index int, class_name string").json(f"{path}/class_names")
    return CropClassifier(**json.loads(spark.read.text(f"{path}/model").first()[0])), vocab


def decode_predictions(scored: DataFrame, vocabulary: DataFrame, prob_col: str = "raw_probability_class_1") -> DataFrame:
    """Class 1 when p >= 0.5 (confidence p), else class 0 (confidence 1 - p), named by the vocabulary."""
    idx = F.when(F.col(prob_col) >= 0.5, 1).otherwise(0)
    labels = vocabulary.select(F.col("class_index").alias("_idx"), F.col("class_name").alias("predicted_label"))
    out = scored.withColumn("_idx", idx).join(labels, "_idx", "left")
    return out.withColumn("confidence", F.when(F.col("_idx") == 1, F.col(prob_col))
                          .otherwise(1 - F.col(prob_col))).drop("_idx")


def classify(model: CropClassifier, vocabulary: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Label every embedded image: predicted crop, confidence and raw class-1 probability."""
    latest = latest_embeddings(embeddings).select("path", "embedding")
    scored = class_one_probability(model, latest, "raw_probability_class_1")
    out = decode_predictions(scored, vocabulary)
    return out.select(F.col("path").alias("image"), "predicted_label", "confidence", "raw_probability_class_1")


def evaluate(predictions: DataFrame, split: str = "test") -> DataFrame:
    """Accuracy and mean binary cross-entropy of one split's predictions."""
    return classifier_metrics(predictions, "label", "probability").select(
        F.lit(split).alias("split"), "n", "accuracy", "log_loss")

