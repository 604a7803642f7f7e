"""Quality of texts: support vectors over n-gram indicators that are scaled by log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.pieces import slices
from fieldcast.llm.tables import stored
from fieldcast.llm.toxicity import held_out
from fieldcast.session import ship_package

#: An n-gram is a run of one to so many UTF-8 bytes, counted in one of 2 ** BUCKET_BITS buckets.
LONGEST, BUCKET_BITS = 4, 18
BLOCK_BYTES = 1 << 20
#: Bound of a row's dual variable, passes over the rows, and the violation at which they end.
COST, PASSES, TOLERANCE = 10.0, 60, 0.02
#: One labelled text in so many only calibrates the score.
CALIBRATING = 5


class QualityModel(NamedTuple):
    """Margin = bias + sum of a text's ``weights`` / root of the sum of its ``squares``; the score is its logistic."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))

    def margin(self, grams: np.ndarray) -> float:
        return self.bias + self.weights[grams].sum() / np.sqrt(self.squares[grams].sum() or 1.0)


def gram_buckets(text: bytes | None) -> np.ndarray:
    """The distinct buckets of all n-grams of a whole text, which is read in blocks."""
    found = np.zeros(1 << BUCKET_BITS, bool)
    text = text or b""
    for start in range(0, len(text), BLOCK_BYTES):
        block = np.frombuffer(text[start:start + BLOCK_BYTES + LONGEST - 1], np.uint8).astype(np.uint32)
        code = np.zeros(len(block), np.uint32)
        for n in range(1, min(LONGEST, len(block)) + 1):
            code = code[:len(block) - n + 1] * np.uint32(0x9E3779B1) + block[n - 1:] + np.uint32(1)
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            found[mixed >> np.uint32(32 - BUCKET_BITS)] = True
    return np.flatnonzero(found).astype(np.int32)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share of good texts over its share of the others, smoothed by one."""
    counts = np.ones((2, 1 << BUCKET_BITS))
    for grams, label in zip(texts, good):
        counts[int(label), grams] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def dual_descent(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by coordinate descent on one dual variable per text.

    Each text is its scaled indicators at length 1, with a constant 1 for the
    bias, so every coordinate step divides by 2. The weights are kept already
    multiplied by the ratios: a text's margin is then a plain sum.
    """
    squares, sign = ratios ** 2, np.where(good, 1.0, -1.0)
    norms = np.array([np.sqrt(squares[grams].sum() or 1.0) for grams in texts])
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(texts))
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        worst = 0.0
        for i in random.permutation(len(texts)):
            grams = texts[i]
            slope = sign[i] * (weights[grams].sum() / norms[i] + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                worst = max(worst, abs(step))
                weights[grams] += step / norms[i] * squares[grams]
                bias += step
                dual[i] = new
        if worst < TOLERANCE:
            break
    return weights, bias


def logistic_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset whose logistic fits the labels best, by Newton's method on smoothed targets."""
    n_good = good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    line, x = np.array([1.0, 0.0]), np.column_stack((margins, np.ones(len(margins))))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (line - (1, 0)))
        line = line - step * min(1.0, 2 / np.abs(step).max(initial=1e-12))
    return max(line[0], 0.0), line[1]


def fit_rows(texts: list[np.ndarray], good: np.ndarray) -> QualityModel | None:
    """A model from the texts' buckets and labels; None unless there are texts of both kinds."""
    if good.all() or not good.any():
        return None
    aside = np.zeros(len(good), bool)
    for label in (False, True):  # in both kinds, so that neither part lacks one
        aside[np.flatnonzero(good == label)[CALIBRATING - 1::CALIBRATING]] = True
    fitted = ~aside
    ratios = log_count_ratios([t for t, f in zip(texts, fitted) if f], good[fitted])
    weights, bias = dual_descent([t for t, f in zip(texts, fitted) if f], good[fitted], ratios)
    plain = QualityModel(weights, ratios ** 2, bias, 1.0, 0.0)
    line = (1.0, 0.0)
    if len(np.unique(good[aside])) == 2:
        line = logistic_line(np.array([plain.margin(t) for t, a in zip(texts, aside) if a]), good[aside])
    return plain._replace(slope=float(line[0]), offset=float(line[1]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 20_000) -> QualityModel | None:
    """Learn from at most ``sample_rows`` labelled texts outside the held-out fifth.

    The buckets of their n-grams are found in parallel. The descent changes one
    text's variable after the other, so it runs in one task, whose input the
    sample bounds.
    """
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 500):
                grams = [gram_buckets(t) for t in part.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(grams, pa.list_(pa.int32()))], ["good", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            grams = batch.column(1)
            values, ends = grams.values.to_numpy(), grams.offsets.to_numpy()
            texts += [values[a:b] for a, b in zip(ends, ends[1:])]
            good.append(batch.column(0).to_numpy(zero_copy_only=False))
        model = fit_rows(texts, np.concatenate(good)) if good else None
        yield pa.RecordBatch.from_pylist([] if model is None else [model._asdict()], pa.schema(
            [("weights", pa.list_(pa.float64())), ("squares", pa.list_(pa.float64())),
             *((name, pa.float64()) for name in ("bias", "slope", "offset"))]))

    known = (labels.where("quality is not null").groupBy(F.col("doc_id").alias("known_id"))
             .agg(F.max("quality").alias("quality")).where(~held_out(F.col("known_id")))
             .orderBy(F.xxhash64("known_id"), "known_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = (texts.join(F.broadcast(known), texts.id == known.known_id)
              .select((F.col("quality") > 0).alias("good"), F.coalesce("text", F.lit("")).alias("text")))
    grams = stored(sample.mapInArrow(buckets, "good boolean, grams array<int>"), "labelled-grams")
    fields = "weights array<double>, squares array<double>, bias double, slope double, offset double"
    found = grams.coalesce(1).mapInArrow(fit, fields).toArrow()
    if not found.num_rows:
        return None
    row = {name: found.column(name)[0] for name in QualityModel._fields}
    return QualityModel(*(v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py() for v in row.values()))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score >= ``threshold``).

    Only the text enters the score, so repeated rows score alike. Null texts are
    empty, and empty ones score what the bias gives. Without labelled texts of
    both kinds nothing can be learned, and every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, 500):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                scores = [0.5 if model is None else QualityModel(*model).score(gram_buckets(t)) for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    ship_package(docs.sparkSession)
    model = fit_quality(docs, labels, id_col, text_col, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(None if model is None else tuple(model))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
