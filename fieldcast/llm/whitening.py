"""Whitened embeddings: principal components found by slicing the spectrum of the covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.session import ship_package

#: Entries are scaled and rounded down to whole numbers, then moved by a constant.
SCALE, SHIFT = 64, 1_000_000
#: Entries at least this large have no exact whole number in double precision.
LARGEST = 2.0 ** 46
#: Of the largest absolute row sum: eigenvalues below count as zero, and how close a count must confirm an eigenvalue.
ZERO, CONFIRMED = 1e-13, 1e-11
ROWS = 1000


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    By Sylvester's law of inertia, these are the positive pivots of a factorisation
    LDLᵀ of ``matrix - bound * I``. The largest entry left is the pivot; where it lies
    off the diagonal, its two rows make one pivot block with one eigenvalue of each sign.
    """
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        row, column = divmod(int(size.argmax()), len(rest))
        if not size[row, column]:
            break
        best = int(size.diagonal().argmax())
        pivots = [best] if size[best, best] >= 0.64 * size[row, column] else [row, column]
        above += 1 if len(pivots) == 2 else int(rest[best, best] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _quotient_iteration(matrix: np.ndarray, start: float, known: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``start``, at right angles to the known vectors."""
    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        vector = np.linalg.solve(matrix - (shift + 1e-16 * size) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= known @ (known.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(len(known.T)).standard_normal(len(matrix))
    for _ in range(3):
        vector = solved(start, vector)
    value = vector @ matrix @ vector
    for _ in range(10):
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * size:
            break
        vector = solved(value, vector)
        value = vector @ matrix @ vector
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Counts of eigenvalues above a bound close an interval around each eigenvalue.
    Quotient iteration then finds it, and counts on both sides of the result
    confirm its number. Equal eigenvalues get vectors at right angles.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    near = CONFIRMED * size
    counts = {ZERO * size: eigenvalues_above(matrix, ZERO * size), 2 * size: 0}
    values, vectors = [], np.empty((len(matrix), 0))
    for number in range(1, min(most, counts[ZERO * size]) + 1):
        while True:
            low = max(bound for bound, above in counts.items() if above >= number)
            high = min(bound for bound, above in counts.items() if above < number)
            middle, alone = (low + high) / 2, counts[low] - counts[high] == 1
            if alone or high - low <= near:
                value, vector = _quotient_iteration(matrix, middle, vectors, size)
                if low - near <= value <= high + near:
                    break
                if high - low <= near:
                    raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
            counts[middle] = eigenvalues_above(matrix, middle)
        if not eigenvalues_above(matrix, value + near) < number <= eigenvalues_above(matrix, value - near):
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _grid(column: pa.ListArray) -> np.ndarray:
    """Whole numbers of a batch of vectors of one length."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(column), -1) + SHIFT


def _summed(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the table that each gives; a task sends on one table only."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(table(_grid(batch.column(0))) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    kind = "bigint" if table(np.full((1, 1), SHIFT)).dtype == np.int64 else "double"
    added = (vectors.select("vector").mapInArrow(sums, f"i int, row array<{kind}>")
             .select("i", F.posexplode("row").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    i, j = added.column("i").to_numpy(), added.column("j").to_numpy()
    result = np.zeros((i.max() + 1, j.max() + 1), np.int64 if kind == "bigint" else np.float64)
    result[i, j] = added.column("value").to_numpy()
    return result


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> DataFrame:
    """Each usable vector along the leading principal components, scaled to unit variance.

    Returns one row per vector and component: the id, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted), ``deviation`` (n² times the squared
    distance to the mean, exact; null where a long can't hold it), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).

    All vectors are fitted. Left out are null vectors, those with null, non-finite
    or extremely large entries (2**46 and more), and those that don't have the
    commonest length. Components without variance don't exist, so equal vectors,
    or one alone, give no rows. Repeated rows count and come back each time.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, shift, axes = shared.value
        found = axes.shape[1]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                x = _grid(part.column(1))
                distance = n * x - sums
                deviation = pa.array((distance * distance).sum(axis=1), mask=(distance.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
                whitened = (x - centre - shift) @ axes
                each = np.repeat(np.arange(len(part)), found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(part))),
                     deviation.take(pa.array(each)), pa.array(whitened.ravel())], ["id", "component", "deviation", "whitened"])

    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    # Comparisons with null are null, and NaN counts as larger than any number.
    usable = rows.where((F.size("vector") > 0) & F.coalesce(F.forall("vector", lambda x: F.abs(x) < LARGEST), F.lit(False)))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    n, size = (common["count"], common["size"]) if common else (0, 0)
    usable = usable.where(F.size("vector") == size)

    values, axes, total, error = np.empty(0), np.empty((size, 0)), 1.0, 0.0
    sums = centre = shift = np.zeros(size, np.int64)
    if n:
        sums = _summed(usable, lambda x: x.sum(axis=0, keepdims=True))[0]
        # Products of distances to the nearest whole centre are whole too, so their sums don't depend on order.
        centre = np.rint(sums / n).astype(np.int64)
        shift = (sums - n * centre) / n
        products = _summed(usable, lambda x: (x - centre).astype(float).T @ (x - centre).astype(float))
        covariance = products / n - np.outer(shift, shift)
        total = float(np.trace(covariance))
        values, directions = leading_eigenpairs(covariance, most)
        axes = directions / np.sqrt(values)
        error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0.0))
    shared = spark.sparkContext.broadcast((centre, shift, axes))
    explained = F.array(*map(F.lit, (values / total).tolist())) if len(values) else F.array(F.lit(None).cast("double"))
    whitened = usable.mapInArrow(project, f"id {id_type}, component int, deviation bigint, whitened double")
    return whitened.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"))
