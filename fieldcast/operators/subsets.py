"""Cross-validated least squares over every feature subset, from fold Gram matrices.

For ``z = [1, x_1 ... x_p, y]`` the Gram matrix ``G_f = sum z z'`` of each fold
is enough to fit any subset on the other folds and score it on fold ``f``:
training uses ``A = sum_g G_g - G_f``; for subset columns ``S`` (intercept
included) ``beta = A[S,S]^-1 A[S,y]``, ``SSE = G_f[y,y] - 2 beta'G_f[S,y] +
beta'G_f[S,S] beta`` and ``SST = G_f[y,y] - G_f[1,y]^2 / n_f``. The rows are
read once, for the fold Gram matrices; every subset then costs only a small
solve, done in NumPy batches on executors. Where many groups need every subset,
the subsets share their elimination steps instead (:func:`evaluate_all`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.operators import linear as lin
from fieldcast.session import ship_package

RESULT_SCHEMA = ("n_features int, features string, cv_r2_mean double, cv_r2_std double, "
                 "cv_rmse_mean double, cv_rmse_std double")


def size_range(n_candidates: int, min_features: int = 1, max_features: int | None = 0) -> tuple[int, int]:
    """Subset sizes searched: min at least 1; max capped at the count, 0/None meaning all."""
    lo = max(1, int(min_features or 1))
    hi = n_candidates if not max_features else min(int(max_features), n_candidates)
    if lo > hi:
        raise ValueError(f"no subset sizes between {lo} and {hi}")
    return lo, hi


def feature_subsets(spark, n_candidates: int, min_features: int = 1, max_features: int | None = 0,
                    partitions: int | None = None) -> DataFrame:
    """One row per subset, held as a bitmask ``mask`` (bit i = candidate i)."""
    lo, hi = size_range(n_candidates, min_features, max_features)
    n = partitions or spark.sparkContext.defaultParallelism
    masks = spark.range(1, 1 << n_candidates, numPartitions=n).withColumnRenamed("id", "mask")
    return masks.where(F.bit_count("mask").between(lo, hi))


def fold_grams(rows: DataFrame, features: Sequence[str], target: str, fold_col: str = "fold",
               groups: Sequence[str] = ()) -> DataFrame:
    """Raw Gram matrix of [1, features..., target] and the row count per (groups, fold)."""
    cols = [*features, target]
    z = rows.select(*groups, fold_col, *[F.col(c).cast("double").alias(f"_z{i}") for i, c in enumerate(cols)])
    return z.groupBy(*groups, fold_col).agg(F.count(F.lit(1)).alias("_n"),
                                            *lin.gram_aggregates([f"_z{i}" for i in range(len(cols))]))


def centre_grams(g: np.ndarray) -> np.ndarray:
    """Fold Gram matrices of [1, x..., y] re-expressed around the overall means, which keeps later sums exact."""
    total = g.sum(axis=0)
    shift = np.eye(g.shape[1])
    shift[1:, 0] = -total[0, 1:] / total[0, 0]
    return np.einsum("ij,fjk,lk->fil", shift, g, shift)


def fold_products(grams: np.ndarray, fold: int) -> tuple[float, float, np.ndarray, np.ndarray]:
    """One fold's row count and total sum of squares, and the cross-products of [x..., y] around the other folds' means.

    The first matrix is of the other folds' rows, the second of the fold's own.
    """
    own = grams[fold]
    _, mean, train = lin.centred(np.delete(grams, fold, axis=0).sum(axis=0))
    n, total = own[0, 0], own[0, 1:]
    test = own[1:, 1:] - np.outer(total, mean) - np.outer(mean, total) + n * np.outer(mean, mean)
    return n, own[-1, -1] - own[0, -1] ** 2 / n, train, test


def r_squared(sse: np.ndarray, sst: float) -> np.ndarray:
    """R² of fits with these squared errors; of a constant target 1 for an exact fit, else 0."""
    return 1 - sse / sst if sst > 0 else np.where(np.abs(sse) <= 1e-12, 1.0, 0.0)


def metrics(r2: np.ndarray, rmse: np.ndarray) -> np.ndarray:
    """Columns r2_mean, r2_std, rmse_mean, rmse_std over the folds, the first axis."""
    return np.stack((r2.mean(axis=0), r2.std(axis=0), rmse.mean(axis=0), rmse.std(axis=0)), axis=1)


def evaluate_masks(masks: np.ndarray, grams: np.ndarray, p: int) -> np.ndarray:
    """CV metrics of each subset mask: columns r2_mean, r2_std, rmse_mean, rmse_std.

    ``grams`` has shape (folds, p + 2, p + 2) in the order [1, x..., y]. Each
    fold is scored by the fit on the sum of the other folds' matrices.
    """
    bits = ((masks[:, None] >> np.arange(p)[None, :]) & 1).astype(bool)
    sizes = bits.sum(axis=1)
    r2, rmse = np.empty((len(grams), len(masks))), np.empty((len(grams), len(masks)))
    for fold in range(len(grams)):
        n, sst, train, test = fold_products(grams, fold)
        independent = lin.well_conditioned(train[:p, :p])
        for k in np.unique(sizes):
            sel = np.nonzero(sizes == k)[0]
            idx = np.nonzero(bits[sel])[1].reshape(len(sel), k)
            square = idx[:, :, None], idx[:, None, :]
            beta = lin.solve_ols(train[square], train[idx, p], independent)
            sse = (test[p, p] - 2 * np.einsum("mi,mi->m", beta, test[idx, p])
                   + np.einsum("mi,mij,mj->m", beta, test[square], beta, optimize=True))
            r2[fold, sel] = r_squared(sse, sst)
            rmse[fold, sel] = np.sqrt(np.maximum(sse, 0) / n)
    return metrics(r2, rmse)


def evaluate_all(grams: np.ndarray, p: int, least: float = 1e-9) -> np.ndarray:
    """:func:`evaluate_masks` of every mask from 0 to 2^p - 1, the row number being the mask.

    Taking a feature into a fit leaves of each later column what the feature
    doesn't explain. Carried through all features, this leaves of the target the
    errors of the fit, so no subset needs a solve of its own, and subsets
    that agree in their first features share those steps. A feature that the
    others explain adds nothing. Where that holds in the training rows but not
    in the scored fold, the subset is left to :func:`evaluate_masks`.
    """
    r2, rmse = np.empty((len(grams), 1 << p)), np.empty((len(grams), 1 << p))
    unsure = np.zeros(1 << p, dtype=bool)
    for fold in range(len(grams)):
        n, sst, train, test = fold_products(grams, fold)
        spread = np.sqrt(np.maximum(np.diag(train), 0))
        varies = spread > 0
        scale = np.append(np.where(varies, spread, 1.0)[:p], 1.0)
        a, t = (train / np.outer(scale, scale))[None], (test / np.outer(scale, scale))[None]
        differs = np.zeros(1, dtype=bool)
        for feature in range(p):
            pivot, row, own, own_row = a[:, 0, 0], a[:, 0, 1:], t[:, 0, 0], t[:, 0, 1:]
            explained = pivot <= least
            share = np.where(explained[:, None], 0.0, row / np.where(explained, 1.0, pivot)[:, None])[:, :, None]
            mixed = share * (own_row - 0.5 * own[:, None] * share[:, :, 0])[:, None, :]
            a, t = a[:, 1:, 1:], t[:, 1:, 1:]
            a = np.concatenate((a, a - share * row[:, None, :]))
            t = np.concatenate((t, t - mixed - mixed.transpose(0, 2, 1)))
            differs = np.concatenate((differs, differs | (explained & (own > least) & varies[feature])))
        sse = t[:, 0, 0]
        r2[fold], rmse[fold] = r_squared(sse, sst), np.sqrt(np.maximum(sse, 0) / n)
        unsure |= differs
    found, left = metrics(r2, rmse), np.nonzero(unsure)[0]
    if len(left):
        found[left] = evaluate_masks(left, grams, p)
    return found


def grams_to_arrays(grams: DataFrame, n_cols: int, fold_col: str = "fold") -> tuple[np.ndarray, np.ndarray]:
    """Collect the (few) fold Gram rows into arrays ordered by fold."""
    rows = sorted(grams.collect(), key=lambda r: r[fold_col])
    g = np.stack([lin.gram_from_row(r.asDict(), n_cols) for r in rows])
    return g, np.array([float(r["_n"]) for r in rows])


def search(spark, rows: DataFrame, features: Sequence[str], target: str, fold_col: str = "fold",
           min_features: int = 1, max_features: int | None = 0, partitions: int | None = None) -> DataFrame:
    """One result row per subset of ``features`` with size in range.

    One pass over the rows builds the fold Gram matrices; only those (a few
    KB) reach the driver and, through the task closure, the executors.
    """
    feats = list(features)
    p = len(feats)
    g, counts = grams_to_arrays(fold_grams(rows, feats, target, fold_col), p + 1)
    g = centre_grams(g)
    names = np.array(feats)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            masks = pdf["mask"].to_numpy(dtype=np.int64)
            if len(masks) == 0:
                continue
            m = evaluate_masks(masks, g, p)
            bits = ((masks[:, None] >> np.arange(p)[None, :]) & 1).astype(bool)
            yield pd.DataFrame({
                "n_features": bits.sum(axis=1).astype(np.int32),
                "features": [", ".join(names[b]) for b in bits],
                "cv_r2_mean": m[:, 0], "cv_r2_std": m[:, 1],
                "cv_rmse_mean": m[:, 2], "cv_rmse_std": m[:, 3]})

    masks = feature_subsets(spark, p, min_features, max_features, partitions)
    ship_package(spark)
    return masks.mapInPandas(run, RESULT_SCHEMA)


def ranked(results: DataFrame) -> list:
    """Order of the ranking: best mean R² first, then lower RMSE, fewer features, name."""
    return [F.col("cv_r2_mean").desc(), F.col("cv_rmse_mean").asc(), F.col("n_features").asc(),
            F.col("features").asc()]


def top_subsets(results: DataFrame, k: int = 15) -> DataFrame:
    """The best ``k`` subsets numbered 1..k; rank 1 is the chosen subset."""
    top = results.orderBy(*ranked(results)).limit(k)
    # ``top`` holds at most k rows, so a global window over it is cheap.
    w = Window.orderBy(*ranked(results))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "n_features", "features", "cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std")


def best_subset_per_group(rows: DataFrame, features: Sequence[str], target: str, groups: Sequence[str],
                          fold_col: str = "fold", min_features: int = 1, max_features: int | None = 0) -> DataFrame:
    """Winning subset per group (for example, per site) of each group's own CV search.

    Each group's fold Gram matrices (k small matrices) are packed into one
    row, from which a task scores all subsets together (:func:`evaluate_all`).
    The winner has the best mean R², then lower mean RMSE, fewer features,
    then the first feature names.
    """
    feats = list(features)
    p = len(feats)
    lo, hi = size_range(p, min_features, max_features)
    m = p + 2
    grams = fold_grams(rows, feats, target, fold_col, groups)
    flat = F.array(*[F.col(f"g_{i}_{j}") for i in range(m) for j in range(i, m)])
    packed = (grams.groupBy(*groups)
              .agg(F.sort_array(F.collect_list(F.struct(F.col(fold_col).alias("fold"),
                                                        F.col("_n").cast("double").alias("n"),
                                                        flat.alias("g")))).alias("folds")))
    spark = rows.sparkSession
    tasks = packed.repartition(max(spark.sparkContext.defaultParallelism, 1), *groups)
    names = np.array(feats)
    tri = [(i, j) for i in range(m) for j in range(i, m)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = ((np.arange(1 << p)[:, None] >> np.arange(p)) & 1).astype(bool)
        sizes = bits.sum(axis=1)
        masks = np.nonzero((sizes >= lo) & (sizes <= hi))[0]
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                folds = sorted(rec["folds"], key=lambda f: f["fold"])
                g = np.zeros((len(folds), m, m))
                for k, f in enumerate(folds):
                    for v, (i, j) in zip(f["g"], tri):
                        g[k, i, j] = g[k, j, i] = 0.0 if v is None else v
                res = evaluate_all(centre_grams(g), p)[masks]
                order = np.stack((-res[:, 0], res[:, 2], sizes[masks]))
                best = np.lexsort(order[::-1])[0]
                tied = masks[(order == order[:, best, None]).all(axis=0)]
                row = {gc: rec[gc] for gc in groups}
                row.update({"n_rows": int(sum(f["n"] for f in folds)), "n_features": int(sizes[masks[best]]),
                            "features": min(", ".join(names[bits[mask]]) for mask in tied),
                            "cv_r2_mean": float(res[best, 0]), "cv_rmse_mean": float(res[best, 2])})
                out.append(row)
            yield pd.DataFrame(out, columns=[*groups, "n_rows", "n_features", "features",
                                             "cv_r2_mean", "cv_rmse_mean"])

    key_schema = ", ".join(f"{g} long" for g in groups)
    schema = f"{key_schema}, n_rows long, n_features int, features string, cv_r2_mean double, cv_rmse_mean double"
    ship_package(spark)
    return tasks.mapInPandas(run, schema)
