"""The Gram-based fits against NumPy's least squares on rank-deficient data."""

from __future__ import annotations

import numpy as np
import pytest

from fieldcast.operators import subsets
from fieldcast.operators.subsets import centre_grams, evaluate_all, evaluate_masks


def scores_by_lstsq(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> tuple[float, float]:
    r2, rmse = [], []
    for k in np.unique(fold):
        train, test = fold != k, fold == k
        mean = x[train].mean(axis=0)
        beta = np.linalg.lstsq(x[train] - mean, y[train] - y[train].mean(), rcond=1e-9)[0]
        error = y[test] - y[train].mean() - (x[test] - mean) @ beta
        r2.append(1 - (error ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum())
        rmse.append(np.sqrt((error ** 2).mean()))
    return np.mean(r2), np.mean(rmse)


def one_fold_only(rng: np.random.Generator) -> np.ndarray:
    """200 rows whose last feature varies in the first fold alone."""
    x = rng.normal(size=(200, 4))
    x[np.arange(200) % 5 != 0, 3] = 2.0
    return x


@pytest.mark.parametrize("rows", ["fewer_rows_than_features", "one_fold_only", "regular"])
def test_scores_equal_lstsq(rows):
    rng = np.random.default_rng(5)
    x = {"fewer_rows_than_features": lambda: rng.normal(20, 5, size=(12, 17)), "one_fold_only": lambda: one_fold_only(rng),
         "regular": lambda: rng.normal(100, 3, size=(300, 6))}[rows]()
    y = x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=len(x))
    fold, p = np.arange(len(x)) % 5, x.shape[1]
    z = np.column_stack((np.ones(len(x)), x, y))
    grams = np.stack([z[fold == k].T @ z[fold == k] for k in range(5)])
    masks = np.array([(1 << p) - 1, 3, 1 << (p - 1)])
    got = evaluate_masks(masks, centre_grams(grams), p)
    for mask, row in zip(masks, got):
        chosen = ((mask >> np.arange(p)) & 1).astype(bool)
        assert (row[0], row[2]) == pytest.approx(scores_by_lstsq(x[:, chosen], y, fold), rel=1e-5, abs=1e-6)


def doubled(rng: np.random.Generator) -> np.ndarray:
    """200 rows with a constant feature and one that is the sum of two others."""
    x = rng.normal(20, 5, size=(200, 6))
    x[:, 2], x[:, 4] = 7.0, x[:, 0] + x[:, 1]
    return x


@pytest.mark.parametrize("rows", ["fewer_rows_than_features", "one_fold_only", "doubled", "regular"])
def test_all_subsets_at_once_equal_lstsq(rows, monkeypatch):
    rng = np.random.default_rng(6)
    x = {"fewer_rows_than_features": lambda: rng.normal(20, 5, size=(10, 9)), "one_fold_only": lambda: one_fold_only(rng),
         "doubled": lambda: doubled(rng), "regular": lambda: rng.normal(100, 3, size=(300, 6))}[rows]()
    y = x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=len(x))
    fold, p = np.arange(len(x)) % 5, x.shape[1]
    z = np.column_stack((np.ones(len(x)), x, y))
    grams = centre_grams(np.stack([z[fold == k].T @ z[fold == k] for k in range(5)]))
    if rows != "fewer_rows_than_features":
        monkeypatch.setattr(subsets, "evaluate_masks", None)  # no subset needs a solve of its own
    got = evaluate_all(grams, p)
    assert len(got) == 1 << p
    for mask in range(1, 1 << p):
        chosen = ((mask >> np.arange(p)) & 1).astype(bool)
        assert (got[mask, 0], got[mask, 2]) == pytest.approx(scores_by_lstsq(x[:, chosen], y, fold), rel=1e-5, abs=1e-6)
