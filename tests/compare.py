"""Row-by-row comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not hasattr(v, "item") or type(v).__name__ == "ndarray":
        return list(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (dt.date, dt.datetime)) or isinstance(b, (dt.date, dt.datetime)):
        if type(a) is not type(b) and not (isinstance(a, dt.datetime) and isinstance(b, dt.datetime)):
            return str(a)[:10] == str(b)[:10]
        return a == b
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a2, b2 = list(a), list(b)
        return len(a2) == len(b2) and all(_close(x, y, rel, abs_tol) for x, y in zip(a2, b2))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: Sequence[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9,
                        columns: Sequence[str] | None = None) -> None:
    cols = list(columns) if columns is not None else list(expected.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = actual.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    bad = []
    for c in cols:
        for i in range(len(e)):
            if not _close(a.at[i, c], e.at[i, c], rel, abs_tol):
                bad.append((c, {k: e.at[i, k] for k in keys}, a.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
