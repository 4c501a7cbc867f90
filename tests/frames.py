"""Comparing a Spark result with an expected pandas table."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tzinfo"):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _missing(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    if isinstance(x, float):
        return math.isnan(x)
    try:
        return bool(pd.isna(x)) if pd.api.types.is_scalar(x) else False
    except (TypeError, ValueError):
        return False


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_missing, b_missing = _missing(a), _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "__len__") and not isinstance(a, str) and hasattr(b, "__len__") and not isinstance(b, str):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual, expected: pd.DataFrame, keys: list[str] | None = None, rel=1e-9, abs_tol=1e-9):
    """Same columns, same rows (order-free when ``keys`` given), values within tolerance."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    got, exp = _normalise(got), _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    sort_by = keys or [
        c for c in got.columns
        if not any(hasattr(v, "__len__") and not isinstance(v, str) for v in got[c].tolist())
    ]
    if len(got) > 1:
        got = got.sort_values(sort_by, na_position="first").reset_index(drop=True)
        exp = exp.sort_values(sort_by, na_position="first").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if isinstance(a, pd.Timestamp):
                a = a.to_datetime64()
            if isinstance(b, pd.Timestamp):
                b = b.to_datetime64()
            if not _same(a, b, rel, abs_tol):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, got, expected): {bad[:10]}"
