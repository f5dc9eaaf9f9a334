"""Helpers to compare Spark results with pandas or DuckDB results, order-insensitively."""

from __future__ import annotations

import datetime
import decimal

import numpy as np
import pandas as pd


def normalize(df: pd.DataFrame, columns=None) -> pd.DataFrame:
    df = df.copy()
    if columns is not None:
        df = df[columns]
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype(float)
        if s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if str(s.dtype).startswith("datetime64"):
            s = s.astype("datetime64[us]")
        df[c] = s
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rtol=1e-9):
    a, b = normalize(actual, columns), normalize(expected, columns)
    assert a.shape == b.shape, f"shape {a.shape} != {b.shape}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not (
                pd.api.types.is_bool_dtype(x) or pd.api.types.is_bool_dtype(y)):
            assert np.allclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-9, equal_nan=True), c
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            bad = [(i, u, v) for i, (u, v) in enumerate(zip(xs, ys)) if not (u == v or (u is None and v is None)
                                                                       or (pd.isna(u) and pd.isna(v)))]
            assert not bad, f"{c}: {bad[:5]}"
