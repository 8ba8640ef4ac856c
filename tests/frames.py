"""Comparing a Spark result with a pandas or DuckDB result, order-free."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "receipts", "locations", "weather_responses", "trend_exports", "forecast_grid",
    "shop_calendar", "promo_hours", "forecast_requests",
)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(s.dropna().iloc[0], "hour") or True else s
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            out[c] = s.astype(object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normal(actual), _normal(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in keys:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            assert np.array_equal(np.isnan(xv), np.isnan(yv)), f"NULL mismatch in {c}"
            ok = np.isnan(xv) | np.isclose(xv, yv, rtol=rtol, atol=atol)
            assert ok.all(), f"{c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            assert not bad, f"{c}: first differences {bad[:5]}"
