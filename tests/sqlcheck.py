"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = []
    tmp = df.copy()
    for i, c in enumerate(df.columns):
        k = f"__k{i}"
        col = df[c]
        if pd.api.types.is_float_dtype(col):
            tmp[k] = col.round(6).fillna(-np.inf)
        elif pd.api.types.is_integer_dtype(col) or pd.api.types.is_bool_dtype(col):
            tmp[k] = col.astype("float64").fillna(-np.inf)
        else:
            tmp[k] = col.map(lambda v: "" if v is None or (isinstance(v, float) and np.isnan(v)) else "~" + str(v))
        keys.append(k)
    return tmp.sort_values(keys, kind="stable").drop(columns=keys).reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    a, b = _sorted(_normalise(spark_df)), _sorted(_normalise(expected))
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rel, atol=abs_) | (np.isnan(xv) & np.isnan(yv))
            assert ok.all(), (c, xv[~ok][:5], yv[~ok][:5])
        else:
            def clean(v):
                if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
                    return None
                if isinstance(v, (np.integer, np.bool_)):
                    return v.item()
                return v
            xs = [clean(v) for v in x.tolist()]
            ys = [clean(v) for v in y.tolist()]
            bad = [p for p in zip(xs, ys) if p[0] != p[1]]
            assert not bad, (c, bad[:5])
