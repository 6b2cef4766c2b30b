"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> str | None:
    """None when equal as bags of rows (floats within tolerance), else a short reason."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            if not _close(x, y, rel, abs_tol):
                return f"row {i} column {got.columns[j]}: {x!r} vs {y!r}\n got {a}\nwant {b}"
    return None


def _close(x, y, rel, abs_tol) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, abs_tol) for a, b in zip(x, y))
    return str(x) == str(y)
