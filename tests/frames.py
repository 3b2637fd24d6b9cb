"""Compare query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pair_ref", "price_ticks", "spot_rates", "security_snaps")


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime().replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _cell(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, dt.datetime) and v == dt.datetime.combine(v.date(), dt.time()):
            out.append((1, repr(v.date())))
        elif isinstance(v, float):
            out.append((1, "inf" if math.isinf(v) else f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a.date() if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime) else b
        return da == db
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = sorted(rows_of(actual), key=_key), sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()
