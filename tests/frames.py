"""Helpers for tests: DuckDB over the same tables, and tolerant comparison of results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("link_table", "link_volumes", "link_times", "link_passengers", "joined_trips",
          "synthetic_persons", "synthetic_households", "sa2_layer", "council_layer")


def data_dir(name: str) -> str:
    """A folder of tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):.6e}")
        return (2, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None,
                     float_cols=(), rel: float = 1e-9) -> None:
    """Multiset equality of rows; float columns compare with a relative tolerance and
    are left out of the sort key so rounding cannot reorder rows."""
    columns = list(columns or expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns), \
        f"columns differ: {list(actual.columns)} vs {columns}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    exact = [i for i, c in enumerate(columns) if c not in float_cols]
    a = sorted(rows_of(actual, columns), key=lambda r: (_key([r[i] for i in exact]), _key(r)))
    e = sorted(rows_of(expected, columns), key=lambda r: (_key([r[i] for i in exact]), _key(r)))
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel), f"column {columns[i]}: {ra} != {re_}"
