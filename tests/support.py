"""Helpers shared by the tests: DuckDB views over a data folder and an
order-insensitive comparison of result tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

RAW_TABLES = ["circuits", "race_events", "race_results", "laps", "weather_samples",
              "race_manifests", "required_races"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, columns by position, floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert close(x, y, rel), f"row {i}: {x} != {y}"
