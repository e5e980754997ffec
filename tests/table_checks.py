"""Table comparison and DuckDB views for the tests."""

from __future__ import annotations

import math
import os

import duckdb

from tilth.sources.tables import ALL_TABLES


def data_dir(name: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every delivered table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_rows_equal(actual, expected, ordered: bool = True):
    """Rows equal up to a 1e-9 relative tolerance; order checked when ``ordered``."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _same(list(a), list(e)), f"row {i}: {a} != {e}"
