"""Helpers of the tests: the table folder and comparison with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

TABLES = ("txns", "new_txns", "inbox_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_null(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(spark_df, sql: str, folder: str, key: list[str] | None = None,
                     places: int = 6, rel: float = 1e-9):
    """Compare a Spark result with DuckDB's answer to ``sql`` on the same tables."""
    want = duck(folder).execute(sql).fetchdf()
    got = spark_df.toPandas()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    key = key or list(got.columns)
    got = got.sort_values(key, na_position="last").reset_index(drop=True)
    want = want.sort_values(key, na_position="last").reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            a_null, b_null = _is_null(a), _is_null(b)
            if a_null or b_null:
                assert a_null and b_null, (col, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=10 ** -places), (col, i, a, b)
            else:
                assert a == b, (col, i, a, b)
