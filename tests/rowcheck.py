"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = ("fleet_sources", "app_log_lines", "probe_responses", "job_attempts",
               "shop_orders", "orders")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the Parquet tables."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows; floats compared to nine places."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), (a, e)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
