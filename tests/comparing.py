"""Helpers for comparing results, ignoring row order and floating-point noise."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from careworth.duckdb_sql import expand_sql

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL on the tables in ``data_dir``. It may reference the library's queries."""
    return connect(data_dir).sql(expand_sql(sql))


def sql_records(data_dir: str | Path, sql: str) -> list[dict]:
    """Run a SQL query and return its rows as dictionaries."""
    return run_sql(data_dir, sql).to_arrow_table().to_pylist()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (i, repr(value)) for i, value in enumerate(row) if not isinstance(value, float)
    ]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    double_mask = [dtype == "double" for _, dtype in actual_df.dtypes]
    expected_rows = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_mask, strict=True)
        )
        for row in expected
    ]
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_sort_key)
    ):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str | Path, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(actual_df, expected.fetchall(), tolerance)
