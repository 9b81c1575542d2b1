"""Helpers for order-insensitive row comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).fetchall()


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row} where {expected_row} was expected ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:5]}, missing {expected_rows[len(actual_rows) :][:5]}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
