"""Helpers for comparing query results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the Parquet tables in a folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, pairing them by exact values. Floats and arrays use a relative or absolute tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_exact_sort_key), sorted(expected, key=_exact_sort_key)
    ):
        assert _exact_sort_key(actual_row) == _exact_sort_key(expected_row)
        for left, right in zip(actual_row, expected_row, strict=True):
            if _is_inexact(left):
                is_close = np.abs(np.subtract(left, right)) <= tolerance * np.maximum(
                    np.abs(right), 1
                )
                assert np.shape(left) == np.shape(right) and is_close.all(), (
                    _exact_sort_key(actual_row),
                    left,
                    right,
                )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_inexact(value: object) -> bool:
    return isinstance(value, (float, np.floating, list, np.ndarray))


def _exact_sort_key(row: tuple) -> list[str]:
    return [
        (
            "~"
            if _is_inexact(value)
            else repr(value.item() if hasattr(value, "item") else value)
        )
        for value in row
    ]
