"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillstar.sql_definitions import prepend_dependencies


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return (
            connection.sql(prepend_dependencies(statement)).to_arrow_table().to_pylist()
        )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows are equal, ignoring row order. Floats use a tolerance; other values must match exactly."""
    actual, expected = (
        _sort_rows(collect_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        float_values = {
            name: value for name, value in row.items() if isinstance(value, float)
        }
        return exact_values, [
            (name, [] if math.isnan(value) else [value])
            for name, value in float_values.items()
        ]

    return sorted(rows, key=sort_key)
