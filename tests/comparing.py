"""Helpers for comparing a job's output with DuckDB results on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance and treating NaNs as equal."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: dict) -> tuple[list[str], list[str]]:
    values = [value for _, value in sorted(row.items())]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.5e}" for value in values if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
