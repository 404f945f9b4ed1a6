"""Helpers for comparing results regardless of row order, with a tolerance for floats at any nesting depth."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def normalize_timestamps(value):
    """Recursively convert timezone-aware datetimes to naive UTC."""
    if isinstance(value, dict):
        return {key: normalize_timestamps(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [normalize_timestamps(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return normalize_timestamps(
        table.to_pylist() if isinstance(table, pa.Table) else list(table)
    )


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/**/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_keys = actual.keys() == expected.keys()
        return same_keys and all(
            _values_match(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring order.

    Rows are paired by sorting on the columns with no floats or nested values first, then on the rest.
    """
    actual, expected = collect_rows(actual), collect_rows(expected)
    inexact_columns = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float | dict | list)
    }

    def sort_key(row: dict) -> list[str]:
        return [
            str(row[name])
            for name in sorted(row, key=lambda name: (name in inexact_columns, name))
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in pairs
        if not _values_match(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\ninstead of\n{mismatches[0][1]}"
