"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def index_by_key(table: DataFrame | pa.Table, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that keys are unique."""
    rows = collect_records(table)
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(query: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``, with optional table overrides by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in table_overrides:
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        for name, table in table_overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(collect_records(actual), key=_row_sort_key),
        sorted(collect_records(expected), key=_row_sort_key),
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, given as tuples in column order."""
    assert_same(
        actual,
        pa.Table.from_pylist(
            [dict(zip(actual.columns, row, strict=True)) for row in expected]
        ),
    )


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        repr(round(value, 6) + 0.0)
        for value in row.values()
        if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        ) or repr(actual) == repr(expected)
    return type(actual) is type(expected) and actual == expected
