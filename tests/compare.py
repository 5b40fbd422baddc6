"""Helpers for comparing query results, ignoring row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadcast.plans.catalog import load_sql_definitions
from roadcast.sources.inputs import SCHEMAS

SQL_DEFINITIONS = load_sql_definitions()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB and return the result."""
    return run_sql(SQL_DEFINITIONS[name], data_dir)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dicts(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(table) == _column_types(
        expected
    ), f"got {_column_types(table)}, expected {_column_types(expected)}"
    assert_rows_equal(table, collect_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Return a sort key with non-float values first, so that rounding errors cannot misalign the compared rows."""
    exact_values = [value for value in row if not isinstance(value, float)]
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in exact_values
    ]
    return repr(exact_values), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
