"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa

from strata.queries.cross_check import build_sql
from strata.sources.schemas import SOURCE_TABLES

# Ratios and sums of measurements, compared with a tolerance. All other doubles, especially money, must match exactly.
UNROUNDED_COLUMNS = {
    "confidence",
    "lift",
    "elasticity",
    "increase",
    "per_second",
    "total",
    "revenue_share",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        path = f"{data_dir}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql(query_name)).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> list[str]:
        exact_values = (
            value for name, value in row.items() if name not in UNROUNDED_COLUMNS
        )
        return [repr(_normalize_value(value)) for value in exact_values]

    return sorted(table.to_pylist(), key=sort_key)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return value + 0.0 if isinstance(value, float) else value


def _values_match(column: str, actual, expected) -> bool:
    if column in UNROUNDED_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
