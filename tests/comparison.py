"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.sources.schemas import SOURCE_TABLES
from starmart.statements import load_statement

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_statement(source_dir: str, statement_name: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return connect(source_dir).sql(load_statement(statement_name)).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, source_dir: str, statement_name: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL statement's output."""
    connection = connect(source_dir)
    expected = connection.sql(load_statement(statement_name))
    actual_schema = [
        (column, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for column, dtype in result.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{actual_schema} != {expected.types}"
    assert_same_rows(result.collect(), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value) if value is not None and not isinstance(value, float) else ""
        for value in row
    ]
    return non_float_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
