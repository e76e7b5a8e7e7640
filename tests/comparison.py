"""Assertion helpers that compare a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from creditloom.schemas import ALL_SOURCES


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in the folder."""
    connection = duckdb.connect()
    for source in ALL_SOURCES:
        connection.sql(
            f"CREATE VIEW {source.table} AS FROM '{folder}/{source.table}.parquet'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        repr(value is None) if not isinstance(value, float) else f"{value + 0.0:.6e}"
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        cells = zip(actual.columns, actual_row, expected_row, strict=True)
        mismatches = [
            (name, left, right)
            for name, left, right in cells
            if not _values_match(left, right)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    """Assert that the columns and rows match the result of a DuckDB query on the extracts in the folder."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
