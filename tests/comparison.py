"""Order-insensitive assertions that compare DataFrames with expected rows or DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
    "array<bigint>": "BIGINT[]",
    "array<boolean>": "BOOLEAN[]",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` in DuckDB over ``data_dir``."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert [
            (name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ] == list(zip(expected.columns, map(str, expected.types)))
        assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}: {unmatched[:3]}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
