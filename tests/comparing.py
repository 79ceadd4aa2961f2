"""Helpers for comparing DataFrames with expected rows and DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardlake.crosscheck import build_reference_sql
from wardlake.sources.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(input_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_sql(input_dir: str, query: str, *view_names: str) -> list[tuple]:
    """Return the rows of a query over the input tables and the reference SQL files named in ``view_names``."""
    with connect_duckdb(input_dir) as connection:
        for name in view_names:
            connection.sql(f"CREATE VIEW {name} AS {build_reference_sql(name)}")
        return connection.sql(query).fetchall()


def assert_matches_sql(actual_df: DataFrame, query_name: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the reference query, including duplicates."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(build_reference_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual_df: DataFrame, expected: DataFrame | list) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-15)
    return left == right
