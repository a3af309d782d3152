"""Helpers for comparing Spark results with the equivalent DuckDB query."""

import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

from salesloom.sources.dataset import SOURCE_SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        duckdb_types = [
            (name, str(data_type).lower()) for name, data_type, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in duckdb_types
    ]
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]
