"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `source_dir`."""
    conn = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return conn


def fetch_sql_rows(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run a SQL query against the raw tables in `source_dir` and return its rows."""
    with connect_duckdb(source_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and using a float tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    with connect_duckdb(source_dir) as conn:
        expected = conn.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
