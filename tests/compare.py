"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dealprism.sources.table import Table

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `input_dir`."""
    connection = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch_duckdb_rows(sql: str, input_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in a deterministic order."""
    with connect_duckdb(input_dir) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def list_data_files(table: Table, partition: date | int | str = "*") -> set[Path]:
    """Return a table's data files. Writes use unique file names, so equal sets imply no rewrite."""
    return set(Path(table.path).glob(f"{table.layout.names[0]}={partition}/**/part-*"))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing non-float values before floats."""

    def sort_key(row: tuple) -> list[tuple]:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _rows_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_dataframes_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert (
        actual_df.dtypes == expected_df.dtypes
    ), f"found {actual_df.dtypes}, expected {expected_df.dtypes}"
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> list[tuple]:
    """Assert that a DataFrame's schema and rows match a DuckDB query, and return the query's rows."""
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(sql)
        type_names = (str(dtype).lower() for dtype in result.types)
        expected_dtypes = list(
            zip(
                result.columns,
                (SPARK_TYPE_NAMES.get(name, name) for name in type_names),
            )
        )
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        expected_rows = result.fetchall()
    assert_rows_equal(df, expected_rows)
    return expected_rows


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
