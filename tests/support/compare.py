"""Compare results ignoring row order, with a tolerance for floating-point differences due to summation order."""

import math

import duckdb
from pyspark.sql import DataFrame

from ridetally.sources.tables import SCHEMAS, table_path


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or iterables of tuples contain the same rows, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert (
        result_df.columns == columns
    ), f"got columns {result_df.columns}, expected {columns}"
    assert_same_rows(result_df, rows)
