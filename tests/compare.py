"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwatch.schemas import INPUT_TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Floats use a tolerance far below one cent, and NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table present in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("set TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of ``query`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Avoids capturing stdout because tests run concurrently in threads."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert "== Physical Plan ==" in plan
    return plan


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and sum the output rows of its scans. Requires a session with AQE disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).longMetric("numOutputRows").value()
        for index in range(scans.size())
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[str]:
    """Sort on non-float values first, so floating-point error cannot reorder rows that differ in other columns."""
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    floats = [f"{value + 0.0:.4f}" for value in row if isinstance(value, float)]
    return [str(value) for value in normalized if not isinstance(value, float)] + floats
