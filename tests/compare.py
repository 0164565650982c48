"""Compare Spark results with expected rows, or with SQL run by DuckDB over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reviewmart.definitions import with_shared_ctes

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a self-contained query in DuckDB and return its (column, Spark type) pairs and rows."""
    with _connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [_DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(sql))[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return non_floats, floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for one, other in zip(actual_rows, expected_rows, strict=False):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert actual.dtypes == columns, f"{actual.dtypes} is not {columns}"
    assert_rows_equal(actual, rows)
