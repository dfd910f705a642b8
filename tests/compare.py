"""Compare Spark results against DuckDB reference queries on the same dump."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def open_dump(dump_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in a dump."""
    connection = duckdb.connect()
    for path in Path(dump_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def get_column_types(cursor: duckdb.DuckDBPyConnection) -> list[tuple[str, str]]:
    """Return the column names and equivalent Spark types of a DuckDB result."""
    return [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]


def assert_matches_sql(result: DataFrame, dump_dir: str | Path, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    cursor = open_dump(dump_dir).execute(sql)
    assert result.dtypes == get_column_types(cursor)
    assert_same_rows(result.collect(), cursor.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
