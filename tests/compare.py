"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "bool": "boolean",
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "date32[day]": "date",
    "timestamp[us, tz=UTC]": "timestamp",
}


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing doubles within a tolerance and other values exactly."""
    actual_rows = rows(actual)
    expected_rows = list(map(tuple, expected))
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, query)
    assert actual.dtypes == [
        (f.name, _SPARK_TYPES[str(f.type)]) for f in expected.schema
    ]
    assert_same_rows(actual, rows(expected), ordered)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]
