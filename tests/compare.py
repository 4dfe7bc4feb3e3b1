"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.schemas import INPUT_TABLES
from tickloom.sources.inputs import get_input_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            connection.read_parquet(get_input_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, using Arrow to avoid conversion to the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual, expected = collect_sorted_rows(result), sorted(expected, key=_sort_key)
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _rows_match(a, b)]
    assert (
        not mismatches
    ), f"{len(actual)} and {len(expected)} rows, first apart: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, since they may differ by rounding error."""
    non_float_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_match, actual, expected))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
