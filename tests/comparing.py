"""Helpers for comparing a DataFrame with DuckDB query results over the same Parquet files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples. Timestamps are UTC regardless of local time zone."""
    return sorted(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _mask_doubles(row: tuple) -> tuple:
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(arrow_to_tuples(table), key=lambda row: _sort_key(_mask_doubles(row)))
        for table in (actual, expected)
    )
    actual_counts = Counter(map(_mask_doubles, actual_rows))
    expected_counts = Counter(map(_mask_doubles, expected_rows))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(value, float):
                assert math.isclose(value, expected_value, rel_tol=1e-11), (
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))
