"""Compare Spark results with DuckDB results or plain Python values, ignoring row order."""

import math
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from footfall.runtime import run_concurrently


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    return sort_rows(_to_tuples(df.toArrow()))


def records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in rows(df)]


def sort_rows(values) -> list[tuple]:
    return sorted(
        map(tuple, values), key=lambda row: [_sort_key(value) for value in row]
    )


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a dataset's tables and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        table = conn.sql(sql).to_arrow_table()
    return table.column_names, sort_rows(_to_tuples(table))


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates. Floats use a relative ``tolerance``."""
    actual, expected = rows(df), sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_query_matches_sql(spark, query, sql: str, data_dirs: list[str]) -> None:
    """Assert that ``query(spark, data_dir)`` matches DuckDB, checking the datasets concurrently."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(
        spark, [partial(check_dataset, data_dir) for data_dir in data_dirs]
    )


def _to_tuples(table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, list | dict):
        return (False, repr(value))
    return (value is None, round(value, 6) if isinstance(value, float) else value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-15)
    return actual == expected
