"""Compare DataFrames with expected rows or DuckDB query results, ignoring row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    normalized = (tuple(map(_normalize_value, row)) for row in records)
    return sorted(
        normalized,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _assert_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, 1e-9, 1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    return _to_sorted_rows(df.toArrow())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, within floating-point tolerance."""
    _assert_approx_equal(rows(df), _sort_rows(expected))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run the query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's columns, types and rows match the SQL result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    _assert_approx_equal(_to_sorted_rows(actual), _to_sorted_rows(expected))
    return actual.num_rows


def text_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all part files in a text output directory."""
    return sorted(
        line
        for file in Path(folder).glob("part-*")
        for line in file.read_text().split("\n")[:-1]
    )
