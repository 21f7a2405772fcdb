"""Helpers for collecting DataFrames and comparing them with reference SQL results."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts. Timestamps are timezone-aware regardless of the system zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples of ``columns``, or as plain values for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def only(df: DataFrame) -> dict:
    """Return the single row of a DataFrame, raising unless there is exactly one."""
    (row,) = collect_records(df)
    return row


def get_data_file_mtimes(path: str) -> dict[str, int]:
    """Map each data file under ``path`` to its modification time."""
    return {
        str(file.relative_to(path)): file.stat().st_mtime_ns
        for file in Path(path).rglob("part-*")
    }


def run_sql(query: str, data_dir: Path | str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual[0], key=float_columns.__contains__)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key([row[name] for name in sort_columns])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value) for name, value in expected_row.items()
            }


def _approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-7, abs=1e-9, nan_ok=True)
    return value


def _sort_key(value) -> tuple:
    """Return a sort key that puts nulls first and rounds floats to six decimal places."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)
