"""Helpers for comparing job results with reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import source_path


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_path(source_dir, table))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        return connection.sql(query).to_arrow_table()


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on every write."""
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, source_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as the query result."""
    actual = result.toArrow()
    expected = run_sql(source_dir, query)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(sorted_rows(actual), sorted_rows(expected))


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
