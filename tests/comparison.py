"""Assertions for comparing query results with their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger import expected_sql


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each Parquet file or directory in ``input_dir``."""
    connection = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, input_dir: str) -> int:
    """Assert that columns, types and rows match the reference SQL, and return the row count."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(expected_sql.load(query_name)).to_arrow_table()
    assert_same_rows(result_df.toArrow(), expected)
    return expected.num_rows


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_rows(actual.toArrow(), expected.toArrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal as multisets of rows, with a tolerance for floats only."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert left.type == right.type, f"{left} is not {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    return list(zip(*table.sort_by(sort_keys).to_pydict().values(), strict=True))


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
