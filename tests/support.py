"""Test helpers for locating test data, querying it with DuckDB and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from roadflow.sources.folder import Folder

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE": "double",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_folder(name: str) -> str:
    """Return the path of the named folder of generated tables under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    # Import lazily: Spark's threads can keep this module alive, and DuckDB then warns at exit.
    import duckdb

    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_rows_equal(
    actual: DataFrame | list, expected: list, ordered: bool = False
) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order unless `ordered`."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the result of running `sql` in DuckDB over `folder`."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual_df.dtypes} against {types}"
    assert_rows_equal(actual_df, expected.fetchall(), ordered)


def list_parquet_files(path: str | Path) -> set[Path]:
    """Recursively list the Parquet files under `path`."""
    return set(Path(path).rglob("*.parquet"))


@contextmanager
def failing_write(table_name: str) -> Iterator[None]:
    """Simulate a crash between writing a table's files and committing them; the block must raise."""
    original_publish = Folder.publish

    def failing_publish(folder: Folder, name: str, content: bytes) -> None:
        if folder.path.endswith(table_name):
            raise OSError("the machine went down")
        original_publish(folder, name, content)

    with mock.patch.object(Folder, "publish", failing_publish):
        with pytest.raises(Exception, match="the machine went down"):
            yield
