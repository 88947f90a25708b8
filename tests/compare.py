"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from windrow.sources.tables import SCHEMAS


class Case(NamedTuple):
    """Parameter for the `result` fixture: a query, the name of its input directory fixture, and session settings."""

    query: Callable
    tables: str
    settings: tuple[tuple[str, object], ...] = ()


def with_query_result(query: Callable, data_dir_fixture: str):
    """Parametrize the `result` fixture with the output of `query` on the directory provided by `data_dir_fixture`."""
    return pytest.mark.parametrize(
        "result", [Case(query, data_dir_fixture)], ids=[query.__name__], indirect=True
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows.

    Doubles are compared within an absolute or relative `tolerance`. NaN is treated as distinct from null.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _normalize_and_sort(actual),
        _normalize_and_sort(expected),
        rtol=tolerance,
        atol=tolerance,
    )


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each data file under `directory`, to detect which files a step wrote."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def _normalize_and_sort(table: pa.Table) -> pd.DataFrame:
    """Cast non-floating-point columns to strings so they are compared exactly, and use them as leading sort keys."""
    pdf = table.to_pandas(integer_object_nulls=True)
    exact_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    pdf[exact_columns] = pdf[exact_columns].astype(str)
    return pdf.sort_values(
        [*exact_columns, *pdf.columns.difference(exact_columns)], ignore_index=True
    )
