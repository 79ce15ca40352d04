"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, Row

from lendcurve.queries.portable_sql import portable_sql
from tests.support.books import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class CollectedResult(NamedTuple):
    """The column types and rows of a collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def sql_result(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    return _connect_duckdb(str(data_dir)).sql(portable_sql(query_name))


def sql_frame(query_name: str, data_dir: str) -> pd.DataFrame:
    return sql_result(query_name, data_dir).df()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (0,) if value is None else (1, value)
        for value in row
        if not isinstance(value, float)
    ]
    type_names = [type(value).__name__ for value in row]
    return (
        type_names,
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | CollectedResult, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the result of the named SQL query."""
    expected = sql_result(query_name, data_dir)
    types = [
        _SPARK_TYPE_NAMES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual.dtypes} != {types}"
    assert_same_rows(
        actual.rows if isinstance(actual, CollectedResult) else actual,
        expected.fetchall(),
    )
