"""Order-insensitive row assertions, with a float tolerance to allow for summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "wellbeing_snapshot",
    "wellbeing_history",
    "csv_lines",
    "history_revisions",
    "country_renames",
    "label_rules",
)

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table found in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str):
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_cols = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_cols
        ]
        return exact_values, [
            -math.inf if row[i] is None else row[i] for i in sorted(float_cols)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
