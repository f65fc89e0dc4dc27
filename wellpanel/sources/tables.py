"""Readers that load the input tables and conform them to the panel schema.

A data directory holds each table as ``<name>.parquet``, either a file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellpanel.columns import (
    COLUMN_TYPES,
    HISTORY_RENAMES,
    PANEL_COLUMNS,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators.harmonise import conform_to_schema, union_sources
from wellpanel.sources.files import child_path

SNAPSHOT_TABLE = "wellbeing_snapshot"
HISTORY_TABLE = "wellbeing_history"
LINES_TABLE = "csv_lines"
REVISIONS_TABLE = "history_revisions"
RENAMES_TABLE = "country_renames"
RULES_TABLE = "label_rules"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return child_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without applying any transformations."""
    return spark.read.parquet(table_path(data_dir, table))


def conform_snapshot(
    source_df: DataFrame,
    columns: Sequence[str] = PANEL_COLUMNS,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Conform a yearly snapshot to the given panel columns, with ``year`` as a constant."""
    return conform_to_schema(
        source_df, _get_column_types(columns), HISTORY_RENAMES, constants={YEAR: year}
    )


def conform_history(
    source_df: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Conform a table that already has a year column to the given panel columns."""
    return conform_to_schema(source_df, _get_column_types(columns), HISTORY_RENAMES)


def read_snapshot(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Read the given panel columns from the snapshot table."""
    return conform_snapshot(read_table(spark, data_dir, SNAPSHOT_TABLE), columns)


def read_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Read the given panel columns from the history table."""
    return conform_history(read_table(spark, data_dir, HISTORY_TABLE), columns)


def read_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Return the union of all snapshot and history rows."""
    return union_sources(
        read_snapshot(spark, data_dir, columns), read_history(spark, data_dir, columns)
    )


def _get_column_types(columns: Sequence[str]) -> dict[str, str]:
    return {name: COLUMN_TYPES[name] for name in columns}
