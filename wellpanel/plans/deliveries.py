"""Jobs that inspect, ingest and report on raw CSV files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from wellpanel.columns import (
    HISTORY,
    PANEL_COLUMNS,
    REGION,
    SNAPSHOT,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators import validation
from wellpanel.operators.profile import profile_sources
from wellpanel.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    read_report,
    run_report,
)
from wellpanel.runtime import run_concurrently, make_scratch_path
from wellpanel.sources.deliveries import read_lines
from wellpanel.sources.files import child_path
from wellpanel.sources.parquet import save, save_partitioned
from wellpanel.sources.tables import LINES_TABLE, read_table

_log = logging.getLogger(__name__)

LINES_FOLDER = "lines"
QUARANTINE_FOLDER = "quarantine"
PROFILE_FOLDER = "profile"
FILES_FOLDER = "files"


class LoadResult(NamedTuple):
    """The saved outputs of a load: accepted rows and quarantined lines."""

    panel: DataFrame
    quarantine: DataFrame


def load_lines(
    lines: DataFrame, output_root: str, snapshot_year: int = SNAPSHOT_YEAR
) -> LoadResult:
    """Validate and write all lines in a single pass, overwriting the ``lines`` directory.

    The returned tables are its ``outcome=panel`` and ``outcome=quarantine`` partitions.
    """
    observation = Observation()
    validated = validation.validate_lines(lines, snapshot_year)
    observed = validated.observe(
        observation, count("*").alias("all"), count("reason").alias("bad")
    )
    saved = save_partitioned(
        observed, output_root, LINES_FOLDER, *validation.PARTITION_COLUMNS
    )
    _log.info("Quarantined %(bad)d of %(all)d lines", observation.get)
    return LoadResult(
        validation.get_accepted_rows(saved), validation.get_rejected_lines(saved)
    )


def build_report_from_lines(
    lines: DataFrame, output_root: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load numbered lines, profile and report on the accepted rows, and return the saved report."""
    panel = load_lines(lines, output_root, settings.snapshot_year).panel
    is_snapshot = col("file_kind") == SNAPSHOT
    snapshot = panel.filter(is_snapshot).select(*PANEL_COLUMNS, REGION).drop(YEAR)
    history = panel.filter(~is_snapshot).select(*PANEL_COLUMNS)
    sources = {SNAPSHOT: snapshot, HISTORY: history}
    input_paths = [child_path(output_root, LINES_FOLDER)]
    run_concurrently(
        lines.sparkSession,
        lambda: save(profile_sources(sources), output_root, PROFILE_FOLDER),
        lambda: run_report(
            snapshot, history, output_root, settings, input_paths=input_paths
        ),
    )
    return read_report(lines.sparkSession, output_root)


def build_report_from_folders(
    spark: SparkSession,
    snapshot_dir: str,
    history_dir: str,
    output_root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the full report from the snapshot and history CSV directories.

    Also writes ``files``, which maps each ``file_id`` in the quarantine to its source path.
    """
    lines = read_lines(spark, snapshot_dir, history_dir)
    save(
        lines.select("file_id", "file_kind", "file_path").distinct(),
        output_root,
        FILES_FOLDER,
    )
    return build_report_from_lines(lines, output_root, settings)


def report_from_csv(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate, profile and harmonise the stored CSV lines, then build and save the full report.

    Writes the seven answers, ``profile``, and ``lines`` (the panel and the quarantine).
    Returns the primary metric of each saved row. Rejected lines do not affect any answer.
    :func:`build_report_from_folders` (the ``report-csv`` command) runs the same steps on
    directories of CSV files.
    """
    lines = read_table(spark, data_dir, LINES_TABLE)
    return build_report_from_lines(
        lines, output_root or make_scratch_path(spark, "report")
    )


def csv_ingest_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest CSV lines into a single typed table and quarantine the invalid ones.

    A line is valid if its file's header has the required columns, its field count matches the
    header, and its year and measures are plain numbers, empty or ``NA``. Values are not trimmed.
    """
    lines = read_table(spark, data_dir, LINES_TABLE)
    return load_lines(lines, output_root or make_scratch_path(spark, "ingest")).panel


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Save the invalid lines with their rejection reason so the data provider can correct them.

    The reason is the first of ``bad_header``, ``malformed``, ``bad_year`` and ``bad_number`` that
    applies. Every non-empty data line is either valid or included in this output.
    """
    validated = validation.validate_lines(read_table(spark, data_dir, LINES_TABLE))
    output_root = output_root or make_scratch_path(spark, "ingest")
    # Rebalance to avoid writing one small file per task.
    return save(
        validation.get_rejected_lines(validated).hint("rebalance"),
        output_root,
        QUARANTINE_FOLDER,
    )


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw column name to its canonical name and flag collisions."""
    return validation.parse_header_names(read_table(spark, data_dir, LINES_TABLE))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type, showing where non-numeric values force it to string."""
    return validation.infer_column_types(read_table(spark, data_dir, LINES_TABLE))
