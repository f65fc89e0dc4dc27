"""Jobs that build, store and publish the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellpanel.columns import (
    ALL_MEASURES,
    COUNTRY,
    HISTORY_RENAMES,
    LADDER,
    REGION,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators.drift import audit_drift
from wellpanel.operators.harmonise import conform_to_schema
from wellpanel.runtime import make_scratch_path
from wellpanel.sources import parquet, tables
from wellpanel.sources.csv_files import read_csv, write_csv
from wellpanel.sources.files import child_path

STORED_PANEL = "panel_by_year"

# CSV header for the published history.
HISTORY_HEADER = (
    "Country name",
    "year",
    "Life Ladder",
    "Log GDP per capita",
    "Healthy life expectancy at birth",
)


def harmonised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshot (as year 2021) and the history under a common five-column schema.

    All rows and values are preserved. The job fails on column name collisions, missing columns
    or text in a numeric column.
    """
    return tables.read_panel(spark, data_dir)


def csv_scan_inferred(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    schema: str | None = None,
    missing: str = "",
) -> DataFrame:
    """Write the history as CSV and read it back as a downstream consumer would.

    Types are inferred unless a ``schema`` is given, and ``missing`` is the null token. The round
    trip is lossless, except that a country name equal to that token is read back as null.
    """
    csv_path = child_path(
        output_root or make_scratch_path(spark, "export"), "history_csv"
    )
    write_csv(
        tables.read_history(spark, data_dir).toDF(*HISTORY_HEADER), csv_path, missing
    )
    csv_df = read_csv(
        spark, csv_path, schema, missing, HISTORY_HEADER[:1], multi_line=True
    )
    target_schema = {
        COUNTRY: "string",
        YEAR: "bigint",
        **dict.fromkeys(HISTORY_RENAMES, "double"),
    }
    return conform_to_schema(csv_df, target_schema)


def parquet_sink_overwrite(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the history as Parquet, then fully overwrite it with the 2021 scores."""
    output_root = output_root or make_scratch_path(spark, "export")
    parquet.save(
        tables.read_table(spark, data_dir, tables.HISTORY_TABLE),
        output_root,
        "published",
    )
    scores = tables.read_snapshot(spark, data_dir, [COUNTRY, REGION, LADDER])
    return parquet.save(scores, output_root, "published")


def export_panel_balanced(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    n_files: int = 100,
) -> DataFrame:
    """Export the panel as files with balanced row counts and return each row with its file name."""
    output_root = output_root or make_scratch_path(spark, "export")
    panel = tables.read_panel(spark, data_dir)
    saved_df = parquet.save_balanced(panel, output_root, "panel_export", n_files)
    return saved_df.withColumn("file_name", col("_metadata.file_name"))


def edition_rollover(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Store the history partitioned by year, then overwrite ``year`` with the snapshot.

    Other partitions are not rewritten, and reloading an edition is idempotent.
    """
    output_root = output_root or make_scratch_path(spark, "store")
    save_panel_by_year(tables.read_history(spark, data_dir), output_root)
    snapshot = tables.read_table(spark, data_dir, tables.SNAPSHOT_TABLE)
    return load_edition(snapshot, output_root, year)


def save_panel_by_year(panel: DataFrame, output_root: str) -> DataFrame:
    """Overwrite the stored panel, partitioning by year and rebalancing to avoid small files."""
    return parquet.save_partitioned(
        panel.hint("rebalance", YEAR), output_root, STORED_PANEL, YEAR
    )


def load_edition(snapshot: DataFrame, output_root: str, year: int) -> DataFrame:
    """Overwrite the stored panel's ``year`` partition with ``snapshot`` if it passes validation."""
    edition = tables.conform_snapshot(snapshot, year=year)
    return parquet.replace_partition(edition, output_root, STORED_PANEL, YEAR, year)


def edition_release_gate(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    most_drift: float = 0.05,
    most_lost: float = 0.2,
) -> DataFrame:
    """Audit the 2021 edition against 2020, and publish it only if every measure passes.

    A measure fails if its distribution drift exceeds ``most_drift`` or the fraction of countries
    that no longer report it exceeds ``most_lost``.
    """
    snapshot = tables.read_table(spark, data_dir, tables.SNAPSHOT_TABLE)
    history = tables.read_table(spark, data_dir, tables.HISTORY_TABLE)
    output_root = output_root or make_scratch_path(spark, "release")
    return release_edition(snapshot, history, output_root, most_drift, most_lost)


def release_edition(
    snapshot: DataFrame,
    history: DataFrame,
    output_root: str,
    most_drift: float,
    most_lost: float,
    base_year: int = SNAPSHOT_YEAR - 1,
) -> DataFrame:
    """Write a drift audit to ``audit`` and, if it passes, publish the raw snapshot to ``edition``.

    Returns the audit with ``n_published``: the row count read back, or 0 if any measure fails. A
    rejected or interrupted release leaves the previous ``edition`` readable.
    """
    columns = [COUNTRY, YEAR, *ALL_MEASURES]
    baseline_df = tables.conform_history(history, columns).filter(
        col(YEAR) == base_year
    )
    candidate_df = tables.conform_snapshot(snapshot, columns)
    audit = audit_drift(baseline_df, candidate_df, ALL_MEASURES, most_drift, most_lost)
    audit = parquet.save(audit, output_root, "audit")
    n_published = 0
    if audit.filter("NOT passed").isEmpty():
        n_published = parquet.publish(snapshot, output_root, "edition").count()
    return audit.withColumn("n_published", lit(n_published).cast("bigint"))
