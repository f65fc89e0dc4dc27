"""Batch upserts of the publisher's revisions, and point-in-time queries over them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellpanel.columns import GDP, HISTORY_NAMES, SNAPSHOT_YEAR
from wellpanel.operators import revisions
from wellpanel.plans.report import read_report, run_report
from wellpanel.runtime import run_concurrently, make_scratch_path
from wellpanel.sources.feeds import FEED_SCHEMA, REVISED_SCHEMA, read_feed
from wellpanel.sources.files import child_path
from wellpanel.sources.parquet import save
from wellpanel.sources.stores import BatchStore, UpsertTable
from wellpanel.sources.tables import (
    HISTORY_TABLE,
    REVISIONS_TABLE,
    SNAPSHOT_TABLE,
    conform_history,
    read_history,
    read_table,
    table_path,
)


def read_stored_history(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the history under ``output_root`` as of the last merge, excluding withdrawn rows."""
    history = _get_history_table(spark, output_root).read()
    return history.filter("NOT is_withdrawn").drop("issued_at", "is_withdrawn")


def initialise_history(history: DataFrame, output_root: str) -> None:
    """Initialise the stored history from published data, overwriting any existing rows."""
    conformed = conform_history(history).withColumnsRenamed(HISTORY_NAMES)
    revision_defaults = {
        "revision_id": lit(None).cast("bigint"),
        "issued_at": lit(None).cast("timestamp_ntz"),
        "is_withdrawn": lit(False),
    }
    _get_history_table(history.sparkSession, output_root).replace(
        conformed.withColumns(revision_defaults)
    )


def merge_revisions(feed: DataFrame, output_root: str) -> DataFrame:
    """Upsert a batch of revisions into the stored history and return the updated history.

    The table tracks the latest revision per key, including tombstones, and accepts only newer ones.
    Batches can therefore arrive out of order or be replayed, and a failed merge is safe to retry.
    Revisions with an incomplete key are deduplicated and quarantined in ``keyless_revisions``.
    """
    spark = feed.sparkSession
    table = _get_history_table(spark, output_root)
    quarantine = BatchStore(
        spark, child_path(output_root, "keyless_revisions"), FEED_SCHEMA
    )

    def quarantine_keyless_revisions() -> None:
        new_keyless = revisions.keyless_revisions(feed).join(
            quarantine.read_all(), "revision_id", "anti"
        )
        quarantine.write(new_keyless, next(quarantine.finished(), -1) + 1)

    def upsert_revisions() -> None:
        newer_revisions = revisions.filter_newer_revisions(
            revisions.get_latest_revisions(feed), table.read()
        )
        changes = newer_revisions.withColumnRenamed("is_deleted", "is_withdrawn")
        table.merge(changes.withColumn("is_deleted", lit(False)), table.next_batch_id())

    run_concurrently(spark, quarantine_keyless_revisions, upsert_revisions)
    return read_stored_history(spark, output_root)


def history_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Initialise the stored history and merge all updates, inserts and deletes into it.

    For each country and year, the most recently issued revision replaces or deletes all rows.
    """
    output_root = output_root or make_scratch_path(spark, "store")
    initialise_history(read_table(spark, data_dir, HISTORY_TABLE), output_root)
    return merge_revisions(_read_revisions(spark, data_dir), output_root)


def revision_validity_periods(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Save revisions with their validity periods (SCD Type 2) so past reports are reproducible."""
    periods = revisions.build_validity_periods(_read_revisions(spark, data_dir))
    return save(
        periods, output_root or make_scratch_path(spark, "store"), "revision_periods"
    )


def gdp_mean_by_vintage(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR - 1
) -> DataFrame:
    """Compute mean log GDP for ``year`` as of the end of each month in which revisions arrived."""
    history = _read_validated_history(spark, data_dir)
    feed = _read_revisions(spark, data_dir)
    vintages = revisions.compute_mean_by_vintage(
        history, feed, HISTORY_NAMES[GDP], year
    )
    return vintages.withColumnRenamed("mean", "mean_gdp")


def report_as_of(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: str = "2021-10-01",
) -> DataFrame:
    """Run a point-in-time report using only the revisions received before ``as_of``.

    The reconstructed history is saved alongside the report outputs, in ``history_as_of``.
    """
    output_root = output_root or make_scratch_path(spark, "report")
    cutoff = lit(datetime.fromisoformat(as_of).isoformat()).cast("timestamp_ntz")
    received = _read_revisions(spark, data_dir).filter(col("received_at") < cutoff)
    history = revisions.apply_revisions_to_history(
        _read_validated_history(spark, data_dir), received
    )
    snapshot = read_table(spark, data_dir, SNAPSHOT_TABLE)
    history = save(history, output_root, "history_as_of")
    paths = table_path(data_dir, SNAPSHOT_TABLE), child_path(
        output_root, "history_as_of"
    )
    run_report(snapshot, history, output_root, input_paths=paths)
    return read_report(spark, output_root)


def _get_history_table(spark: SparkSession, output_root: str) -> UpsertTable:
    schema = f"{REVISED_SCHEMA}, issued_at timestamp_ntz, is_withdrawn boolean"
    return UpsertTable(
        spark, child_path(output_root, "history"), schema, revisions.KEY_COLUMNS
    )


def _read_validated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated history with its source column names, which match the revision feed."""
    return read_history(spark, data_dir).withColumnsRenamed(HISTORY_NAMES)


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, REVISIONS_TABLE))
