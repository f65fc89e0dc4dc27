"""Data quality checks to run on the inputs before relying on downstream results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from wellpanel.columns import (
    COUNTRY,
    HISTORY,
    LADDER,
    PANEL_MEASURES,
    PLAUSIBLE_RANGES,
    SNAPSHOT,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators import cleaning, profile, series, statistics
from wellpanel.operators.harmonise import union_labelled_sources
from wellpanel.sources import tables


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and range of every snapshot and history column."""
    return profile.profile_sources(
        {
            SNAPSHOT: tables.read_table(spark, data_dir, tables.SNAPSHOT_TABLE),
            HISTORY: tables.read_table(spark, data_dir, tables.HISTORY_TABLE),
        }
    )


def panel_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (country, year) keys and report whether their rows are identical or conflict.

    These keys are overcounted in every mean and rank. ``n_versions`` is 1 for exact duplicates.
    """
    duplicates = profile.find_duplicate_keys(
        _read_panel_with_source(spark, data_dir),
        keys=[COUNTRY, YEAR],
        measures=PANEL_MEASURES,
        flagged=col("source") == SNAPSHOT,
    )
    return duplicates.withColumnsRenamed(
        {"n_flagged": "n_snapshot_rows", "lowest": "min_score", "highest": "max_score"}
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each country and whether their maximum 2021 scores differ."""
    is_snapshot = col("source") == SNAPSHOT
    year = col(YEAR)
    score = col(LADDER)
    n_snapshot = count_if(is_snapshot)
    n_history = count_if(~is_snapshot)
    status = when(n_history == 0, "snapshot_only").when(n_snapshot == 0, "history_only")
    snapshot_score = F.max(when(is_snapshot, score))
    history_score = F.max(when(~is_snapshot & (year == SNAPSHOT_YEAR), score))
    return (
        series.drop_null_rows(_read_panel_with_source(spark, data_dir), COUNTRY)
        .groupBy(COUNTRY)
        .agg(
            status.otherwise("both").alias("status"),
            n_snapshot.alias("snapshot_rows"),
            n_history.alias("history_rows"),
            F.max(when(~is_snapshot, year)).alias("last_history_year"),
            (snapshot_score != history_score).alias(f"differs_in_{SNAPSHOT_YEAR}"),
        )
    )


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years with a score for each country and measure the gaps between them.

    Means and win counts are unreliable for countries with a sparse time series.
    """
    return series.compute_coverage(tables.read_panel(spark, data_dir), LADDER)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores far from their country's median, such as those with a misplaced decimal point.

    A score is flagged above a modified z-score of 3.5, in countries with at least five scores.
    """
    scores = tables.read_panel(spark, data_dir, [COUNTRY, YEAR, LADDER])
    return statistics.find_outliers(scores, LADDER).withColumnRenamed(
        "median", "median_score"
    )


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and year, with current names and out-of-range values removed.

    Merges series split by renames or spelling variants, and averages conflicting rows. Names that
    match after trimming, lowercasing and Unicode composition are treated as one country, under its
    most frequent spelling. Rows with a null or blank name, or a null year, are dropped.
    """
    panel = series.drop_null_rows(tables.read_panel(spark, data_dir), COUNTRY, YEAR)
    renames = tables.read_table(spark, data_dir, tables.RENAMES_TABLE)
    canonicalised = cleaning.canonicalise_names(panel, renames)
    return cleaning.merge_duplicate_keys(
        canonicalised, [COUNTRY, YEAR], PLAUSIBLE_RANGES
    )


def _read_panel_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = tables.read_snapshot(spark, data_dir)
    history = tables.read_history(spark, data_dir)
    return union_labelled_sources({SNAPSHOT: snapshot, HISTORY: history})
