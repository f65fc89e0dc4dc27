"""Global and per-country time series trends in the panel measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellpanel.columns import GDP, LADDER, LIFE, PANEL_MEASURES, SNAPSHOT_YEAR, YEAR
from wellpanel.operators import series, trends
from wellpanel.sources.tables import read_history, read_panel, read_snapshot


def country_means_since(
    spark: SparkSession, data_dir: str, after: int = 2016
) -> DataFrame:
    """Every country's mean healthy life expectancy after 2016, and the rows that it rests on."""
    return trends.compute_entity_means(
        read_panel(spark, data_dir).filter(col(YEAR) > after), LIFE
    )


def yearly_mean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global yearly mean of each measure and its year-over-year change."""
    return trends.compute_period_mean_changes(
        read_panel(spark, data_dir), PANEL_MEASURES
    )


def like_for_like_gdp_change(
    spark: SparkSession, data_dir: str, base_year: int = SNAPSHOT_YEAR - 1
) -> DataFrame:
    """Compute the change in mean log GDP for countries reporting in both ``base_year`` and 2021.

    Countries are weighted equally, so coverage and row count changes are not mistaken for growth.
    """
    baseline_df = read_history(spark, data_dir).filter(col(YEAR) == base_year)
    return trends.compute_matched_mean_change(
        baseline_df, read_snapshot(spark, data_dir), GDP
    )


def gdp_change_parts(
    spark: SparkSession, data_dir: str, base_year: int = SNAPSHOT_YEAR - 1
) -> DataFrame:
    """Decompose the GDP change into contributions from dropped, retained and added countries."""
    baseline_df = read_history(spark, data_dir).filter(col(YEAR) == base_year)
    return trends.decompose_mean_change(
        baseline_df, read_snapshot(spark, data_dir), GDP
    )


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly score with its previous score and the percentage change."""
    changes = series.compute_changes_since_previous(read_panel(spark, data_dir), LADDER)
    return changes.withColumnRenamed("previous_value", "previous_score")


def rolling_life_expectancy(
    spark: SparkSession, data_dir: str, span: int = 5
) -> DataFrame:
    """Compute each country's rolling mean life expectancy over the last ``span`` calendar years."""
    return series.compute_rolling_means(read_panel(spark, data_dir), LIFE, span)


def interpolated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each country's GDP between its first and last observed years.

    This keeps yearly means from shifting just because a country skipped a year.
    """
    return series.interpolate(read_panel(spark, data_dir), GDP)


def latest_known_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest non-null value of each measure and the year it was observed."""
    year_columns = {LADDER: "ladder_year", GDP: "gdp_year", LIFE: "life_year"}
    return series.get_latest_values(read_panel(spark, data_dir), year_columns)


def ladder_by_year_wide(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2005,
    last_year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Pivot mean scores to one row per country and one column per year for reporting."""
    years = range(first_year, last_year + 1)
    return series.pivot_period_means(
        read_panel(spark, data_dir), LADDER, years, prefix="y"
    )


def country_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's score trend and return its slope (points/year) and fitted 2021 value."""
    return series.fit_trend_lines(read_panel(spark, data_dir), LADDER, at=SNAPSHOT_YEAR)


def detect_country_level_shifts(
    spark: SparkSession, data_dir: str, min_segment_length: int = 3
) -> DataFrame:
    """Detect the year of the strongest level shift in each country's ladder score.

    The change point splits the yearly means into the two best-fitting constant segments, each
    with at least ``min_segment_length`` years.
    """
    return series.detect_level_shifts(
        read_panel(spark, data_dir), LADDER, min_segment_length
    )
