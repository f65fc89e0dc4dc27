"""Distributions, correlations and confidence intervals for the wellbeing measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellpanel.columns import (
    ALL_MEASURES,
    COUNTRY,
    GDP,
    HISTORY_NAMES,
    LADDER,
    PANEL_MEASURES,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators import sketches, statistics
from wellpanel.operators.bootstrap import bootstrap_mean_change
from wellpanel.operators.cross_products import compute_correlations
from wellpanel.operators.series import drop_null_rows
from wellpanel.sources.tables import read_history, read_panel, read_snapshot

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the seven history measures."""
    history = read_history(spark, data_dir, ALL_MEASURES).withColumnsRenamed(
        HISTORY_NAMES
    )
    return compute_correlations(history, history.columns)


def gdp_happiness_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between GDP and happiness for each year."""
    panel = drop_null_rows(read_panel(spark, data_dir), YEAR)
    return statistics.rank_correlation(panel, LADDER, GDP, [YEAR])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles per measure and year, with a rank error of at most 0.1%."""
    panel = drop_null_rows(read_panel(spark, data_dir), YEAR)
    return sketches.estimate_quantiles(panel, PANEL_MEASURES, PERCENTILES, [YEAR])


def approx_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting countries, per year and cumulatively.

    Counts up to about 16,000 are exact, and larger ones have a standard error below 1%.
    """
    counts = sketches.estimate_entity_counts(
        read_panel(spark, data_dir, [COUNTRY, YEAR])
    )
    return counts.withColumnsRenamed(
        {
            "n_entities": "approx_countries",
            "n_entities_so_far": "approx_countries_so_far",
        }
    )


def approx_rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each row, the fraction of higher scores in its year, without shuffling rows.

    The absolute error is below 0.003, and the estimate never increases as the score increases.
    """
    scores = drop_null_rows(read_panel(spark, data_dir, [COUNTRY, YEAR, LADDER]), YEAR)
    return sketches.with_share_above(scores, LADDER, [YEAR])


def gdp_change_bootstrap(
    spark: SparkSession,
    data_dir: str,
    base_year: int = SNAPSHOT_YEAR - 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the report's change in mean log GDP with a 95% bootstrap confidence interval.

    Uses 500 resamples. If the interval includes 0, the change is not statistically significant.
    """
    baseline = read_history(spark, data_dir).filter(col(YEAR) == base_year)
    return bootstrap_mean_change(
        baseline, read_snapshot(spark, data_dir), GDP, seed=seed
    )
