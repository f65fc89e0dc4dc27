"""Happiness rankings, top-ranked countries and rank changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc_nulls_last, expr

from wellpanel.columns import (
    COUNTRY,
    GDP,
    LADDER,
    REGION,
    SCORE_COLUMNS,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.operators import ranking
from wellpanel.operators.harmonise import union_sources
from wellpanel.operators.joins import Lookup, join_lookups, lookup_join
from wellpanel.operators.series import (
    drop_null_rows,
    aggregate_per_period,
    count_transitions,
    find_consecutive_runs,
)
from wellpanel.runtime import checkpoint, run_concurrently
from wellpanel.sources.tables import read_history, read_panel, read_snapshot


def rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by happiness score within each year. Ties share a rank and leave a gap."""
    scores = read_panel(spark, data_dir, SCORE_COLUMNS)
    return ranking.with_rank(scores, LADDER, [YEAR], "year_rank")


def leaders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring rows for each year, including ties.

    If all scores in a year are null, every row for that year is returned.
    """
    return ranking.leaders(
        read_panel(spark, data_dir, [YEAR, COUNTRY, LADDER]), LADDER, [YEAR]
    )


def leader_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yearly leader's win count, number of years won, and first and last win."""
    wins = ranking.count_wins(read_panel(spark, data_dir, SCORE_COLUMNS), LADDER)
    return wins.withColumnRenamed("periods_won", "years_won")


def top_k_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` scores overall, breaking ties by country name, then earliest year."""
    scores = read_panel(spark, data_dir, SCORE_COLUMNS)
    return ranking.get_ranked_top_k(scores, LADDER, k, ties=[COUNTRY, YEAR])


def top_countries_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history rows for the countries that rank first in their region in 2021."""
    scores = drop_null_rows(
        read_snapshot(spark, data_dir, [COUNTRY, REGION, LADDER]), LADDER
    )
    leaders = drop_null_rows(ranking.leaders(scores, LADDER, [REGION]), COUNTRY).select(
        COUNTRY
    )
    return lookup_join(
        read_history(spark, data_dir), leaders.distinct(), [COUNTRY], "semi"
    )


def standing_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 2021 row's global rank, regional rank and score gap to the regional leader."""
    scores = read_snapshot(spark, data_dir, [COUNTRY, REGION, LADDER, YEAR])
    region_stats = scores.groupBy(REGION).agg(
        avg(LADDER).alias("region_mean"), F.max(LADDER).alias("region_best")
    )
    lookups = run_concurrently(
        spark,
        lambda: ranking.build_rank_lookup(scores, LADDER, [YEAR], "world_rank"),
        lambda: ranking.build_rank_lookup(scores, LADDER, [REGION], "region_rank"),
        lambda: Lookup(region_stats, [REGION]),
    )
    gap = col("region_best") - col(LADDER)
    return (
        join_lookups(scores, lookups)
        .withColumn("gap_to_leader", gap)
        .drop(YEAR, "region_best")
    )


def top_gdp_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's highest-GDP country with its happiness rank and the year's row count."""
    panel = drop_null_rows(
        read_panel(spark, data_dir, [YEAR, COUNTRY, GDP, LADDER]), YEAR
    )
    tiebreakers = [asc_nulls_last(COUNTRY), desc_nulls_last(LADDER)]
    return ranking.rank_top_row_per_group(
        panel, GDP, tiebreakers, LADDER, [YEAR], "happiness_ranking"
    )


def rank_movers(
    spark: SparkSession, data_dir: str, base_year: int = SNAPSHOT_YEAR - 1
) -> DataFrame:
    """Compute each country's rank change from ``base_year`` to 2021, using its highest scores."""
    years = (base_year, SNAPSHOT_YEAR)
    scores = union_sources(
        read_history(spark, data_dir, SCORE_COLUMNS).filter(col(YEAR) == base_year),
        read_snapshot(spark, data_dir, SCORE_COLUMNS),
    )
    base_col, snapshot_col = (f"rank_{year}" for year in years)
    rank_exprs = [
        expr(f"max(rank) FILTER (WHERE {YEAR} = {year}) AS rank_{year}")
        for year in years
    ]
    ranked = ranking.with_rank(
        checkpoint(aggregate_per_period(scores, LADDER)), LADDER, [YEAR]
    )
    paired_ranks = drop_null_rows(
        ranked.groupBy(COUNTRY).agg(*rank_exprs), base_col, snapshot_col
    )
    return paired_ranks.withColumn("places_gained", col(base_col) - col(snapshot_col))


def top_decile_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's runs of consecutive years in the top happiness decile.

    Countries are ranked by their highest score per year, and tied countries share a decile.
    """
    best_scores = _read_best_yearly_scores(spark, data_dir)
    return find_consecutive_runs(
        ranking.filter_top_fraction(best_scores, LADDER, [YEAR], one_in=10)
    )


def decile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions of countries between happiness deciles.

    Decile 1 is the happiest. Large shares on the diagonal indicate stable rankings.
    """
    best_scores = _read_best_yearly_scores(spark, data_dir)
    return count_transitions(
        ranking.with_quantile_band(best_scores, LADDER, [YEAR], 10, "decile"), "decile"
    )


def _read_best_yearly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        aggregate_per_period(read_panel(spark, data_dir, SCORE_COLUMNS), LADDER)
    )
