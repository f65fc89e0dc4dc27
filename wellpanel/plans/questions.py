"""Queries for the six questions in the annual report, run against harmonised tables.

Current-edition queries read only the snapshot, even if the history contains rows for the same
year. Multi-year queries read the panel, which is the union of both tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from wellpanel.columns import (
    CONTINENT,
    COUNTRY,
    GDP,
    LADDER,
    LIFE,
    PANEL_COLUMNS,
    REGION,
    YEAR,
)
from wellpanel.functions.rules import Rule
from wellpanel.operators import ranking, trends
from wellpanel.operators.labelling import with_continent


def find_happiest_country(snapshot: DataFrame) -> DataFrame:
    """Return the highest-scoring row without aggregating, breaking ties by country name."""
    return ranking.get_top_k(snapshot.select(COUNTRY, LADDER), LADDER)


def find_happiest_by_continent(snapshot: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the highest-scoring rows for each continent, including ties."""
    labelled = with_continent(snapshot, rules).select(
        CONTINENT, COUNTRY, LADDER, REGION
    )
    leaders = ranking.leaders(labelled, LADDER, [CONTINENT])
    return leaders.withColumn("happy_by_continent_rank", lit(1).cast("bigint"))


def find_most_frequent_leader(panel: DataFrame) -> DataFrame:
    """Return the country that ranked first most often. A tie for first counts as a full win."""
    return ranking.get_top_k(
        ranking.count_wins(panel, LADDER).select(COUNTRY, "wins"), "wins"
    )


def get_top_gdp_happiness_rank(history: DataFrame, year: int) -> DataFrame:
    """Return the happiness rank in ``year`` of the country with that year's highest GDP."""
    year_df = history.filter(col(YEAR) == year).select(*PANEL_COLUMNS)
    tiebreakers = [
        asc_nulls_last(COUNTRY),
        desc_nulls_last(LADDER),
        desc_nulls_last(LIFE),
    ]
    return ranking.rank_top_row_overall(
        year_df, GDP, tiebreakers, LADDER, "happiness_ranking"
    )


def compute_gdp_change(
    snapshot: DataFrame, history: DataFrame, base_year: int
) -> DataFrame:
    """Compute the percentage change in mean log GDP from ``base_year`` to the snapshot.

    Log values are averaged directly over the countries present in each year, so the result is
    not an economic growth rate.
    """
    return trends.compute_mean_change(
        history.filter(col(YEAR) == base_year), snapshot, GDP
    )


def longest_lived(panel: DataFrame, after: int) -> DataFrame:
    """Which country has the highest mean healthy life expectancy in the years ``after``?"""
    return trends.get_top_k_means(panel.filter(col(YEAR) > after), LIFE).drop(
        "n_values"
    )


def get_winner_life_expectancy(
    winner: DataFrame, panel: DataFrame, year: int
) -> DataFrame:
    """Return the life expectancy in ``year`` of the country selected by :func:`longest_lived`."""
    year_df = panel.filter(col(YEAR) == year).select(COUNTRY, YEAR, LIFE)
    return trends.filter_to_winner(year_df, winner)
