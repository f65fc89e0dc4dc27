"""Queries by region and by continent, with continents derived from the report's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
)

from wellpanel.columns import (
    CONTINENT,
    COUNTRY,
    LADDER,
    PANEL_MEASURES,
    REGION,
    SCORE_COLUMNS,
    YEAR,
)
from wellpanel.operators import ranking
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.operators.labelling import country_regions, with_continent
from wellpanel.operators.profile import value_counts
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.statistics import decompose_variance
from wellpanel.runtime import checkpoint
from wellpanel.sources.tables import read_panel, read_snapshot


def region_rows(
    spark: SparkSession, data_dir: str, region: str = "Middle East and North Africa"
) -> DataFrame:
    """Return the snapshot rows for ``region``. The default region spans two continents."""
    return _read_regional_scores(spark, data_dir).filter(col(REGION) == region)


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct region value in the snapshot with its row count.

    Continent rules match exact text, so they may miss rows with a misspelled region.
    """
    return value_counts(read_snapshot(spark, data_dir, [REGION]), REGION)


def label_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each snapshot row with a continent using the report's rules."""
    return with_continent(_read_regional_scores(spark, data_dir))


def continent_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means by continent and year, mapping history rows to their country's 2021 region."""
    mean_exprs = [avg(measure).alias(f"avg_{measure}") for measure in PANEL_MEASURES]
    labelled = with_continent(
        _build_region_lookup(spark, data_dir).join(read_panel(spark, data_dir))
    )
    return labelled.groupBy(CONTINENT, YEAR).agg(
        count("*").alias("n_rows"), *mean_exprs
    )


def continent_most_frequent_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country that ranked first in the most years for each continent."""
    scores = drop_null_rows(read_panel(spark, data_dir, SCORE_COLUMNS), *SCORE_COLUMNS)
    regions = country_regions(read_snapshot(spark, data_dir, [COUNTRY, REGION]))
    labelled = checkpoint(
        with_continent(lookup_join(scores, regions, [COUNTRY])).drop(REGION)
    )
    leaders = ranking.leaders(labelled, LADDER, [CONTINENT, YEAR])
    # Deduplicate country-year rows after filtering to the leaders to avoid shuffling the panel.
    wins = leaders.groupBy(CONTINENT, COUNTRY).agg(count_distinct(YEAR).alias("wins"))
    return ranking.get_top_k_per_group(
        wins, [CONTINENT], ranking.ranking_order("wins")
    ).drop("place")


def continent_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's happiness variance into between- and within-continent components."""
    scores = drop_null_rows(read_panel(spark, data_dir, SCORE_COLUMNS), YEAR, LADDER)
    labelled = with_continent(_build_region_lookup(spark, data_dir).join(scores))
    return decompose_variance(labelled, LADDER, CONTINENT, [YEAR])


def continent_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 2021 scores to region, continent and world level in a single table."""
    level = lit(["region", "continent", "world"])[
        grouping(CONTINENT) + grouping(REGION)
    ]
    # A rollup of empty input has no grand total. Add an uncounted dummy row to guarantee one.
    dummy_row = spark.range(0, 1, numPartitions=1).select(lit(False).alias("is_row"))
    return (
        label_continent(spark, data_dir)
        .withColumn("is_row", lit(True))
        .unionByName(dummy_row, allowMissingColumns=True)
        .rollup(CONTINENT, REGION)
        .agg(
            level.alias("summary_level"),
            count_if("is_row").alias("n_rows"),
            count_distinct(COUNTRY).alias("n_countries"),
            avg(LADDER).alias("avg_ladder_score"),
            F.max(LADDER).alias("max_ladder_score"),
        )
        .filter("n_rows > 0 OR summary_level = 'world'")
        .selectExpr("summary_level", "* EXCEPT (summary_level)")
    )


def _read_regional_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, data_dir, [REGION, COUNTRY, LADDER])


def _build_region_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Build a lookup of one region per country from the snapshot, used for rows of any year."""
    return Lookup(
        country_regions(read_snapshot(spark, data_dir, [COUNTRY, REGION])), [COUNTRY]
    )
