"""One job per report answer. Each overwrites its output directory and returns the saved result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpanel.columns import COUNTRY, LADDER, REGION
from wellpanel.plans import questions, report
from wellpanel.plans.report import DEFAULT_SETTINGS
from wellpanel.runtime import make_scratch_path
from wellpanel.sources.parquet import save
from wellpanel.sources.tables import read_history, read_panel, read_snapshot


def happiest_country(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 1: find the happiest country of 2021.

    Snapshot rows are ranked individually, and ties are broken by ascending country name.
    """
    answer = questions.find_happiest_country(
        read_snapshot(spark, data_dir, [COUNTRY, LADDER])
    )
    return _publish(answer, output_root, report.HAPPIEST)


def leaders_by_continent(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 2: find the happiest countries of 2021 per continent, including ties.

    ``Unknown`` and ``Not classified`` are treated as continents too.
    """
    snapshot = read_snapshot(spark, data_dir, [COUNTRY, REGION, LADDER])
    answer = questions.find_happiest_by_continent(snapshot, DEFAULT_SETTINGS.rules)
    return _publish(answer, output_root, report.HAPPIEST_BY_CONTINENT)


def most_frequent_leader(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 3: find the country ranked first most often across all years.

    Every top-ranked row counts as a full win, including tied rows. Ties in the win count are
    broken by ascending country name.
    """
    answer = questions.find_most_frequent_leader(read_panel(spark, data_dir))
    return _publish(answer, output_root, report.MOST_FREQUENT_LEADER)


def rank_of_top_gdp(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 4: find the happiness rank of the country with the highest GDP per capita in 2020.

    Its rank is one more than the number of 2020 history rows with a higher score.
    """
    history = read_history(spark, data_dir)
    answer = questions.get_top_gdp_happiness_rank(history, DEFAULT_SETTINGS.base_year)
    return _publish(answer, output_root, report.TOP_GDP_HAPPINESS_RANK)


def gdp_period_change(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 5: compute the size and direction of the 2020-2021 change in mean log GDP.

    Always returns one row. The change is null if either mean is null or the base mean is 0.
    """
    snapshot = read_snapshot(spark, data_dir)
    history = read_history(spark, data_dir)
    answer = questions.compute_gdp_change(snapshot, history, DEFAULT_SETTINGS.base_year)
    return _publish(answer, output_root, report.GDP_CHANGE)


def top_mean_life_expectancy(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 6, part 1: find the country with the highest mean life expectancy after 2016.

    There is no minimum sample size; ``num_registers`` is the top country's row count.
    """
    answer = questions.longest_lived(
        read_panel(spark, data_dir), DEFAULT_SETTINGS.means_after
    )
    return _publish(answer, output_root, report.HIGHEST_LIFE_EXPECTANCY)


def winner_life_expectancy_2019(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Question 6, part 2: look up the 2019 life expectancy of the top country from part 1.

    The result is empty if that country has no 2019 row; there is no fallback to the runner-up.
    """
    panel = read_panel(spark, data_dir)
    winner = questions.longest_lived(panel, DEFAULT_SETTINGS.means_after)
    answer = questions.get_winner_life_expectancy(
        winner, panel, DEFAULT_SETTINGS.lookup_year
    )
    return _publish(answer, output_root, report.WINNER_LIFE_EXPECTANCY)


def _publish(answer: DataFrame, output_root: str | None, folder: str) -> DataFrame:
    return save(
        answer, output_root or make_scratch_path(answer.sparkSession, "report"), folder
    )
