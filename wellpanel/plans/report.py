"""Annual report job: answers six questions from a shared panel and writes seven output folders."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellpanel import __version__
from wellpanel.columns import (
    CONTINENT,
    COUNTRY,
    HISTORY,
    LADDER,
    LIFE,
    PANEL_COLUMNS,
    REGION,
    SNAPSHOT,
    SNAPSHOT_YEAR,
)
from wellpanel.functions.rules import CONTINENT_RULES, Rule
from wellpanel.operators.harmonise import (
    check_values,
    union_sources,
    union_labelled_sources,
)
from wellpanel.plans import questions
from wellpanel.runtime import cached, map_concurrently, make_scratch_path
from wellpanel.sources import receipts, tables
from wellpanel.sources.files import child_path
from wellpanel.sources.parquet import save

_log = logging.getLogger(__name__)

# Output folder names that downstream consumers of the report depend on.
HAPPIEST = "Ejercicio1"
HAPPIEST_BY_CONTINENT = "Ejercicio2"
MOST_FREQUENT_LEADER = "Ejercicio3"
TOP_GDP_HAPPINESS_RANK = "Ejercicio4"
GDP_CHANGE = "Ejercicio5"
HIGHEST_LIFE_EXPECTANCY = "Ejercicio6_1"
WINNER_LIFE_EXPECTANCY = "Ejercicio6_2"

# Column name and data type of each output's primary metric.
_PRIMARY_METRICS = {
    HAPPIEST: (LADDER, "double"),
    HAPPIEST_BY_CONTINENT: (LADDER, "double"),
    MOST_FREQUENT_LEADER: ("wins", "bigint"),
    TOP_GDP_HAPPINESS_RANK: ("happiness_ranking", "bigint"),
    GDP_CHANGE: ("pct_change", "double"),
    HIGHEST_LIFE_EXPECTANCY: (f"avg_{LIFE}", "double"),
    WINNER_LIFE_EXPECTANCY: (LIFE, "double"),
}
FOLDERS = tuple(_PRIMARY_METRICS)


@dataclass(frozen=True)
class ReportSettings:
    """Years and continent rules used by the report. Defaults match the 2021 edition."""

    snapshot_year: int = SNAPSHOT_YEAR
    base_year: int = 2020
    means_after: int = 2016
    lookup_year: int = 2019
    rules: tuple[Rule, ...] = CONTINENT_RULES

    @classmethod
    def for_edition(cls, year: int) -> ReportSettings:
        """Return settings with all years set relative to the given edition year."""
        return cls(year, base_year=year - 1, means_after=year - 5, lookup_year=year - 2)


DEFAULT_SETTINGS = ReportSettings()


def run_report(
    snapshot: DataFrame,
    history: DataFrame,
    output_root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    folders: Collection[str] = FOLDERS,
    cache: bool = False,
    input_paths: Sequence[str] = (),
) -> list[str]:
    """Write the report outputs under ``output_root`` and return the folders written.

    Both source tables are validated before any write. Each completed folder gets a completion
    marker that fingerprints its input and settings, so a restart skips up-to-date outputs and
    rewrites any that are missing, partial or stale.

    Pass ``input_paths`` if the tables were read unmodified from those paths. The input is then
    fingerprinted by its files, so a no-op restart reads no rows; otherwise all rows are hashed.
    Enable ``cache`` for sources that are expensive to read, such as CSV.
    """
    if unknown := set(folders) - set(FOLDERS):
        raise ValueError(f"The report has no answers named {sorted(unknown)}")
    spark = snapshot.sparkSession
    snapshot = tables.conform_snapshot(
        snapshot, [*PANEL_COLUMNS, REGION], settings.snapshot_year
    )
    history = tables.conform_history(history)
    panel = union_labelled_sources({SNAPSHOT: snapshot, HISTORY: history})
    with cached(panel) if cache else nullcontext():
        file_fingerprint = input_paths and receipts.fingerprint_files(
            spark, *input_paths
        )
        fingerprint = f"{__version__} {settings} {file_fingerprint or receipts.fingerprint_rows(panel)}"
        if all(
            receipts.has_valid_completion_marker(
                spark, child_path(output_root, f), fingerprint
            )
            for f in folders
        ):
            return []
        if input_paths:
            map_concurrently(spark, check_values, [snapshot, history])
        builders = _get_answer_builders(panel, output_root, settings)

        def write_outputs(chain: Sequence[str]) -> list[str]:
            written = []
            for folder in chain:
                path = child_path(output_root, folder)
                if written or not receipts.has_valid_completion_marker(
                    spark, path, fingerprint
                ):
                    save(builders[folder](), output_root, folder)
                    receipts.write_completion_marker(spark, path, fingerprint)
                    written.append(folder)
                    _log.info("Saved %s", path)
            return written

        return [
            folder
            for written in map_concurrently(
                spark, write_outputs, _build_dependency_chains(folders)
            )
            for folder in written
        ]


def read_report(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the folder, continent, country and primary metric of each saved report row."""

    def read_primary_metric(folder: str, metric_col: str, data_type: str) -> DataFrame:
        # Columns missing from an output are read as null.
        reader = spark.read.schema(
            f"{CONTINENT} string, {COUNTRY} string, {metric_col} {data_type}"
        )
        return reader.parquet(child_path(output_root, folder)).selectExpr(
            f"'{folder}' AS folder",
            CONTINENT,
            COUNTRY,
            f"double({metric_col}) AS figure",
        )

    return union_sources(
        *(
            read_primary_metric(folder, *metric)
            for folder, metric in _PRIMARY_METRICS.items()
        )
    )


def report_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Write the first ``stop_after`` outputs, then restart the report and run it to completion.

    This simulates failure recovery. The second run skips completed outputs and writes the rest.
    The result, the primary metric of each saved row, matches that of an uninterrupted run.
    """
    output_root = output_root or make_scratch_path(spark, "report")
    table_names = tables.SNAPSHOT_TABLE, tables.HISTORY_TABLE
    paths = [tables.table_path(data_dir, name) for name in table_names]
    snapshot, history = map(spark.read.parquet, paths)
    for folders in (FOLDERS[:stop_after], FOLDERS):
        run_report(snapshot, history, output_root, folders=folders, input_paths=paths)
    return read_report(spark, output_root)


def _get_answer_builders(
    panel: DataFrame, output_root: str, settings: ReportSettings
) -> dict[str, Callable[[], DataFrame]]:
    snapshot = panel.filter(col("source") == SNAPSHOT)
    history = panel.filter(col("source") == HISTORY)

    def build_winner_life_expectancy() -> DataFrame:
        winner = panel.sparkSession.read.parquet(
            child_path(output_root, HIGHEST_LIFE_EXPECTANCY)
        )
        return questions.get_winner_life_expectancy(winner, panel, settings.lookup_year)

    return {
        HAPPIEST: lambda: questions.find_happiest_country(snapshot),
        HAPPIEST_BY_CONTINENT: lambda: questions.find_happiest_by_continent(
            snapshot, settings.rules
        ),
        MOST_FREQUENT_LEADER: lambda: questions.find_most_frequent_leader(panel),
        TOP_GDP_HAPPINESS_RANK: lambda: questions.get_top_gdp_happiness_rank(
            history, settings.base_year
        ),
        GDP_CHANGE: lambda: questions.compute_gdp_change(
            snapshot, history, settings.base_year
        ),
        HIGHEST_LIFE_EXPECTANCY: lambda: questions.longest_lived(
            panel, settings.means_after
        ),
        WINNER_LIFE_EXPECTANCY: build_winner_life_expectancy,
    }


def _build_dependency_chains(folders: Collection[str]) -> list[tuple[str, ...]]:
    """Group requested outputs into chains that can run concurrently, each in dependency order."""
    needs_winner = WINNER_LIFE_EXPECTANCY in folders
    winner_chain = (
        (HIGHEST_LIFE_EXPECTANCY, WINNER_LIFE_EXPECTANCY) if needs_winner else ()
    )
    return [
        (folder,)
        for folder in FOLDERS
        if folder in folders and folder not in winner_chain
    ] + [winner_chain]
