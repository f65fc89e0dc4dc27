"""Streaming jobs that consume the revision feed in a data directory.

Each call processes all available files and returns the job's output table. Calling a job again
with the same ``output_root`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpanel.columns import COUNTRY, REGION
from wellpanel.runtime import make_scratch_path
from wellpanel.sources.feeds import stream_feed
from wellpanel.sources.files import child_path
from wellpanel.sources.tables import (
    REVISIONS_TABLE,
    read_history,
    read_snapshot,
    table_path,
)
from wellpanel.streaming.monitoring import DailyCounts, ScoreAlerts
from wellpanel.streaming.standings import (
    LatestRevisions,
    RegionYearMeans,
    YearlyLeaders,
)


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the latest revision for each country and year, excluding deleted records."""
    job = LatestRevisions(
        spark, _resolve_job_root(spark, output_root, "latest_revisions")
    )
    return job.catch_up(_stream_revisions(spark, data_dir))


def stream_yearly_leaders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain each year's top-scoring countries, including when a revision displaces a leader."""
    job_root = _resolve_job_root(spark, output_root, "yearly_leaders")
    job = YearlyLeaders(spark, job_root, read_history(spark, data_dir))
    return job.catch_up(_stream_revisions(spark, data_dir))


def stream_region_year_means(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the mean of the current revised scores for each region and year."""
    job_root = _resolve_job_root(spark, output_root, "region_year_means")
    job = RegionYearMeans(
        spark, job_root, read_snapshot(spark, data_dir, [COUNTRY, REGION])
    )
    return job.catch_up(_stream_revisions(spark, data_dir))


def stream_daily_revision_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count deduplicated revisions by issue date and report those that arrive over a week late."""
    job = DailyCounts(spark, _resolve_job_root(spark, output_root, "daily_counts"))
    return job.catch_up(_stream_revisions(spark, data_dir))


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Emit one alert for each revision that changes a published score by more than 10%."""
    job = ScoreAlerts(
        spark,
        _resolve_job_root(spark, output_root, "alerts"),
        read_history(spark, data_dir),
    )
    return job.catch_up(_stream_revisions(spark, data_dir))


def _resolve_job_root(
    spark: SparkSession, output_root: str | None, job_name: str
) -> str:
    return child_path(output_root or make_scratch_path(spark, "streams"), job_name)


def _stream_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, REVISIONS_TABLE))
