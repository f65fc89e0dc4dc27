"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from tests.sessions import get_query_plan, work_done
from wellpanel.plans import (
    deliveries,
    quality,
    questions,
    rankings,
    regions,
    report,
    rules,
    statistics,
    trends,
)
from wellpanel.runtime import settings
from wellpanel.sources.tables import read_history, read_panel, read_snapshot, read_table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, small_dir):
    snapshot = read_snapshot(spark, small_dir)
    history = read_history(spark, small_dir)
    plan = get_query_plan(questions.compute_gdp_change(snapshot, history, 2020))
    assert "EqualTo(year,2020)" in plan
    assert "ReadSchema: struct<year:int,log_gdp_per_capita:double>" in plan
    assert "ReadSchema: struct<logged_gdp_per_capita:double>" in plan


def test_filter_on_earlier_year_prunes_snapshot_scan(spark, small_dir):
    assert "wellbeing_snapshot" not in get_query_plan(
        read_panel(spark, small_dir).where("year = 2019")
    )


def test_top_country_is_broadcast_without_global_sort(spark, small_dir):
    panel = read_panel(spark, small_dir)
    plan = get_query_plan(
        questions.get_winner_life_expectancy(
            questions.longest_lived(panel, 2016), panel, 2019
        )
    )
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin LeftSemi" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (regions.label_continent, 0),
        (rules.label_by_rule_table, 0),
        (deliveries.csv_header_names, 0),
        (rankings.top_k_rows, 0),
        (deliveries.csv_column_types, 1),
        (quality.panel_grain_violations, 1),
        (trends.ladder_by_year_wide, 1),
        (trends.latest_known_figures, 1),
        (trends.country_trend_slopes, 1),
        (trends.rolling_life_expectancy, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, small_dir, job, expected
):
    plan = get_query_plan(job(spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "most_jobs", "most_scans", "most_shuffled"),
    [
        (rankings.rank_within_year, 8, 2, 1.6),
        (rankings.leaders_per_year, 8, 2, 0.01),
        (rankings.top_countries_history, 10, 1.1, 0.01),
        (statistics.approx_rank_within_year, 8, 2, 0.01),
        (regions.continent_most_frequent_leader, 14, 1.1, 1.1),
        (quality.panel_grain_violations, 6, 2, 1.05),
        (trends.rolling_life_expectancy, 6, 2, 1.05),
        (report.report_with_restart, 30, 7.2, 0.2),
    ],
)
def test_job_count_scans_and_shuffles_stay_within_budget(
    spark, medium_dir, job, most_jobs, most_scans, most_shuffled
):
    n_rows = read_panel(spark, medium_dir).count()
    with work_done(spark) as metrics:
        result = job(spark, medium_dir)
        result.write.format("noop").mode("overwrite").save()
    assert 0 < metrics.n_jobs <= most_jobs
    assert n_rows <= metrics.rows_read <= most_scans * n_rows
    assert metrics.rows_shuffled <= most_shuffled * n_rows
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", get_query_plan(result)
    )


def test_join_shuffles_scores_once_when_regions_exceed_broadcast_threshold(
    spark, medium_dir
):
    n_rows = read_panel(spark, medium_dir).count()
    # High enough to broadcast the top score per continent and year, but not one row per country.
    overrides = {"spark.sql.autoBroadcastJoinThreshold": "20kb"}
    with settings(spark, overrides), work_done(spark) as metrics:
        regions.continent_most_frequent_leader(spark, medium_dir).collect()
    assert metrics.rows_shuffled <= 1.2 * n_rows


def test_csv_is_parsed_once_and_partitions_are_pruned_by_file_kind(
    spark, medium_dir, tmp_path
):
    lines = read_table(spark, medium_dir, "csv_lines")
    n_lines = lines.count()
    with work_done(spark) as load_metrics:
        panel = deliveries.load_lines(lines, str(tmp_path)).panel
    # One scan finds the headers, and a second validates and writes the lines.
    assert (load_metrics.rows_read, load_metrics.rows_shuffled) == (2 * n_lines, 0)
    with work_done(spark) as read_metrics:
        snapshot = panel.where("file_kind = 'snapshot'").collect()
    assert read_metrics.rows_read == len(snapshot) < n_lines / 2
