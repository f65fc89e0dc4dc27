"""Test that every job expressible in SQL matches its reference query."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tests.sessions import is_cache_empty
from wellpanel.plans import (
    answers,
    answers_sql,
    deliveries,
    deliveries_sql,
    names,
    names_sql,
    quality,
    quality_sql,
    rankings,
    rankings_sql,
    regions,
    regions_sql,
    report,
    report_sql,
    revisions,
    revisions_sql,
    rules,
    rules_sql,
    statistics,
    statistics_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)
from wellpanel.runtime import settings

SQL_BY_JOB = {
    deliveries.report_from_csv: deliveries_sql.REPORT_FROM_CSV,
    deliveries.csv_ingest_panel: deliveries_sql.CSV_INGEST_PANEL,
    deliveries.csv_quarantine: deliveries_sql.CSV_QUARANTINE,
    deliveries.csv_header_names: deliveries_sql.CSV_HEADER_NAMES,
    deliveries.csv_column_types: deliveries_sql.CSV_COLUMN_TYPES,
    report.report_with_restart: report_sql.PRIMARY_METRICS,
    answers.happiest_country: answers_sql.HAPPIEST_COUNTRY,
    answers.leaders_by_continent: answers_sql.LEADERS_BY_CONTINENT,
    answers.most_frequent_leader: answers_sql.MOST_FREQUENT_LEADER,
    answers.rank_of_top_gdp: answers_sql.RANK_OF_TOP_GDP,
    answers.gdp_period_change: answers_sql.GDP_PERIOD_CHANGE,
    answers.top_mean_life_expectancy: answers_sql.TOP_MEAN_LIFE_EXPECTANCY,
    answers.winner_life_expectancy_2019: answers_sql.WINNER_LIFE_EXPECTANCY_2019,
    storage.harmonised_panel: storage_sql.HARMONISED_PANEL,
    storage.csv_scan_inferred: storage_sql.HISTORY_THROUGH_CSV,
    storage.parquet_sink_overwrite: storage_sql.PUBLISHED_SCORES,
    storage.edition_rollover: storage_sql.EDITION_ROLLOVER,
    storage.edition_release_gate: storage_sql.EDITION_AUDIT,
    quality.input_profile: quality_sql.INPUT_PROFILE,
    quality.panel_grain_violations: quality_sql.PANEL_GRAIN_VIOLATIONS,
    quality.source_reconciliation: quality_sql.SOURCE_RECONCILIATION,
    quality.country_coverage: quality_sql.COUNTRY_COVERAGE,
    quality.score_outliers: quality_sql.SCORE_OUTLIERS,
    quality.cleaned_panel: quality_sql.CLEANED_PANEL,
    regions.region_rows: regions_sql.REGION_ROWS,
    regions.distinct_regions: regions_sql.DISTINCT_REGIONS,
    regions.label_continent: regions_sql.LABEL_CONTINENT,
    regions.continent_year_means: regions_sql.CONTINENT_YEAR_MEANS,
    regions.continent_most_frequent_leader: regions_sql.CONTINENT_MOST_FREQUENT_LEADER,
    regions.continent_variance_split: regions_sql.CONTINENT_VARIANCE_DECOMPOSITION,
    regions.continent_region_rollup: regions_sql.CONTINENT_REGION_ROLLUP,
    rules.label_by_rule_table: rules_sql.LABEL_BY_RULE_TABLE,
    rules.rule_coverage_audit: rules_sql.RULE_COVERAGE_AUDIT,
    rules.relabel_impact: rules_sql.RELABEL_IMPACT,
    rankings.rank_within_year: rankings_sql.RANK_WITHIN_YEAR,
    rankings.leaders_per_year: rankings_sql.LEADERS_PER_YEAR,
    rankings.leader_win_counts: rankings_sql.LEADER_WIN_COUNTS,
    rankings.top_k_rows: rankings_sql.TOP_K_ROWS,
    rankings.top_countries_history: rankings_sql.TOP_COUNTRIES_HISTORY,
    rankings.standing_in_region: rankings_sql.RANK_WITHIN_REGION,
    rankings.top_gdp_rank_by_year: rankings_sql.TOP_GDP_RANK_BY_YEAR,
    rankings.rank_movers: rankings_sql.RANK_MOVERS,
    rankings.top_decile_streaks: rankings_sql.TOP_DECILE_STREAKS,
    rankings.decile_transitions: rankings_sql.DECILE_TRANSITIONS,
    trends.country_means_since: trends_sql.COUNTRY_MEANS_SINCE,
    trends.yearly_mean_changes: trends_sql.YEARLY_MEAN_CHANGES,
    trends.like_for_like_gdp_change: trends_sql.LIKE_FOR_LIKE_GDP_CHANGE,
    trends.gdp_change_parts: trends_sql.GDP_CHANGE_DECOMPOSITION,
    trends.country_year_over_year: trends_sql.COUNTRY_YEAR_OVER_YEAR,
    trends.rolling_life_expectancy: trends_sql.ROLLING_LIFE_EXPECTANCY,
    trends.interpolated_panel: trends_sql.INTERPOLATED_PANEL,
    trends.latest_known_figures: trends_sql.LATEST_KNOWN_VALUES,
    trends.ladder_by_year_wide: trends_sql.LADDER_BY_YEAR_WIDE,
    trends.country_trend_slopes: trends_sql.COUNTRY_TREND_SLOPES,
    statistics.measure_correlations: statistics_sql.MEASURE_CORRELATIONS,
    statistics.gdp_happiness_rank_agreement: statistics_sql.GDP_HAPPINESS_RANK_AGREEMENT,
    revisions.history_upsert: revisions_sql.HISTORY_UPSERT,
    revisions.revision_validity_periods: revisions_sql.REVISION_VALIDITY_PERIODS,
    revisions.gdp_mean_by_vintage: revisions_sql.GDP_MEAN_BY_VINTAGE,
    revisions.report_as_of: revisions_sql.REPORT_AS_OF_OCTOBER,
    streams.stream_latest_revisions: streams_sql.LATEST_REVISIONS,
    streams.stream_yearly_leaders: streams_sql.YEARLY_LEADERS,
    streams.stream_region_year_means: streams_sql.REGION_YEAR_MEANS,
    streams.stream_daily_revision_counts: streams_sql.DAILY_REVISION_COUNTS,
    streams.stream_revision_alerts: streams_sql.REVISION_ALERTS,
    names.country_name_groups: names_sql.COUNTRY_NAME_GROUPS,
    names.current_country_names: names_sql.CURRENT_COUNTRY_NAMES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_and_edge_case_tables(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
    assert is_cache_empty(spark)


@parametrize_jobs
def test_matches_sql_at_large_scale_with_non_default_config(
    spark, large_scale, job, odd_dir
):
    overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, overrides):
        assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)
