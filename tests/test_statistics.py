"""Tests that approximate statistics match brute-force results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.comparison import assert_same_rows
from tests.datasets import load, load_panel
from wellpanel.columns import COUNTRY, GDP, LADDER, PANEL_MEASURES, YEAR
from wellpanel.operators.bootstrap import bootstrap_mean_change
from wellpanel.operators.cross_products import compute_correlations
from wellpanel.operators.series import fit_trend_lines
from wellpanel.operators.sketches import estimate_entity_counts
from wellpanel.operators.statistics import rank_correlation, decompose_variance
from wellpanel.plans import statistics, trends


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    panel = load_panel(data_dir).melt(YEAR, list(PANEL_MEASURES), "measure").dropna()
    groups = panel.groupby([YEAR, "measure"])["value"]
    actual = statistics.approx_measure_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups * len(statistics.PERCENTILES)
    for year, measure, percentile, n_values, quantile in actual:
        values = groups.get_group((year, measure)).to_numpy()
        assert n_values == len(values) and quantile in values
        assert (values < quantile).sum() <= (percentile / 100 + 0.001) * n_values + 1
        assert (values <= quantile).sum() >= (percentile / 100 - 0.001) * n_values - 1


def test_approx_country_counts_are_within_tolerance(spark, data_dir):
    panel = load_panel(data_dir)
    actual = statistics.approx_country_counts(spark, data_dir).collect()
    assert len(actual) == panel[YEAR].nunique()
    for year, n_rows, n_countries, n_cumulative in actual:
        assert n_rows == (panel[YEAR] == year).sum()
        assert n_countries == pytest.approx(
            panel[panel[YEAR] == year][COUNTRY].nunique(), rel=0.01
        )
        assert n_cumulative == pytest.approx(
            panel[panel[YEAR] <= year][COUNTRY].nunique(), rel=0.01
        )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    names = spark.range(200_000).selectExpr(
        "string(id) AS country_name", "id % 2 AS year"
    )
    counts = estimate_entity_counts(names)
    cumulative_counts = sorted(row.n_entities_so_far for row in counts.collect())
    assert cumulative_counts == pytest.approx([1e5, 2e5], rel=0.04)
    counts_with_duplicates = estimate_entity_counts(names.union(names).repartition(5))
    assert_same_rows(
        counts_with_duplicates, counts.withColumn("n_rows", 2 * col("n_rows"))
    )


def test_cumulative_counts_handle_thousands_of_sparse_years(spark):
    names = spark.range(2500).selectExpr(
        "string(id % 700) AS country_name", "id * id - 9 AS year"
    )
    expected = [(n * n - 9, 1, 1, min(n + 1, 700)) for n in range(2500)]
    assert_same_rows(estimate_entity_counts(names), expected)
    assert estimate_entity_counts(names.where("year IS NULL")).collect() == []


def test_approx_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    actual = statistics.approx_rank_within_year(spark, data_dir).toPandas()
    assert len(actual) == len(load_panel(data_dir).dropna(subset=[YEAR, LADDER]))
    for _, group in actual.groupby(YEAR):
        exact = (group[LADDER].rank(method="min", ascending=False) - 1) / len(group)
        assert (group.share_above - exact).abs().max() <= 0.005
        score_ranks = (
            group[[LADDER, "share_above"]].drop_duplicates().sort_values(LADDER)
        )
        assert (
            score_ranks[LADDER].is_unique
            and score_ranks.share_above.is_monotonic_decreasing
        )
    assert actual.share_above.between(0, 1).all()


def test_bootstrap_interval_is_close_to_normal_approximation(spark, data_dir):
    base = load(data_dir, "wellbeing_history").query("year == 2020")[GDP].dropna()
    target = load(data_dir, "wellbeing_snapshot")[GDP].dropna()
    ratio = target.mean() / base.mean()
    std_error = 100 * np.hypot(target.sem(), base.sem() * ratio) / base.mean()

    change, low, high = statistics.gdp_change_bootstrap(spark, data_dir).first()
    assert change == pytest.approx(100 * (ratio - 1))
    assert low == pytest.approx(change - 1.96 * std_error, abs=0.6 * std_error)
    assert high == pytest.approx(change + 1.96 * std_error, abs=0.6 * std_error)


def test_bootstrap_interval_is_accurate_with_many_duplicate_values(spark):
    n_rows = 400_000
    base = spark.range(n_rows).selectExpr("if(id % 2 = 0, 9D, 11D) AS x")
    target = spark.range(n_rows).selectExpr(f"if(id < {n_rows // 2}, 9D, 11D) AS x")
    std_error = 100 * np.sqrt(2 / n_rows) / 10
    actual = bootstrap_mean_change(base, target, "x").first()
    assert actual == pytest.approx(
        (0, -1.96 * std_error, 1.96 * std_error), abs=0.6 * std_error
    )


def test_seeded_bootstrap_is_independent_of_partitioning(spark):
    rows = spark.range(20_000, numPartitions=1).selectExpr("10 + sin(id % 15000) AS x")

    def get_interval(df, seed):
        return bootstrap_mean_change(df, df.where("x > 9.01"), "x", seed=seed).first()

    assert get_interval(rows.repartition(7), 1) == pytest.approx(
        get_interval(rows, 1), abs=1e-9
    )
    assert get_interval(rows, 2) != pytest.approx(get_interval(rows, 1), abs=1e-9)


@pytest.mark.parametrize("base", [[], [(1.0,), (-1.0,)]], ids=["empty", "mean of 0"])
def test_bootstrap_interval_is_null_when_change_is_undefined(spark, base):
    samples = [spark.createDataFrame(rows, "x double") for rows in (base, [(2.0,)])]
    assert_same_rows(bootstrap_mean_change(*samples, "x"), [(None, None, None)])


def test_correlation_is_null_when_measure_is_constant_on_pairwise_complete_rows(spark):
    df = spark.range(9).select(
        expr("if(id < 7, 0.1D, 5)").alias("a"),
        expr("if(id < 7, id / 3, NULL)").alias("b"),
    )
    assert_same_rows(compute_correlations(df, ["b", "a"]), [("a", "b", 7, None)])


@pytest.fixture
def one_year(spark):
    """Return uneven groups over three partitions to expose rounding error when means are merged."""
    names_expr = "transform(sequence(1, 60), n -> array_repeat(n, n + 24 * int(id)))"
    return spark.range(3, numPartitions=3).selectExpr(
        f"explode(flatten({names_expr})) AS country_name",
        "2014L AS year",
        "0.1D AS flat",
        "double(id) AS varying",
    )


def test_trend_is_null_for_single_year_regardless_of_row_count(one_year):
    trend_lines = fit_trend_lines(one_year, "varying", at=2021)
    assert_same_rows(
        trend_lines.select("slope", "fitted_2021").distinct(), [(None, None)]
    )


def test_rank_correlation_is_null_for_constant_measure(one_year):
    actual = rank_correlation(one_year, "flat", "varying", [COUNTRY])
    assert_same_rows(actual.select("rank_correlation").distinct(), [(None,)])


def test_between_group_variance_share_is_null_for_constant_measure(one_year):
    actual = decompose_variance(one_year, "flat", YEAR, [COUNTRY])
    assert_same_rows(actual.select("share_between").distinct(), [(None,)])


def test_correlations_are_numerically_stable_with_large_offsets(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "1e9 + id % 10 AS a", "id % 4 - 1e9 AS b"
    )
    exact = np.corrcoef(np.arange(1000) % 10, np.arange(1000) % 4)[0, 1]
    assert_same_rows(compute_correlations(df, ["a", "b"]), [("a", "b", 1000, exact)])


def test_level_shifts_minimise_squared_error_over_all_splits(spark, data_dir):
    means = load_panel(data_dir).groupby([COUNTRY, YEAR])[LADDER].mean().dropna()
    series = {
        name: group.droplevel(0)
        for name, group in means.groupby(COUNTRY)
        if len(group) >= 6
    }
    actual = trends.detect_country_level_shifts(spark, data_dir).collect()
    assert sorted(row[COUNTRY] for row in actual) == sorted(series)
    for name, n_years, shift_year, before, after in actual:
        values = series[name].to_numpy()
        errors = {
            split: split * values[:split].var()
            + (n_years - split) * values[split:].var()
            for split in range(3, len(values) - 2)
        }
        split = series[name].index.get_loc(shift_year)
        assert n_years == len(values) and errors[split] <= min(errors.values()) + 1e-9
        assert (before, after) == pytest.approx(
            (values[:split].mean(), values[split:].mean())
        )
