"""Test models against closed-form solutions where available, otherwise on held-out metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tests.comparison import assert_same_rows
from tests.datasets import (
    HOT_COUNTRY,
    load,
    load_panel,
    load_profiles,
    make_edge_case_tables,
    write_tables,
)
from wellpanel.columns import (
    ALL_MEASURES,
    COUNTRY,
    EXPLANATORY_MEASURES,
    GDP,
    HISTORY_NAMES,
    LADDER,
    LIFE,
    YEAR,
)
from wellpanel.models.clustering import k_means
from wellpanel.models.cross_fitting import N_FOLDS, estimate, with_predicted_class
from wellpanel.models.fixed_effects import estimate_period_effects
from wellpanel.models.moments import compute_moments
from wellpanel.models.profiles import compute_pca_index, build_standardised_profiles
from wellpanel.models.regression import fit_additive, fit_linear
from wellpanel.operators.cross_products import compute_correlations
from wellpanel.plans import modelling
from wellpanel.sources.tables import read_history


def read_quality_metrics(output_root, job: str) -> dict[str, float]:
    return dict(pd.read_parquet(output_root / f"{job}_quality").to_numpy())


def test_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "1e9 + id % 10 AS far", "0.1D AS flat"
    )
    moments = compute_moments(df, ["far", "flat"])
    assert moments.covariance[0, 0] == pytest.approx(
        np.var(np.arange(1000) % 10, ddof=1)
    )
    assert moments.covariance[1, 1] == moments.scale[1] == 0


def test_moments_are_numerically_stable_with_leading_outliers(spark):
    df = spark.range(10**6, numPartitions=1).selectExpr(
        "if(id < 101, 1e4, sin(id)) AS a"
    )
    moments = compute_moments(df.selectExpr("a", "0.3 * a + 7 AS b"), ["a", "b"])
    assert moments.correlation[0, 1] == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_unlabelled_outliers_do_not_affect_metrics_in_any_row_order(spark, order):
    def compute_metrics(df):
        label = when(col("y") > 0, "high").when(col("y") <= 0, "low")
        classified_df = with_predicted_class(df, label, ["x"], "class")
        accuracy = classified_df.agg(
            avg((label == col("class")).cast("double"))
        ).first()[0]
        correlation = compute_correlations(df, ["x", "y"]).first().correlation
        return correlation, estimate(df, "y", ["x"], "estimate").held_out_rmse, accuracy

    df = spark.range(3060, numPartitions=1).selectExpr(
        "id",
        "string(id) AS country_name",
        "if(id < 60, 1e9, sin(id)) AS x",
        "if(id < 60, NULL, sin(id) + cos(7 * id)) AS y",
    )
    expected = compute_metrics(df.where("id >= 60"))
    assert compute_metrics(df.sortWithinPartitions(F.expr(order))) == pytest.approx(
        expected, rel=1e-9
    )
    assert expected == pytest.approx((0.5**0.5, 0.5**0.5, 0.75), abs=0.02)


def test_regression_matches_least_squares_solution(spark, data_dir):
    def build_features_and_target(pdf: pd.DataFrame) -> tuple[np.ndarray, pd.Series]:
        rows = pdf.dropna(subset=list(ALL_MEASURES))
        return (
            np.column_stack([np.ones(len(rows)), rows[list(EXPLANATORY_MEASURES)]]),
            rows[LADDER],
        )

    features, scores = build_features_and_target(
        load(data_dir, "wellbeing_history").query("year < 2021")
    )
    weights = np.linalg.lstsq(features, scores)[0]
    test_features, test_scores = build_features_and_target(
        load(data_dir, "wellbeing_snapshot")
    )
    rmse = np.sqrt(np.mean((test_features @ weights - test_scores) ** 2))
    terms = [
        "intercept",
        *(HISTORY_NAMES.get(name, name) for name in EXPLANATORY_MEASURES),
    ]
    assert_same_rows(
        modelling.ladder_regression(spark, data_dir),
        [(term, weight, len(scores), rmse) for term, weight in zip(terms, weights)],
    )


@pytest.mark.parametrize(
    "second", ["0.1D", "0.3 * a + 7"], ids=["constant", "collinear"]
)
def test_rank_deficient_fit_has_no_coefficients(spark, second):
    df = spark.range(50).selectExpr("sin(id) AS y", "id / 7 AS a", f"{second} AS b")
    fit = fit_linear(df, "y", ["a", "b"])
    assert (fit.n_rows, fit.intercept, fit.weights) == (
        50,
        None,
        {"a": None, "b": None},
    )


def test_year_effects_match_least_squares_solution(spark, data_dir):
    panel = load_panel(data_dir).dropna(subset=[COUNTRY, YEAR, LADDER])
    year_dummies, country_dummies = (
        pd.get_dummies(panel[key]).astype(float) for key in (YEAR, COUNTRY)
    )
    solution = np.linalg.lstsq(
        np.hstack([year_dummies, country_dummies]), panel[LADDER]
    )[0]
    year_effects, country_effects = np.split(solution, [year_dummies.shape[1]])
    expected = panel.groupby(panel[YEAR].astype(int))[LADDER].agg(["size", "mean"])
    expected["level"] = year_effects + (country_dummies @ country_effects).mean()
    assert_same_rows(
        modelling.composition_adjusted_trend(spark, data_dir), expected.itertuples()
    )


def test_period_effects_are_estimated_per_connected_component(spark):
    rows = [
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("b", 2, 5.0),
        ("c", 3, 7.0),
        ("c", 4, 9.0),
        ("d", 5, 4.0),
    ]
    effects = estimate_period_effects(
        spark.createDataFrame(rows, [COUNTRY, YEAR, LADDER]), LADDER
    )
    assert_same_rows(
        effects.select(YEAR, "adjusted_mean"), enumerate([2.0, 3.0, 7.0, 9.0, 4.0], 1)
    )


def test_balanced_panel_with_many_periods_needs_no_adjustment(spark):
    df = spark.range(600).selectExpr(
        "id % 3 AS country_name", "id DIV 3 AS year", "sin(id) AS x"
    )
    effects = estimate_period_effects(df, "x")
    assert_same_rows(effects.select(YEAR, "adjusted_mean"), df.groupBy(YEAR).avg("x"))


def test_period_effects_are_recovered_for_long_chain_of_periods(spark):
    df = spark.range(4998).selectExpr(
        "id DIV 2 AS country_name",
        "(id + 1) DIV 2 AS year",
        "sin(year) + cos(country_name) AS x",
    )
    offset = np.cos(np.arange(2499)).mean()
    expected = [(year, np.sin(year) + offset) for year in range(2500)]
    assert_same_rows(
        estimate_period_effects(df, "x").select(YEAR, "adjusted_mean"), expected
    )


def test_index_matches_first_principal_component(spark, data_dir):
    profiles = load_profiles(data_dir)
    _, singular_values, components = np.linalg.svd(profiles, full_matrices=False)
    scores = profiles @ (components[0] * np.sign(components[0][0]))
    variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    assert_same_rows(
        modelling.wellbeing_index(spark, data_dir),
        [
            (name, index, variance_ratio)
            for name, index in (100 + 10 * scores / scores.std()).items()
        ],
    )


def test_index_is_null_for_identical_profiles(spark):
    df = spark.createDataFrame(
        [("a", 0.1), *[("b", 0.1)] * 3], [COUNTRY, "x"]
    ).coalesce(1)
    index = compute_pca_index(build_standardised_profiles(df, ["x"]), "x")
    assert_same_rows(index, [("a", None, None), ("b", None, None)])


def test_clusters_converge_and_are_tighter_than_quantile_bins(spark, data_dir):
    profiles = load_profiles(data_dir)
    result = modelling.country_clusters(spark, data_dir).toPandas().set_index(COUNTRY)
    assert sorted(result.index) == list(profiles.index)
    assert set(result.cluster_no) == set(range(1, 7))

    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(result)), result.cluster_no - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    bins = pd.qcut(profiles[LADDER].rank(method="first"), 6, labels=False)
    bin_residuals = profiles - profiles.groupby(bins).transform("mean")
    assert (result.distance**2).sum() <= (bin_residuals**2).to_numpy().sum()


@pytest.mark.parametrize(("n_spots", "n_clusters"), [(1, 1), (4, 4), (6, 6), (9, 6)])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, n_spots, n_clusters):
    df = spark.range(60).selectExpr(
        "string(id) AS country_name",
        "1.0D AS x",
        f"double(if(id < {n_spots}, id * id, 0)) AS y",
    )
    result = (
        k_means(build_standardised_profiles(df, ["x", "y"]), 6, "x")
        .join(df, COUNTRY)
        .toPandas()
    )
    assert result.cluster_no.nunique() == n_clusters
    assert result.groupby("y").cluster_no.nunique().max() == 1


def test_k_means_raises_if_not_converged(spark):
    df = spark.range(900).selectExpr(
        "string(id) AS country_name", "sin(id) AS x", "cos(id) AS y"
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        k_means(
            build_standardised_profiles(df, ["x", "y"]),
            6,
            "x",
            settled_share=1,
            most_steps=1,
        )


def test_forecast_outperforms_last_score_baseline(spark, small_dir, tmp_path):
    result = modelling.ladder_forecast(spark, small_dir, str(tmp_path)).toPandas()
    mae = (
        result[["predicted_score", "last_score"]]
        .sub(result.actual_score, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_score < 0.9 * mae.last_score
    assert read_quality_metrics(tmp_path, "ladder_forecast") == pytest.approx(
        {"n_rows": len(result), "mae": mae.iloc[0], "mae_of_last_score": mae.last_score}
    )


def test_forecast_covers_all_scored_countries_without_future_leakage(
    spark, odd_dir, tmp_path
):
    history = load(odd_dir, "wellbeing_history").query("year < 2021")
    last_scores = (
        history.groupby([COUNTRY, YEAR])[LADDER].mean().dropna().groupby(COUNTRY).last()
    )
    actual_scores = (
        load(odd_dir, "wellbeing_snapshot").groupby(COUNTRY)[LADDER].mean().dropna()
    )
    result = modelling.ladder_forecast(spark, odd_dir)
    assert_same_rows(
        result.drop("predicted_score"),
        [(*row, actual_scores.get(row[0])) for row in last_scores.items()],
    )
    assert np.isfinite(result.toPandas().predicted_score).all()

    past_rows = [
        row
        for row in make_edge_case_tables()["wellbeing_history"]
        if row and (row[1] or 2021) < 2021
    ]
    past_only_result = modelling.ladder_forecast(
        spark, write_tables(tmp_path, wellbeing_history=past_rows)
    )
    assert_same_rows(past_only_result.drop("actual_score"), result.drop("actual_score"))


def test_gdp_imputation_has_low_rmse_on_held_out_countries(spark, small_dir, tmp_path):
    result = modelling.gdp_imputation(spark, small_dir, str(tmp_path)).toPandas()
    rmse = np.sqrt(((result.estimated_gdp - result.log_gdp_per_capita) ** 2).mean())
    assert rmse <= 0.5 * result.log_gdp_per_capita.std()
    assert read_quality_metrics(tmp_path, "gdp_imputation")["rmse"] == pytest.approx(
        rmse
    )


def test_reported_rmse_matches_estimates(spark, data_dir):
    estimates_df, rmse, stddev = estimate(
        read_history(spark, data_dir), GDP, [LADDER, LIFE], "estimate"
    )
    result = estimates_df.toPandas()
    assert rmse == pytest.approx(np.sqrt(((result.estimate - result[GDP]) ** 2).mean()))
    assert stddev == pytest.approx(result[GDP].std())


def test_gdp_imputation_estimates_every_row_and_preserves_known_values(spark, odd_dir):
    imputed_df = modelling.gdp_imputation(spark, odd_dir)
    assert_same_rows(
        imputed_df.select(imputed_df.columns[:3]),
        read_history(spark, odd_dir, [COUNTRY, YEAR, GDP]),
    )
    result = imputed_df.toPandas()
    assert np.isfinite(result.estimated_gdp).all()
    assert result.filled_gdp.equals(
        result.log_gdp_per_capita.fillna(result.estimated_gdp)
    )
    assert result.is_imputed.equals(result.log_gdp_per_capita.isna())


def test_cross_fitting_prevents_target_leakage_within_country(spark, odd_dir):
    history = read_history(spark, odd_dir)
    is_test_country = col(COUNTRY) == HOT_COUNTRY

    def predict_with_gdp(gdp: float):
        df = history.withColumn(GDP, when(is_test_country, gdp).otherwise(col(GDP)))
        label = when(col(GDP) > 9, "rich").when(col(GDP) <= 9, "poor")
        estimates_df = estimate(df, GDP, [LADDER, LIFE], "estimate").table
        classified_df = with_predicted_class(
            estimates_df, label, [LADDER, LIFE], "class"
        )
        return classified_df.where(is_test_country).drop(GDP)

    assert_same_rows(predict_with_gdp(1000.0), predict_with_gdp(0.0))


@pytest.mark.parametrize(("second_gdp", "first_estimate"), [(9.0, 9.0), (None, None)])
def test_estimate_is_null_only_without_training_data(spark, second_gdp, first_estimate):
    names_df = spark.range(50).selectExpr("string(id) AS name")
    fold_df = names_df.where(f"pmod(xxhash64(name), {N_FOLDS}) = 0")
    first, second = (row.name for row in fold_df.take(2))
    rows = [(first, 1.0, 8.0), (second, None, second_gdp)]
    df = spark.createDataFrame(rows, "country_name string, x double, y double")
    estimates_df = estimate(df, "y", ["x"], "estimate").table.select(
        COUNTRY, "estimate"
    )
    assert_same_rows(estimates_df, [(first, first_estimate), (second, 8.0)])


def test_classifier_outperforms_majority_class_baseline(spark, small_dir, tmp_path):
    result = modelling.continent_classifier(spark, small_dir, str(tmp_path)).toPandas()
    labelled = result[~result.continent.isin(["Unknown", "Not classified"])]
    accuracy = (labelled.predicted_continent == labelled.continent).mean()
    assert accuracy >= labelled.continent.value_counts(normalize=True).max() + 0.25
    assert read_quality_metrics(tmp_path, "continent_classifier")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_classifier_predicts_valid_continent_for_every_snapshot_row(spark, odd_dir):
    result = modelling.continent_classifier(spark, odd_dir).toPandas()
    assert len(result) == len(load(odd_dir, "wellbeing_snapshot"))
    assert set(result.predicted_continent) <= set(result.continent) - {
        "Unknown",
        "Not classified",
    }


def test_additive_model_recovers_nonlinear_effect_and_ignores_irrelevant_feature(spark):
    rng = np.random.default_rng(2)
    features = pd.DataFrame(
        rng.uniform(-1, 1, (4000, 3)), columns=["bent", "straight", "idle"]
    )
    df = spark.createDataFrame(
        features.assign(y=5 + features.bent**2 + 2 * features.straight)
    )
    fit = fit_additive(df, "y", list(features))
    contributions = df.select(
        *(expr.alias(name) for name, expr in fit.contributions.items())
    ).toPandas()
    expected = pd.DataFrame(
        {"bent": features.bent**2, "straight": 2 * features.straight, "idle": 0.0}
    )
    assert (contributions - (expected - expected.mean())).abs().to_numpy().max() < 0.07


def test_baseline_and_contributions_sum_to_prediction_for_every_country(
    spark, data_dir
):
    result = modelling.ladder_contributions(spark, data_dir).toPandas()
    assert len(result) == load(data_dir, "wellbeing_snapshot")[COUNTRY].nunique()
    total = result.baseline + result.filter(like="from_").sum(axis=1, skipna=False)
    assert total.to_numpy() == pytest.approx(result.predicted_score.to_numpy())


def test_contributions_have_low_rmse_on_held_out_snapshot(spark, small_dir):
    result = modelling.ladder_contributions(spark, small_dir).toPandas()
    assert np.sqrt((result.unexplained**2).mean()) < 0.7 * result[LADDER].std()
