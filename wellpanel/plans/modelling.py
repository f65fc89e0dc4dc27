"""Modelling jobs: regression, forecasting, imputation, classification and similarity.

A job that takes an ``output_root`` saves its result there as ``<job name>``, and its holdout
metrics as ``<job name>_quality``, with one ``metric`` and ``value`` row per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wellpanel.columns import (
    ALL_MEASURES,
    CONTINENT,
    COUNTRY,
    EXPLANATORY_MEASURES,
    GDP,
    HISTORY_NAMES,
    LADDER,
    PANEL_MEASURES,
    REGION,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.functions.arithmetic import root_mean_square
from wellpanel.functions.rules import CONTINENT_RULES, NOT_CLASSIFIED, UNKNOWN
from wellpanel.models.clustering import k_means
from wellpanel.models.cross_fitting import estimate, with_predicted_class
from wellpanel.models.fixed_effects import estimate_period_effects
from wellpanel.models.forecasting import forecast_with_smoothing
from wellpanel.models.profiles import (
    Profiles,
    compute_pca_index,
    build_standardised_profiles,
)
from wellpanel.models.regression import fit_additive, fit_linear
from wellpanel.operators.labelling import with_continent
from wellpanel.operators.neighbours import find_nearest_neighbours
from wellpanel.operators.pareto import get_top_pareto_tiers
from wellpanel.operators.series import aggregate_per_entity
from wellpanel.sources.assessments import save_with_quality_metrics
from wellpanel.sources.tables import read_history, read_panel, read_snapshot


def composition_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean happiness per year, both raw and adjusted for that year's country mix."""
    return estimate_period_effects(read_panel(spark, data_dir), LADDER)


def ladder_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of happiness on pre-2021 data; return its coefficients and 2021 RMSE."""
    model = fit_linear(
        _read_history_before_snapshot(spark, data_dir), LADDER, EXPLANATORY_MEASURES
    )
    terms = [
        struct(
            lit(HISTORY_NAMES.get(term, term)).alias("term"),
            lit(coefficient).cast("double").alias("coefficient"),
        )
        for term, coefficient in {"intercept": model.intercept, **model.weights}.items()
    ]
    n_train = lit(model.n_rows).cast("bigint").alias("n_train")
    return (
        read_snapshot(spark, data_dir, ALL_MEASURES)
        .agg(root_mean_square(model.prediction() - col(LADDER)).alias("test_rmse"))
        .select(inline(array(*terms)), n_train, "test_rmse")
    )


def ladder_contributions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Decompose each country's 2021 happiness into a baseline and per-measure contributions.

    The additive model fits one curve per measure on the pre-2021 rows that have all seven
    measures. ``baseline`` and the ``from_*`` columns sum to ``predicted_score``; ``unexplained``
    is the residual. A missing measure contributes 0 and is counted in ``n_missing``.
    """
    model = fit_additive(
        _read_history_before_snapshot(spark, data_dir), LADDER, EXPLANATORY_MEASURES
    )
    contributions = {
        f"from_{measure}": expr for measure, expr in model.contributions.items()
    }
    n_missing = sum(
        col(measure).isNull().cast("bigint") for measure in EXPLANATORY_MEASURES
    )
    decomposed = (
        aggregate_per_entity(
            read_snapshot(spark, data_dir, [COUNTRY, *ALL_MEASURES]), ALL_MEASURES
        )
        .withColumns({"baseline": lit(model.baseline).cast("double"), **contributions})
        .withColumn("predicted_score", sum(map(col, contributions), col("baseline")))
        .withColumn("unexplained", col(LADDER) - col("predicted_score"))
        .withColumn("n_missing", n_missing)
        .drop(*EXPLANATORY_MEASURES)
    )
    return save_with_quality_metrics(
        decomposed,
        output_root,
        "ladder_contributions",
        rmse=root_mean_square(col("unexplained")),
        rmse_of_baseline=root_mean_square(col(LADDER) - col("baseline")),
    )


def ladder_forecast(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Forecast each country's 2021 happiness from earlier years and compare it to the actual score.

    Saves the mean absolute error of the forecast and of a naive last-value baseline.
    """
    forecasts = forecast_with_smoothing(
        _read_history_before_snapshot(spark, data_dir), LADDER
    )
    actuals = aggregate_per_entity(
        read_snapshot(spark, data_dir, [COUNTRY, LADDER]), [LADDER]
    )
    comparison = forecasts.join(actuals, COUNTRY, "left")
    return save_with_quality_metrics(
        comparison.toDF(COUNTRY, "last_score", "predicted_score", "actual_score"),
        output_root,
        "ladder_forecast",
        mae=F.expr("avg(abs(predicted_score - actual_score))"),
        mae_of_last_score=F.expr("avg(abs(last_score - actual_score))"),
    )


def gdp_imputation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate GDP for every history row from its other features and impute missing values.

    Each estimate comes from a model trained without the row's country, so the saved error on
    known values is a holdout error.
    """
    features = [YEAR, *(measure for measure in ALL_MEASURES if measure != GDP)]
    history = read_history(spark, data_dir, [COUNTRY, YEAR, *ALL_MEASURES])
    estimates, rmse, stddev = estimate(history, GDP, features, "estimated_gdp")
    imputed = estimates.select(
        COUNTRY,
        YEAR,
        col(GDP).alias(HISTORY_NAMES[GDP]),
        "estimated_gdp",
        coalesce(GDP, "estimated_gdp").alias("filled_gdp"),
        col(GDP).isNull().alias("is_imputed"),
    )
    metrics = {"rmse": lit(rmse), "stddev_of_gdp": lit(stddev)}
    return save_with_quality_metrics(imputed, output_root, "gdp_imputation", **metrics)


def continent_classifier(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Predict each 2021 row's continent from its measures, including rows the rules cannot label.

    Each prediction comes from a model trained without the row's country, so the saved accuracy
    is a holdout accuracy.
    """
    labelled = with_continent(
        read_snapshot(spark, data_dir, [COUNTRY, REGION, *ALL_MEASURES])
    )
    label = when(~col(CONTINENT).isin(UNKNOWN, NOT_CLASSIFIED), col(CONTINENT))
    predictions = with_predicted_class(
        labelled, label, ALL_MEASURES, "predicted_continent"
    )

    def accuracy(prediction: Column | str) -> Column:
        return avg((label == prediction).cast("double"))

    return save_with_quality_metrics(
        predictions.select(COUNTRY, REGION, CONTINENT, "predicted_continent"),
        output_root,
        "continent_classifier",
        accuracy=accuracy(col("predicted_continent")),
        accuracy_of_commonest=greatest(
            *(accuracy(rule.label) for rule in CONTINENT_RULES)
        ),
    )


def peer_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each country's ``k`` approximate nearest neighbours on standardised 2021 measures."""
    return find_nearest_neighbours(
        _load_profiles(spark, data_dir).table, ALL_MEASURES, k
    )


def country_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Run k-means on standardised 2021 measures and report how well countries fit their cluster."""
    return k_means(_load_profiles(spark, data_dir), k, banded_by=LADDER)


def wellbeing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-country index from the first principal component of all seven 2021 measures."""
    return compute_pca_index(_load_profiles(spark, data_dir), rising_with=LADDER)


def pareto_tiers(spark: SparkSession, data_dir: str, n_tiers: int = 5) -> DataFrame:
    """Return the top Pareto tiers of countries by 2021 happiness, GDP and life expectancy.

    Tier 1 is the Pareto front: no other country is at least as good on all three measures and
    better on one. Each later tier is the front once earlier tiers are removed. No weights are needed.
    """
    country_maxima = aggregate_per_entity(
        read_snapshot(spark, data_dir), PANEL_MEASURES, F.max
    )
    return get_top_pareto_tiers(country_maxima, PANEL_MEASURES, n_tiers).select(
        COUNTRY, "tier", *PANEL_MEASURES
    )


def _read_history_before_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, data_dir, [COUNTRY, YEAR, *ALL_MEASURES])
    return history.filter(col(YEAR) < SNAPSHOT_YEAR)


def _load_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return build_standardised_profiles(
        read_snapshot(spark, data_dir, [COUNTRY, *ALL_MEASURES]), ALL_MEASURES
    )
