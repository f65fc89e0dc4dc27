"""Rank correlation, variance decomposition, exact medians and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    median,
    percentile,
    posexplode,
    try_divide,
    var_pop,
    when,
)

from wellpanel.columns import COUNTRY
from wellpanel.functions.arithmetic import (
    pearson,
    to_precision,
    is_non_constant,
    round_for_comparison,
)
from wellpanel.operators.joins import Lookup, join_lookups, lookup_join
from wellpanel.operators.ranking import compute_rank_counts
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.skew import split_hot_keys
from wellpanel.runtime import map_concurrently

# The modified z-score of Iglewicz and Hoaglin (1993): scale factor and recommended threshold.
_NORMAL_QUARTILE = 0.6745
OUTLIER_Z_THRESHOLD = 3.5

_QUANTISATION_BITS = 10


def rank_correlation(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute Spearman's rank correlation per group, assigning tied rows their average rank."""
    non_null_df = drop_null_rows(df, x_col, y_col).select(*by, x_col, y_col)

    def build_mid_rank_lookup(measure: str) -> Lookup:
        mid_rank = (col("n_above") + (col("n_equal") + 1) / 2).alias(f"{measure}_rank")
        rank_counts_df = compute_rank_counts(non_null_df, measure, by)
        return Lookup(rank_counts_df.select(*by, measure, mid_rank), [*by, measure])

    return (
        join_lookups(
            non_null_df,
            map_concurrently(df.sparkSession, build_mid_rank_lookup, [x_col, y_col]),
        )
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            pearson(f"{x_col}_rank", f"{y_col}_rank").alias("rank_correlation"),
        )
    )


def decompose_variance(
    df: DataFrame, measure: str, group_col: str, by: Sequence[str]
) -> DataFrame:
    """Split the variance into between- and within-group parts for a low-cardinality ``group_col``."""
    variance = when(is_non_constant(measure), var_pop(measure)).otherwise(0.0)
    window = Window.partitionBy(*by)
    overall_mean = expr("sum(n * mean)").over(window) / F.sum("n").over(window)
    return (
        drop_null_rows(df, measure)
        .groupBy(*by, group_col)
        .agg(count("*").alias("n"), avg(measure).alias("mean"), variance.alias("var"))
        .withColumn(
            "gap",
            round_for_comparison(col("mean")) - round_for_comparison(overall_mean),
        )
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n_values"),
            expr("sum(n * gap * gap) / sum(n) AS variance_between"),
            expr("sum(n * var) / sum(n) AS variance_within"),
        )
        .withColumn(
            "share_between",
            expr("try_divide(variance_between, variance_between + variance_within)"),
        )
    )


def compute_medians(
    df: DataFrame, measure: str, by: Sequence[str], output_col: str = "median"
) -> DataFrame:
    """Compute each group's exact median without collecting its values in a single task."""
    n_above = col("n_above")
    n_equal = col("n_equal")
    n_total = col("n_total")
    return (
        compute_rank_counts(drop_null_rows(df, measure), measure, by)
        .filter(n_total.between(2 * n_above, 2 * (n_above + n_equal)))
        .groupBy(*by)
        .agg(avg(measure).alias(output_col))
    )


def find_outliers(
    df: DataFrame,
    measure: str,
    entity: str = COUNTRY,
    min_values: int = 5,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Find each entity's outliers by modified z-score, using the median absolute deviation (MAD).

    Entities with fewer than ``min_values`` values or a MAD of 0 have no outliers. Non-hot keys
    need one shuffle; hot keys use :func:`compute_medians` instead.
    """
    abs_deviation = F.abs(col(measure) - col("median"))
    non_hot_df, hot_df = split_hot_keys(drop_null_rows(df, entity, measure), [entity])

    entity_window = Window.partitionBy(entity)
    with_stats_df = non_hot_df.withColumns(
        {
            "n_values": count("*").over(entity_window),
            "median": median(measure).over(entity_window),
        }
    ).withColumn("median_deviation", median(abs_deviation).over(entity_window))

    if hot_df is not None:
        counts_df = hot_df.groupBy(entity).agg(count("*").alias("n_values"))
        medians_df = compute_medians(hot_df, measure, [entity]).join(counts_df, entity)
        with_median_df = lookup_join(hot_df, medians_df, [entity])
        deviations_df = with_median_df.withColumn("distance", abs_deviation)
        mad_df = compute_medians(
            deviations_df, "distance", [entity], "median_deviation"
        )
        with_stats_df = with_stats_df.unionByName(
            lookup_join(with_median_df, mad_df, [entity])
        )

    z_score = try_divide(_NORMAL_QUARTILE * abs_deviation, col("median_deviation"))
    has_min_values = col("n_values") >= min_values
    return with_stats_df.filter(has_min_values & (z_score > z_threshold)).drop(
        "n_values"
    )


def compute_coarse_quantiles(
    df: DataFrame, values: Column, fractions: Sequence[float]
) -> dict[int, list[float]]:
    """Compute quantiles of the non-null values at each array index, to about three significant digits.

    Quantising leaves few enough distinct values to count each, so row order does not affect results.
    """
    return dict(
        drop_null_rows(df.select(posexplode(values).alias("place", "value")), "value")
        .groupBy("place", to_precision(col("value"), _QUANTISATION_BITS).alias("value"))
        .count()
        .groupBy("place")
        .agg(percentile("value", list(fractions), col("count")))
        .collect()
    )
