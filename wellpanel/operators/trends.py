"""Means by period and by entity, and the changes between them. Nulls are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.functions.arithmetic import (
    direction,
    percent_change,
    round_for_comparison,
)
from wellpanel.operators.ranking import get_top_k


def compute_mean_change(
    base_df: DataFrame, target_df: DataFrame, measure: str
) -> DataFrame:
    """Return one row with each table's mean of ``measure``, the percent change and its direction."""
    return (
        _union_base_and_target(base_df, target_df, measure)
        .agg(avg("base").alias("base_mean"), avg("target").alias("target_mean"))
        .withColumn("pct_change", _mean_percent_change())
        .withColumn("direction", direction(col("pct_change")))
    )


def compute_matched_mean_change(
    base_df: DataFrame, target_df: DataFrame, measure: str, entity: str = COUNTRY
) -> DataFrame:
    """Compute the change in mean over entities with a value in both tables, weighted equally."""
    in_base = col("base").isNotNull()
    in_target = col("target").isNotNull()
    return (
        _union_base_and_target(base_df, target_df, measure, entity)
        .filter(col(entity).isNotNull())
        .groupBy(entity)
        .agg(avg("base").alias("base"), avg("target").alias("target"))
        .agg(
            count_if(in_base & in_target).alias("n_matched"),
            count_if(in_base & ~in_target).alias("n_base_only"),
            count_if(~in_base & in_target).alias("n_target_only"),
            avg(when(in_target, col("base"))).alias("base_mean"),
            avg(when(in_base, col("target"))).alias("target_mean"),
        )
        .withColumn("pct_change", _mean_percent_change())
    )


def decompose_mean_change(
    base_df: DataFrame, target_df: DataFrame, measure: str, entity: str = COUNTRY
) -> DataFrame:
    """Decompose the percent change from :func:`compute_mean_change` into three additive components.

    ``from_stayers`` is the change among entities with values in both tables. ``from_leavers`` and
    ``from_entrants`` are the exit and entry effects of the other rows, including null entities
    (Melitz and Polanec, 2015). The components are null if no entity has values in both tables.
    """
    sides = ("base", "target")
    is_matched = isnotnull(entity) & isnotnull("base") & isnotnull("target")

    def compute_mean(side: str, condition: Column) -> Column:
        total, n_values = (
            F.sum(when(condition, col(name))) for name in (side, f"n_{side}")
        )
        return try_divide(total, n_values)

    base_mean, target_mean = (compute_mean(side, lit(True)) for side in sides)
    matched_base_mean, matched_target_mean = (
        compute_mean(side, is_matched) for side in sides
    )
    deltas = {
        "pct_change": target_mean - base_mean,
        "from_leavers": matched_base_mean - base_mean,
        "from_stayers": matched_target_mean - matched_base_mean,
        "from_entrants": target_mean - matched_target_mean,
    }
    return (
        _union_base_and_target(base_df, target_df, measure, entity)
        .groupBy(entity)
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            *(count(side).alias(f"n_{side}") for side in sides),
        )
        .agg(
            *(
                (try_divide(delta, base_mean) * 100).alias(name)
                for name, delta in deltas.items()
            )
        )
    )


def compute_period_mean_changes(
    df: DataFrame, measures: Sequence[str], period: str = YEAR
) -> DataFrame:
    """Compute each measure's mean per period and its percent change from ``period - 1``."""
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            avg(measure).alias("mean_value"),
        )
        for measure in measures
    ]
    previous_period_window = (
        Window.partitionBy("measure").orderBy(period).rangeBetween(-1, -1)
    )
    previous_mean = first("mean_value").over(previous_period_window)
    return (
        df.filter(col(period).isNotNull())
        .groupBy(period)
        .agg(array(*summaries).alias("summaries"))
        .select(period, inline("summaries"))
        .withColumn("pct_change", percent_change(previous_mean, col("mean_value")))
    )


def compute_entity_means(
    df: DataFrame, measure: str, entity: str = COUNTRY
) -> DataFrame:
    """Compute each entity's mean as ``avg_<measure>``, with its non-null value count and row count.

    ``num_registers`` counts rows with a non-null entity, even if the measure is null.
    """
    return df.groupBy(entity).agg(
        avg(measure).alias(f"avg_{measure}"),
        count(measure).alias("n_values"),
        count(entity).alias("num_registers"),
    )


def get_top_k_means(
    df: DataFrame, measure: str, k: int = 1, entity: str = COUNTRY
) -> DataFrame:
    """Return the top ``k`` rows of :func:`compute_entity_means` by mean, breaking ties by name."""
    means_df = compute_entity_means(df, measure, entity)
    rounded_df = means_df.withColumn(
        "_mean", round_for_comparison(col(f"avg_{measure}"))
    )
    return get_top_k(rounded_df, "_mean", k, [entity]).drop("_mean")


def filter_to_winner(
    df: DataFrame, winner_df: DataFrame, entity: str = COUNTRY
) -> DataFrame:
    """Keep the rows matching the entity in the single-row ``winner_df``; a null entity matches none."""
    winner_key_df = broadcast(winner_df.select(entity).limit(1))
    return df.join(winner_key_df, entity, "left_semi")


def _union_base_and_target(
    base_df: DataFrame, target_df: DataFrame, measure: str, *extra_cols: str
) -> DataFrame:
    return base_df.select(*extra_cols, col(measure).alias("base")).unionByName(
        target_df.select(*extra_cols, col(measure).alias("target")),
        allowMissingColumns=True,
    )


def _mean_percent_change() -> Column:
    base = col("base_mean")
    target = col("target_mean")
    are_equal = round_for_comparison(base) == round_for_comparison(target)
    return percent_change(base, when(are_equal, base).otherwise(target))
