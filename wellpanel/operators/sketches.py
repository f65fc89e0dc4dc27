"""Approximate aggregates from fixed-size sketches. Only the sketches are shuffled, never the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    element_at,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.operators.joins import lookup_join
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.skew import SLICE_COLUMN, with_range_slices
from wellpanel.runtime import checkpoint_with_count

# A KLL sketch of this size has a normalised rank error within 0.0004.
_KLL_SIZE = 8_192
# A theta sketch with 2**14 entries estimates distinct counts with a standard error of 0.8%.
_THETA_BITS = 14
# With 2**9 - 1 quantiles per group, a share's error is at most 1/512 plus the sketch's error.
_GRID_BITS = 9
# Pre-merge each group's sketches in this many buckets, so no task merges those of all partitions.
_MERGE_BUCKETS = 256


def estimate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str],
) -> DataFrame:
    """Estimate quantiles, with one row per group, measure and percentile; skip all-null measures."""
    fractions = _double_array(percentile / 100 for percentile in percentiles)
    percentile = lit(list(percentiles))[col("position")].cast("bigint")
    return (
        _estimate_quantile_values(df, measures, fractions, by)
        .select("*", posexplode("values").alias("position", "quantile_value"))
        .select(*by, "measure", percentile.alias("pct"), "n_values", "quantile_value")
    )


def estimate_entity_counts(
    df: DataFrame, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Count rows per period and estimate distinct non-null entities, per period and cumulatively.

    A theta sketch depends only on the set of names, whereas the estimate from Spark's mergeable
    HyperLogLog varies with row order and partitioning.

    The cumulative union is computed within range slices of the periods and carried across them,
    so each task holds about ``sqrt(n_periods)`` sketches.
    """
    # Hash first so that empty strings, which the sketch would skip, are counted.
    entity_hash = when(col(entity).isNotNull(), xxhash64(entity))
    sketch_union = theta_union_agg("names", _THETA_BITS)
    period_sketches_df, n_periods = checkpoint_with_count(
        _group_by_merge_bucket(drop_null_rows(df, period), [period])
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(entity_hash, _THETA_BITS).alias("names"),
        )
        .groupBy(period)
        .agg(F.sum("n").alias("n_rows"), sketch_union.alias("names"))
    )
    sliced_df = with_range_slices(
        period_sketches_df, [period], max(1, math.isqrt(n_periods))
    )
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_unions_df = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(sketch_union.alias("names"))
        .select(SLICE_COLUMN, sketch_union.over(preceding_window).alias("names"))
    )
    # The union of all preceding slices seeds each slice's window as a first row with a null period.
    cumulative_union = sketch_union.over(
        Window.partitionBy(SLICE_COLUMN).orderBy(asc_nulls_first(period))
    )
    counts_df = sliced_df.unionByName(
        prefix_unions_df, allowMissingColumns=True
    ).select(
        period,
        "n_rows",
        theta_sketch_estimate("names").alias("n_entities"),
        theta_sketch_estimate(cumulative_union).alias("n_entities_so_far"),
    )
    return drop_null_rows(counts_df, period)


def with_share_above(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Add the approximate share of each row's group with a higher value, dropping null values.

    Each value is located in its group's quantile grid by binary search, so equal values get
    equal shares and a higher value never gets a larger one.
    """
    n_steps = 2**_GRID_BITS
    non_null_df = drop_null_rows(df, measure)
    fractions = _double_array(step / n_steps for step in range(1, n_steps))
    grids_df = _estimate_quantile_values(non_null_df, [measure], fractions, by)
    grids_df = grids_df.select(*by, col("values").alias("_grid"))
    indexed_df = lookup_join(non_null_df, grids_df, by, "inner").withColumn(
        "_passed", lit(0)
    )
    grid_index = col("_passed")
    for bit in reversed(range(_GRID_BITS)):
        probe_index = grid_index + 2**bit
        is_at_or_above = element_at("_grid", probe_index) <= col(measure)
        indexed_df = indexed_df.withColumn(
            "_passed", when(is_at_or_above, probe_index).otherwise(grid_index)
        )
    return indexed_df.select(
        *df.columns, ((n_steps - 1 - grid_index) / n_steps).alias("share_above")
    )


def _estimate_quantile_values(
    df: DataFrame, measures: Sequence[str], fractions: Column, by: Sequence[str]
) -> DataFrame:
    """Return ``n_values`` and the quantile ``values`` per group and ``measure``, unless all null."""
    sketches = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            kll_sketch_agg_double(col(measure).cast("double"), _KLL_SIZE).alias(
                "sketch"
            ),
        )
        for measure in measures
    ]
    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE)
    return (
        _group_by_merge_bucket(df, by)
        .agg(array(*sketches).alias("sketches"))
        .select(*by, inline("sketches"))
        .filter("n > 0")
        .groupBy(*by, "measure")
        .agg(
            F.sum("n").alias("n_values"),
            kll_sketch_get_quantile_double(merged_sketch, fractions).alias("values"),
        )
    )


def _group_by_merge_bucket(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_lot", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *by, "_lot"
    )


def _double_array(values: Iterable[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
