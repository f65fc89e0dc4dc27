"""Ordered window functions that scale to groups of any size.

A plain window sorts each group in a single task. Here, oversized groups are range-partitioned into
slices; the window runs within each slice, and one summary row per slice propagates the result
across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, min_by, struct

from wellpanel.operators.joins import lookup_join
from wellpanel.operators.skew import SLICE_COLUMN, with_range_slices, split_hot_keys
from wellpanel.runtime import (
    checkpoint_with_count,
    get_shuffle_partitions,
    get_max_task_rows,
)

# Slices are hash-partitioned, so having several per partition balances the load better.
_SLICES_PER_PARTITION = 4


def with_running_total(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    order_by: Column,
    before: str,
    total: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows, and the group total.

    ``order_by`` must be unique within a group. ``before`` and ``total`` name the new columns.
    """
    spark = df.sparkSession
    df, n_rows = checkpoint_with_count(df)
    n_slices = min(math.ceil(n_rows / get_max_task_rows(spark)), _get_max_slices(df))
    if n_slices <= 1:
        group_total = F.sum(value_col).over(Window.partitionBy(*by))
        return df.withColumns(
            {
                before: _exclusive_running_sum(value_col, by, order_by),
                total: group_total,
            }
        )

    sliced_df = with_range_slices(df, [*by, order_by], n_slices)
    slice_offsets_df = (
        sliced_df.groupBy(*by, SLICE_COLUMN)
        .agg(F.sum(value_col).alias(value_col))
        .select(
            *by,
            SLICE_COLUMN,
            _exclusive_running_sum(value_col, by, col(SLICE_COLUMN)).alias(before),
            F.sum(value_col).over(Window.partitionBy(*by)).alias(total),
        )
    )
    return (
        lookup_join(sliced_df, slice_offsets_df, [*by, SLICE_COLUMN])
        .withColumn(
            before,
            col(before)
            + _exclusive_running_sum(value_col, [*by, SLICE_COLUMN], order_by),
        )
        .drop(SLICE_COLUMN)
    )


def distinct_with_next(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Deduplicate ``df`` and add ``value_col`` from the group's next row as ``output_col``.

    ``order_by`` must be unique among a group's distinct rows, and ``value_col`` must not be null.
    """

    def lead_over(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return lead(column).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )

    regular_df, hot_df = split_hot_keys(df, by)
    # One shuffle serves both the deduplication and the window.
    result_df = (
        regular_df.repartition(*by)
        .distinct()
        .withColumn(output_col, lead_over(value_col, by, order_by))
    )
    if hot_df is None:
        return result_df

    sliced_df = with_range_slices(
        hot_df.distinct(), [*by, *order_by], _get_max_slices(df)
    )
    next_slice_df = (
        sliced_df.groupBy(*by, SLICE_COLUMN)
        .agg(min_by(value_col, struct(*order_by)).alias(output_col))
        .withColumn(output_col, lead_over(output_col, by, [SLICE_COLUMN]))
    )
    return result_df.unionByName(
        lookup_join(sliced_df, next_slice_df, [*by, SLICE_COLUMN])
        .withColumn(
            output_col,
            coalesce(lead_over(value_col, [*by, SLICE_COLUMN], order_by), output_col),
        )
        .drop(SLICE_COLUMN)
    )


def _get_max_slices(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _exclusive_running_sum(
    value_col: str, by: Sequence[str], order_by: Column
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)
