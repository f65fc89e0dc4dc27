"""Pareto tiers (non-dominated sorting) on three measures, where higher is better.

A point dominates another if it is at least as high on all three measures and higher on one. Tier 1
holds the non-dominated points, tier 2 those dominated only by tier 1, and so on. A point's tier is
therefore the length of the longest dominance chain ending at it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, when

from wellpanel.functions.arithmetic import bucket_index
from wellpanel.operators.harmonise import union_sources
from wellpanel.operators.joins import lookup_join
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.skew import with_range_slices
from wellpanel.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    get_max_task_rows,
)

_SLAB_COLUMNS = ("_slab_x", "_slab_y", "_slab_z")
# Quantiles used as bucket boundaries for the coarse grid; they are denser at the high end.
_GRID_QUANTILES = [1 - 0.8**step for step in range(1, 41)]
_GRID_RELATIVE_ERROR = 1e-4


def get_top_pareto_tiers(
    df: DataFrame, measures: Sequence[str], n_tiers: int
) -> DataFrame:
    """Return the rows in the first ``n_tiers`` tiers, with their ``tier``.

    Rows with a null measure are dropped, and a coarse grid filter prunes most of the rest. The
    remaining points are range-partitioned into task-sized slabs along each axis. All start in
    tier 1, and each iteration demotes points below those that dominate them, which finalises at
    least one more tier.
    """
    axes = list(measures)
    if len(axes) != len(_SLAB_COLUMNS):
        raise ValueError("Pareto tiers take exactly three measures")
    candidates_df = _contenders(checkpoint(drop_null_rows(df, *axes)), axes, n_tiers)
    points_df, n_points = checkpoint_with_count(candidates_df.select(*axes).distinct())
    n_slabs = max(1, math.ceil(n_points / get_max_task_rows(df.sparkSession)))
    # Break ties on the other two axes, so slabs are balanced and a dominating point is never in a
    # lower slab.
    for i, slab_col in enumerate(_SLAB_COLUMNS):
        points_df = with_range_slices(points_df, axes[i:] + axes[:i], n_slabs, slab_col)

    points_df = points_df.withColumn("tier", lit(1).cast("bigint"))
    metrics = None
    for _ in range(n_tiers):
        prev_metrics = metrics
        updated_df = _propagate_tiers(points_df, axes, n_tiers, n_slabs)
        points_df, metrics = checkpoint_with_metrics(
            updated_df, n=count("*"), tiers=F.sum("tier")
        )
        if metrics == prev_metrics:
            break
    return lookup_join(candidates_df, points_df.select(*axes, "tier"), axes, "inner")


def _contenders(df: DataFrame, axes: list[str], n_tiers: int) -> DataFrame:
    """Prune rows whose grid cell is dominated by a chain of ``n_tiers`` occupied cells."""
    quantiles = df.approxQuantile(axes, _GRID_QUANTILES, _GRID_RELATIVE_ERROR)
    x, y, z = (
        bucket_index(axis, sorted(set(bounds))) for axis, bounds in zip(axes, quantiles)
    )
    n_buckets = len(_GRID_QUANTILES) + 1
    occupied = np.zeros((n_buckets, n_buckets, n_buckets), bool)
    occupied.flat[
        df.select((x * n_buckets + y) * n_buckets + z)
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    dominated = np.ones_like(occupied)
    for _ in range(n_tiers):
        weakly_dominated = np.flip(occupied & dominated)
        for axis in range(weakly_dominated.ndim):
            weakly_dominated = np.logical_or.accumulate(weakly_dominated, axis)
        dominated = np.pad(np.flip(weakly_dominated)[1:, 1:, 1:], (0, 1))
    min_z_buckets = expr(f"array({', '.join(map(str, dominated.sum(axis=2).ravel()))})")
    return df.where(z >= min_z_buckets[x * n_buckets + y])


def _propagate_tiers(
    points_df: DataFrame, axes: list[str], n_tiers: int, n_slabs: int
) -> DataFrame:
    """Demote each point at least one tier below its dominators, dropping any beyond ``n_tiers``.

    A dominating point either lies in a higher slab on every axis, which the slab grid detects, or
    shares a slab with the dominated point, so that one task compares both.
    """
    x, y, z = _SLAB_COLUMNS
    empty_grid_df = points_df.sparkSession.range(n_slabs**2).selectExpr(
        f"int(id DIV {n_slabs}) AS {x}",
        f"int(id % {n_slabs}) AS {y}",
        f"-1 AS {z}",
        "0L AS tier",
    )
    z_by_tier = {
        f"_top_{n}": when(col("tier") >= n, col(z)) for n in range(1, n_tiers + 1)
    }
    cells = union_sources(empty_grid_df, points_df.select(x, y, z, "tier")).groupBy(
        x, y
    )
    grid_df = cells.agg(
        *(F.max(z_slab).alias(name) for name, z_slab in z_by_tier.items())
    )
    for partition_col, sort_col in ((x, y), (y, x)):
        higher_slabs = Window.partitionBy(partition_col).orderBy(desc(sort_col))
        higher_slabs = higher_slabs.rowsBetween(Window.unboundedPreceding, -1)
        grid_df = grid_df.withColumns(
            {name: F.max(name).over(higher_slabs) for name in z_by_tier}
        )

    n_tiers_above = sum((col(name) > col(z)).cast("bigint") for name in z_by_tier)
    result_df = lookup_join(points_df, grid_df.fillna(-1), [x, y])
    result_df = result_df.withColumn("tier", greatest("tier", 1 + n_tiers_above)).drop(
        *z_by_tier
    )
    for slab_col in _SLAB_COLUMNS:
        by_slab = result_df.repartitionById(n_slabs, slab_col).groupBy(slab_col)
        result_df = by_slab.applyInPandas(
            lambda pdf: _demote_dominated_points(pdf, axes, n_tiers), result_df.schema
        )
    return result_df


def _demote_dominated_points(
    points: pd.DataFrame, axes: list[str], n_tiers: int
) -> pd.DataFrame:
    """Demote a slab's distinct points below their dominators, dropping any beyond ``n_tiers``."""
    points = points.sort_values(axes, ascending=False)
    tiers, y, z = (points[name].to_numpy(copy=True) for name in ("tier", *axes[1:]))
    for tier in range(1, n_tiers + 1):
        candidates = np.flatnonzero(tiers >= tier)
        dominated = candidates[_is_dominated_by_earlier(y[candidates], z[candidates])]
        tiers[dominated] = tiers[dominated].clip(min=tier + 1)
    return points.assign(tier=tiers)[tiers <= n_tiers]


def _is_dominated_by_earlier(y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return a mask of the points for which an earlier point is at least as high on both axes.

    Uses bottom-up divide and conquer: the block size doubles at each level, and the first half of
    each block is compared with the second in one scan by descending ``y``.
    """
    n, dominated = len(y), np.zeros(len(y), bool)
    y_order = np.argsort(-y, kind="stable")
    z_rank = np.unique(z, return_inverse=True)[1] + 1
    for level in range(n.bit_length()):
        order = y_order[np.argsort(y_order >> level + 1, kind="stable")]
        block_offset = (order >> level + 1) * (n + 1)
        is_second_half = (order >> level) % 2 == 1
        running_max = np.maximum.accumulate(
            block_offset + np.where(is_second_half, 0, z_rank[order])
        )
        dominated[order] |= is_second_half & (
            running_max >= block_offset + z_rank[order]
        )
    return dominated
