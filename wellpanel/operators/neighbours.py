"""Approximate nearest neighbour search in low dimensions, with a fixed replication factor.

Points are sorted along several space-filling curves, each using a different rotation of the space.
Each curve is split into as many fixed-size cells as needed, and points are compared within a cell.
Neighbours that are separated on one curve usually share a cell on another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, posexplode, struct

from wellpanel.columns import COUNTRY
from wellpanel.operators.ranking import get_top_k_per_group
from wellpanel.runtime import checkpoint_with_count, get_shuffle_partitions

POINTS_PER_CELL = 2048

_KEY_BITS = 62
_QUERIES_PER_BATCH = 256
# A conservative bound on the relative rounding error of a squared distance.
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    df: DataFrame, features: Sequence[str], k: int, entity: str = COUNTRY
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each entity, excluding itself.

    Returns ``peer_no``, ``peer_name`` and the exact Euclidean ``distance``, with ties broken by
    name. ``df`` must have one row per entity and no nulls, and features should be standardised.
    Recall is about 95% or more in seven dimensions, and 100% if the table fits in one cell.
    """
    axes = [f"axis_{i}" for i in range(len(features))]
    candidates_df = compare_in_cells(
        df.select(entity, *features).toDF("name", *axes),
        axes,
        lambda cell: _find_nearest_in_cell(cell.sort_values("name"), axes, k),
        "name string, peer_name string, distance double",
        cell_points=max(POINTS_PER_CELL, 100 * k),
    )
    deduplicated_df = candidates_df.repartition("name").distinct()
    nearest_df = get_top_k_per_group(
        deduplicated_df, ["name"], ["distance", "peer_name"], k, "peer_no"
    )
    return nearest_df.select(
        col("name").alias(entity), "peer_no", "peer_name", "distance"
    )


def compare_in_cells(
    points_df: DataFrame,
    axes: Sequence[str],
    compare: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    by: Sequence[str] = (),
    n_curves: int = 6,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Apply ``compare`` to cells of nearby points; each point belongs to one cell per curve.

    A point is identified by ``name`` and the ``by`` columns. Points in the same ``by`` group are
    co-located as far as the cell size allows. Null coordinates count as 0 when assigning cells.
    """

    @pandas_udf("array<bigint>")
    def compute_curve_keys(coords: pd.DataFrame) -> pd.Series:
        keys = [
            _compute_z_order_keys(coords.fillna(0).to_numpy(), curve)
            for curve in range(n_curves)
        ]
        return pd.Series(list(np.column_stack(keys)))

    def compare_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _iter_cells(batches, cell_points):
            yield compare(cell.drop_duplicates([*by, "name"]))

    keyed_df, n_points = checkpoint_with_count(
        points_df.withColumn("keys", compute_curve_keys(struct(*axes)))
    )
    n_cells = 1 + n_curves * max(0, math.ceil(n_points / cell_points) - 1)
    sort_cols = ["curve", *by, "key", "name"]
    return (
        keyed_df.select(*points_df.columns, posexplode("keys").alias("curve", "key"))
        .repartitionByRange(
            min(n_cells, get_shuffle_partitions(points_df.sparkSession)), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(compare_cells, schema)
    )


def _compute_z_order_keys(points: np.ndarray, curve: int) -> np.ndarray:
    """Compute each point's Z-order key after a random rotation and shift seeded by ``curve``."""
    n_axes = points.shape[1]
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(n_axes, n_axes)))
    rotated = points @ rotation + rng.normal(0, 0.3, n_axes)
    n_bits = max(1, min(_KEY_BITS // n_axes, 31))
    quantised = ((1 + rotated / (1 + np.abs(rotated))) / 2 * (2**n_bits - 1)).astype(
        np.int64
    )
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(n_bits)):
        for axis_values in quantised.T[:_KEY_BITS]:
            keys = 2 * keys + (axis_values >> bit) % 2
    return keys


def _iter_cells(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Yield cells of ``size`` consecutive points, merging any remainder into the last cell."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch])
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer


def _find_nearest_in_cell(cell: pd.DataFrame, axes: list[str], k: int) -> pd.DataFrame:
    """Find each point's ``k`` nearest neighbours within a cell, which must be sorted by name.

    A matrix product selects candidates, allowing for rounding error; their distances are then
    recomputed directly.
    """
    names = cell["name"].to_numpy()
    coords = cell[axes].to_numpy()
    # Among points with identical coordinates, only the first k + 1 by name can be neighbours.
    eligible = np.flatnonzero(cell.groupby(axes).cumcount() <= k)
    centred = coords - coords[0]
    squared_norms = np.square(centred).sum(axis=1)
    kth, pairs = min(k, len(eligible) - 1), []
    for start in range(0, len(cell), _QUERIES_PER_BATCH):
        scores = centred[start : start + _QUERIES_PER_BATCH] @ (
            -2 * centred[eligible].T
        )
        scores += squared_norms[eligible]
        cutoff = (
            np.partition(scores, kth)[:, kth]
            + _ROUNDING_TOLERANCE * squared_norms.max()
        )
        query_idx, peer_idx = np.divmod(
            np.flatnonzero(scores <= cutoff[:, None]), len(eligible)
        )
        pairs.append([query_idx + start, eligible[peer_idx]])
    pairs = np.hstack(pairs)
    query_idx, peer_idx = pairs[:, pairs[0] != pairs[1]]
    distance = np.sqrt(
        sum(np.square(values[query_idx] - values[peer_idx]) for values in coords.T)
    )
    order = np.lexsort((peer_idx, distance, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    name_columns = {
        "name": names[query_idx[top_k]],
        "peer_name": names[peer_idx[top_k]],
    }
    return pd.DataFrame({**name_columns, "distance": distance[top_k]})
