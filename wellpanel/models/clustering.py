"""K-means on standardised profiles.

Clusters are initialised from quantile bands of one measure and improve monotonically, so results
are reproducible. MLlib's estimator does not accept initial centres and may leave clusters empty.

Most iterations run on a coarse, fixed-size grid, where each cell is assigned to a cluster as a
unit. Only the last few iterations scan all profiles, with one aggregation each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from wellpanel.functions.arithmetic import bucket_index, squared_distance
from wellpanel.models.profiles import Profiles

_BAND_RELATIVE_ERROR = 1e-4
_ZERO_DISTANCE_TOLERANCE = 1e-20
# The grid splits each band at the standard normal quartiles of six measures: at most 4**6 cells.
_GRID_CUTS = (-0.6745, 0.0, 0.6745)
_GRID_MEASURES = 6
_GRID_STEPS = 200

_Centres = dict[int, list[float]]


def k_means(
    profiles: Profiles,
    k: int,
    banded_by: str,
    settled_share: float = 0.98,
    most_steps: int = 100,
) -> DataFrame:
    """Return each entity's 1-based ``cluster_no`` and its ``distance`` to the cluster mean.

    Converges once at least ``settled_share`` of the entities are nearest to their own cluster's
    mean, and raises ``ArithmeticError`` if that takes more than ``most_steps`` iterations. All ``k``
    clusters are non-empty if there are at least ``k`` distinct profiles.
    """
    centres = _init_centres_from_grid(profiles, k, banded_by)
    if not centres:
        return _with_distance(profiles, lit(None), {})
    cluster = _find_nearest_centre(profiles, centres)["number"]
    means, _ = _update_centres(profiles, cluster, lit(None))
    for _ in range(most_steps):
        centres = _reseed_empty_clusters(profiles, means, k)
        next_cluster = _find_nearest_centre(profiles, centres)["number"]
        next_means, unchanged_fraction = _update_centres(
            profiles, next_cluster, cluster
        )
        if unchanged_fraction >= settled_share and len(centres) == len(means):
            return _with_distance(profiles, cluster, means)
        cluster, means = next_cluster, next_means
    raise ArithmeticError(f"The clusters had not settled after {most_steps} steps")


def _init_centres_from_grid(profiles: Profiles, k: int, banded_by: str) -> _Centres:
    """Compute initial centres by weighted k-means on the grid cells, seeded by quantile band."""
    band_edges = profiles.table.approxQuantile(
        banded_by, [n / k for n in range(1, k)], _BAND_RELATIVE_ERROR
    )
    grid_measures = [name for name in profiles.measures if name != banded_by][
        :_GRID_MEASURES
    ]
    cells = (
        profiles.table.groupBy(
            bucket_index(banded_by, band_edges).alias("_band"),
            *(bucket_index(name, _GRID_CUTS) for name in grid_measures),
        )
        .agg(
            count("*").alias("_size"),
            *(F.sum(name).alias(name) for name in profiles.measures),
        )
        .select("_band", "_size", *profiles.measures)
        .toArrow()
    )
    if not cells.num_rows:
        return {}
    cluster, sizes, *sums = (column.to_numpy() for column in cells.columns)
    sums = np.column_stack(sums)
    cell_means = sums / sizes[:, None]
    for _ in range(_GRID_STEPS):
        membership = cluster == np.unique(cluster)[:, None]
        centres = (membership @ sums) / (membership @ sizes)[:, None]
        next_cluster = (
            (centres**2).sum(axis=1) - cell_means @ (2 * centres.T)
        ).argmin(axis=1)
        if np.array_equal(next_cluster, cluster):
            break
        cluster = next_cluster
    return dict(enumerate(centres.tolist(), start=1))


def _update_centres(
    profiles: Profiles, cluster: Column, previous_cluster: Column
) -> tuple[_Centres, float]:
    """Return the mean of each non-empty cluster and the fraction of unchanged assignments."""
    cluster_stats = (
        profiles.table.withColumns({"_cluster": cluster, "_previous": previous_cluster})
        .groupBy("_cluster")
        .agg(
            array(*map(avg, profiles.measures)).alias("mean"),
            count("*").alias("n_members"),
            expr("count_if(_cluster = _previous)").alias("n_staying"),
        )
        .collect()
    )
    means = {row["_cluster"]: row.mean for row in cluster_stats}
    return means, sum(row.n_staying for row in cluster_stats) / sum(
        row.n_members for row in cluster_stats
    )


def _find_nearest_centre(profiles: Profiles, centres: _Centres) -> Column:
    candidates = [
        struct(
            squared_distance(profiles.measures, centre).alias("gap"),
            lit(cluster_no).alias("number"),
        )
        for cluster_no, centre in centres.items()
    ]
    return array_min(array(*candidates))


def _reseed_empty_clusters(profiles: Profiles, means: _Centres, k: int) -> _Centres:
    """Reseed each empty cluster with the profile farthest from its nearest centre."""
    centres = dict(means)
    for cluster_no in sorted(set(range(1, k + 1)) - set(means)):
        candidate = struct(
            _find_nearest_centre(profiles, centres)["gap"], array(*profiles.measures)
        )
        max_sq_distance, profile = profiles.table.agg(F.max(candidate)).first()[0]
        if max_sq_distance <= _ZERO_DISTANCE_TOLERANCE:
            break
        centres[cluster_no] = profile
    return centres


def _with_distance(profiles: Profiles, cluster: Column, means: _Centres) -> DataFrame:
    sq_distances = [
        when(col("cluster_no") == cluster_no, squared_distance(profiles.measures, mean))
        for cluster_no, mean in means.items()
    ]
    distance = sqrt(coalesce(*sq_distances, lit(None)))
    assigned = profiles.table.withColumn("cluster_no", cluster.cast("bigint"))
    return assigned.select(profiles.entity, "cluster_no", distance.alias("distance"))
