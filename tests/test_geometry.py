"""Test nearest neighbours and Pareto tiers against brute-force implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tests.datasets import load, load_profiles
from wellpanel.columns import COUNTRY, PANEL_MEASURES
from wellpanel.operators.neighbours import find_nearest_neighbours
from wellpanel.operators.pareto import get_top_pareto_tiers
from wellpanel.plans import modelling

AXES = ["x", "y", "z"]


def make_point_cloud(shape: str) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(600, 3))
    points = {
        "spread": samples,
        "lattice": rng.integers(0, 5, (600, 3)).astype(float),
        "one crowded spot": np.vstack([samples[:400], np.full((200, 3), 1.5)]),
        "opposed": np.column_stack(
            [samples[:, :2], samples[:, 2] / 8 - samples[:, :2].sum(axis=1)]
        ),
        "three points": samples[:3],
        "corner": -np.abs(samples) * np.eye(3)[rng.integers(0, 3, 600)],
        "far speck": np.vstack([samples[:400], 1e3 + samples[400:] * 1e-6]),
    }[shape]
    names = [f"point {number}" for number in rng.permutation(len(points))]
    return pd.DataFrame(points, index=pd.Index(names, name=COUNTRY), columns=AXES)


def brute_force_neighbours(points: pd.DataFrame, k: int) -> list[tuple]:
    rows = []
    for name, point in points.iterrows():
        distances = np.sqrt(((points.drop(name) - point) ** 2).sum(axis=1))
        nearest = sorted(zip(distances, distances.index))[:k]
        rows += [
            (name, n, peer, distance)
            for n, (distance, peer) in enumerate(nearest, start=1)
        ]
    return rows


def brute_force_tiers(points: pd.DataFrame, n_tiers: int) -> list[tuple]:
    rows = []
    for tier in range(1, n_tiers + 1):
        values = points.to_numpy()
        dominated = np.array(
            [
                ((values >= point).all(1) & (values > point).any(1)).any()
                for point in values
            ],
            bool,
        )
        rows += [
            (name, tier, *point) for name, *point in points[~dominated].itertuples()
        ]
        points = points[dominated]
    return rows


@pytest.mark.parametrize(
    "shape",
    ["spread", "lattice", "one crowded spot", "three points", "corner", "far speck"],
)
def test_neighbours_within_one_cell_are_exact(spark, any_scale, shape):
    points = make_point_cloud(shape)
    result = find_nearest_neighbours(
        spark.createDataFrame(points.reset_index()), AXES, 5
    )
    assert_same_rows(result, brute_force_neighbours(points, 5))


@pytest.mark.parametrize(
    ("n_points", "n_copies"), [(60_000, 0), (9_000, 3_000), (2_100, 0)]
)
def test_neighbour_recall_is_high_across_many_cells(spark, n_points, n_copies):
    coords = np.random.default_rng(2).normal(size=(n_points, 7))
    coords[:n_copies] = coords[0]
    axes = list("abcdefg")
    points = pd.DataFrame(coords, columns=axes).assign(
        **{COUNTRY: np.arange(n_points).astype(str)}
    )
    result = find_nearest_neighbours(spark.createDataFrame(points), axes, 5).toPandas()
    assert (
        len(result) == 5 * n_points
        and not result.duplicated([COUNTRY, "peer_name"]).any()
    )

    point_ids = result[COUNTRY].astype(int)
    sample_ids = range(0, n_points, n_points // 300)
    kth_distances = {
        n: np.partition(np.linalg.norm(coords - coords[n], axis=1), 5)[5]
        for n in sample_ids
    }
    assert (result.distance <= point_ids.map(kth_distances) + 1e-9)[
        point_ids.isin(sample_ids)
    ].mean() >= 0.95


def test_peer_countries_match_brute_force(spark, data_dir):
    result = modelling.peer_countries(spark, data_dir)
    assert_same_rows(result, brute_force_neighbours(load_profiles(data_dir), 5))


@pytest.mark.parametrize("shape", ["lattice", "one crowded spot", "opposed"])
def test_pareto_tiers_match_brute_force(spark, any_scale, shape):
    points = make_point_cloud(shape)
    result = get_top_pareto_tiers(spark.createDataFrame(points.reset_index()), AXES, 3)
    assert_same_rows(
        result.select(COUNTRY, "tier", *AXES), brute_force_tiers(points, 3)
    )


def test_country_tiers_use_max_of_each_measure(spark, data_dir):
    maxima = (
        load(data_dir, "wellbeing_snapshot")
        .groupby(COUNTRY)[list(PANEL_MEASURES)]
        .max()
    )
    assert_same_rows(
        modelling.pareto_tiers(spark, data_dir), brute_force_tiers(maxima.dropna(), 5)
    )
