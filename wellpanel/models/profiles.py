"""One standardised profile per entity, and an index that condenses it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from wellpanel.columns import COUNTRY
from wellpanel.functions.arithmetic import weighted_sum
from wellpanel.models.moments import compute_moments
from wellpanel.operators.series import drop_null_rows, aggregate_per_entity
from wellpanel.runtime import checkpoint

INDEX_MEAN = 100
INDEX_STDDEV = 10


@dataclass(frozen=True)
class Profiles:
    """A table with one row per entity and standardised measures, and their correlations."""

    table: DataFrame
    entity: str
    measures: Sequence[str]
    correlation: np.ndarray


def build_standardised_profiles(
    df: DataFrame, measures: Sequence[str], entity: str = COUNTRY
) -> Profiles:
    """Each named entity's mean of every measure, in standard deviations from the overall mean.

    Entities that lack a measure are left out, and a constant measure becomes 0.
    """
    means = drop_null_rows(aggregate_per_entity(df, measures, avg, entity), *measures)
    # No null is left to fill, but saying so spares all later arithmetic its null checks.
    means = checkpoint(means.fillna(0.0, list(measures)))
    summary = compute_moments(means, measures)
    standardised = [
        ((col(measure) - mean) * scale).alias(measure)
        for measure, mean, scale in zip(
            measures, summary.mean.tolist(), summary.scale.tolist()
        )
    ]
    return Profiles(
        means.select(entity, *standardised), entity, measures, summary.correlation
    )


def compute_pca_index(profiles: Profiles, rising_with: str) -> DataFrame:
    """Each entity's place on the first principal component, as ``index_value``.

    The index has mean 100 and standard deviation 10, and does not fall as ``rising_with`` rises.
    ``explained_share`` is its part of the total variance. Both are null if no profiles differ.
    """
    variances, directions = np.linalg.eigh(profiles.correlation)
    index = share = lit(None).cast("double")
    if profiles.correlation.any():
        weights = directions[:, -1] * INDEX_STDDEV / np.sqrt(variances[-1])
        if weights[profiles.measures.index(rising_with)] < 0:
            weights = -weights
        index = weighted_sum(profiles.measures, weights, INDEX_MEAN)
        share = lit(float(variances[-1] / variances.sum()))
    return profiles.table.select(
        profiles.entity, index.alias("index_value"), share.alias("explained_share")
    )
