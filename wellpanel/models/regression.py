"""Linear and piecewise-linear additive regression models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit

from wellpanel.functions.arithmetic import piecewise_linear, weighted_sum
from wellpanel.models.moments import Moments, compute_moments
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.statistics import compute_coarse_quantiles

# Spline knots are placed at these quantiles of each feature. Splines are constant beyond the outer
# knots, which limits the effect of outliers such as a misplaced decimal point.
_KNOT_QUANTILES = (0.005, 0.2, 0.4, 0.6, 0.8, 0.995)


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit. Coefficients are None if there is no unique solution."""

    n_rows: int
    intercept: float | None
    weights: dict[str, float | None]

    def prediction(self) -> Column:
        """Return the fitted value, or null if any feature is null or the fit is not unique."""
        if self.intercept is None:
            return lit(None).cast("double")
        return weighted_sum(list(self.weights), self.weights.values(), self.intercept)


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept, using only complete rows."""
    columns = [*features, target]
    moments = compute_moments(drop_null_rows(df, *columns), columns)
    if not moments.of(range(len(features))).is_full_rank:
        return LinearFit(moments.n, None, dict.fromkeys(features))
    intercept, weights = moments.least_squares()
    return LinearFit(moments.n, intercept, dict(zip(features, weights.tolist())))


@dataclass(frozen=True)
class AdditiveFit:
    """A baseline plus one term per feature, each centred to mean 0 over the training rows.

    Because the model is additive, the centred terms are exactly the features' Shapley values.
    """

    baseline: float | None
    contributions: dict[str, Column]


class _Segment(NamedTuple):
    """The interval between two adjacent knots of a feature."""

    feature: str
    low: float
    high: float


def fit_additive(df: DataFrame, target: str, features: Sequence[str]) -> AdditiveFit:
    """Fit ``target`` as a sum of piecewise-linear terms, using only complete rows.

    At prediction time, a null feature contributes 0.
    """
    train_df = drop_null_rows(df, target, *features).select(*features, target)
    segments = _build_segments(train_df, features)
    moments = _compute_segment_moments(train_df, segments, target)
    *means, baseline = moments.mean.tolist()
    _, weights = moments.least_squares()

    def build_contribution(feature: str) -> Column:
        indices = [
            i for i, segment in enumerate(segments) if segment.feature == feature
        ]
        weighted_segments = [
            (segments[i].low, segments[i].high, weights[i]) for i in indices
        ]
        offset = -sum(weights[i] * means[i] for i in indices)
        return coalesce(piecewise_linear(feature, weighted_segments, offset), lit(0.0))

    return AdditiveFit(
        baseline if moments.n else None,
        {name: build_contribution(name) for name in features},
    )


def _build_segments(df: DataFrame, features: Sequence[str]) -> list[_Segment]:
    knots = compute_coarse_quantiles(df, array(*features), _KNOT_QUANTILES)
    return [
        _Segment(features[feature_index], low, high)
        for feature_index, values in sorted(knots.items())
        for low, high in pairwise(sorted(set(values)))
    ]


def _compute_segment_moments(
    df: DataFrame, segments: Sequence[_Segment], target: str
) -> Moments:
    """Compute the moments of the segments' basis functions (ramps from 0 to 1) and the target.

    There are hundreds of cross products, too many for Spark aggregates, so each task computes
    them with one matrix multiplication per Arrow batch.
    """
    n_columns = len(segments) + 2

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((n_columns, n_columns))
        for batch in batches:
            basis_values = [
                ((batch[feature].to_numpy() - low) / (high - low)).clip(0, 1)
                for feature, low, high in segments
            ]
            design = np.array(
                [np.ones(len(batch)), *basis_values, batch[target].to_numpy()]
            )
            gram_matrix += design @ design.T
        yield pa.record_batch(
            {"position": np.arange(gram_matrix.size), "value": gram_matrix.ravel()}
        )

    partial_sums_df = df.mapInArrow(sum_cross_products, "position bigint, value double")
    gram_matrix = np.zeros((n_columns, n_columns))
    for position, value in partial_sums_df.groupBy("position").sum("value").collect():
        gram_matrix.flat[position] = value
    return Moments.of_sums(
        int(gram_matrix[0, 0]), gram_matrix[0, 1:], gram_matrix[1:, 1:]
    )
