"""Single-pass sufficient statistics for linear models: counts, means and co-moments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from wellpanel.operators.cross_products import compute_co_moments

# Relative tolerances below which a standard deviation or eigenvalue is floating-point noise.
_CONSTANT_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations from the mean)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def of_sums(n: int, sums: np.ndarray, cross_products: np.ndarray) -> Moments:
        """Build moments from the column sums and summed cross products of ``n`` rows."""
        mean = sums / max(n, 1)
        return Moments(n, mean, cross_products - n * np.outer(mean, mean))

    @staticmethod
    def pooled(groups: Iterable[Moments]) -> Moments:
        """Merge per-group moments into the moments of all their rows."""
        groups = list(groups)
        counts = np.array([group.n for group in groups])
        means = np.array([group.mean for group in groups])
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        between_scatter = (means - mean).T * counts @ (means - mean)
        return Moments(
            int(counts.sum()),
            mean,
            sum(group.scatter for group in groups) + between_scatter,
        )

    def of(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at ``indices``."""
        indices = np.array(indices, dtype=int)
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    @cached_property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return self.scatter / max(self.n - 1, 1)

    @cached_property
    def scale(self) -> np.ndarray:
        """The inverse standard deviation of each column, or 0 for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance).clip(0))
        has_variance = stddev > _CONSTANT_TOLERANCE * np.abs(self.mean)
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)

    @cached_property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        return self.covariance * np.outer(self.scale, self.scale)

    @cached_property
    def is_full_rank(self) -> bool:
        """True if no column is constant or a linear combination of the others."""
        return bool(
            (np.linalg.eigvalsh(self.correlation) > _COLLINEARITY_TOLERANCE).all()
        )

    @cached_property
    def precision(self) -> np.ndarray:
        """The inverse covariance matrix, ignoring zero-variance directions."""
        inverse = np.linalg.pinv(
            self.correlation, rcond=_COLLINEARITY_TOLERANCE / 10, hermitian=True
        )
        return inverse * np.outer(self.scale, self.scale)

    def least_squares(self) -> tuple[float, np.ndarray]:
        """Regress the last column on the others and return the intercept and weights."""
        feature_moments = self.of(range(len(self.mean) - 1))
        weights = feature_moments.precision @ self.covariance[:-1, -1]
        return float(self.mean[-1] - weights @ feature_moments.mean), weights

    def squared_error(self, intercept: float, weights: Sequence[float]) -> float:
        """Return the residual sum of squares of a linear model predicting the last column."""
        residual_weights = np.append(weights, -1)
        residual_scatter = max(residual_weights @ self.scatter @ residual_weights, 0)
        return float(
            residual_scatter + self.n * (intercept + residual_weights @ self.mean) ** 2
        )


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute and collect the moments of ``columns`` per group. ``by`` must be low-cardinality.

    Within a group, each column must have no nulls or only nulls. An all-null column counts as 0.
    """
    return {
        tuple(key): Moments(
            n, *(np.nan_to_num(np.array(stat, float)) for stat in (means, scatter))
        )
        for *key, n, means, scatter in compute_co_moments(df, columns, by).collect()
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null ``columns`` over all rows. Empty input gives all zeros."""
    return compute_grouped_moments(df, columns, [])[()]
