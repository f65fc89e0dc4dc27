"""Out-of-fold predictions from linear models, with folds grouped by entity.

Entities are hashed into folds, and each row is predicted by a model trained on the other folds.
Features may be null: each null pattern gets its own model, so no imputation is needed. A single
aggregation by fold and pattern yields the moments for all models. Their weights form a table
whose size is independent of the row count, which is broadcast-joined back to the rows.

Each feature doubles the number of possible patterns, so ``most_features`` limits the feature
count. Raise it if only a few of the patterns occur in the data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wellpanel.columns import COUNTRY
from wellpanel.functions.text import quoted
from wellpanel.models.moments import Moments, compute_grouped_moments
from wellpanel.operators.cross_products import null_pattern

N_FOLDS = 5
MAX_FEATURES = 10
_MIN_ROWS_PER_WEIGHT = 5

# A solver maps each label's training moments to that label's intercept and weights.
_LinearModel = tuple[float, np.ndarray]
_Solver = Callable[[Mapping[str, Moments]], Mapping[str, _LinearModel]]


class _GroupKey(NamedTuple):
    """Grouping key: fold, bitmask of non-null features, and label (None if unlabelled)."""

    fold: int
    pattern: int
    label: str | None


class _CrossFit(NamedTuple):
    """Rows tagged with their group key, moments per group, and models per fold and pattern."""

    rows: DataFrame
    cells: dict[_GroupKey, Moments]
    lines: dict[tuple[int, int], dict[str, _LinearModel]]


class Estimates(NamedTuple):
    """A DataFrame with estimates, their held-out RMSE, and the target's standard deviation."""

    table: DataFrame
    held_out_rmse: float | None
    stddev: float | None


def estimate(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    output_col: str,
    entity: str = COUNTRY,
    most_features: int = MAX_FEATURES,
) -> Estimates:
    """Add a least-squares estimate of ``target``, null only if no other entity has a value.

    The RMSE is derived from the moments, so it needs no extra pass over the data.
    """

    def solver(train_moments: Mapping[str, Moments]) -> Mapping[str, _LinearModel]:
        return {target: train_moments[target].least_squares()}

    label = when(col(target).isNotNull(), target)
    fit = _cross_fit(df, features, [target], label, solver, entity, most_features)
    estimates_df = _with_best_prediction(fit, features).select(
        *df.columns, col("_best.score").alias(output_col)
    )

    held_out = [
        (moments, model)
        for key, moments in fit.cells.items()
        if (model := fit.lines[key.fold, key.pattern].get(key.label))
    ]
    if not held_out:
        return Estimates(estimates_df, None, None)
    pooled = Moments.pooled(moments for moments, _ in held_out)
    squared_error = sum(moments.squared_error(*model) for moments, model in held_out)
    return Estimates(
        estimates_df,
        math.sqrt(squared_error / pooled.n),
        math.sqrt(pooled.covariance[-1, -1]),
    )


def with_predicted_class(
    df: DataFrame,
    label: Column,
    features: Sequence[str],
    output_col: str,
    entity: str = COUNTRY,
    most_features: int = MAX_FEATURES,
) -> DataFrame:
    """Add the class predicted by linear discriminant analysis.

    ``label`` must be a low-cardinality class label on training rows and null on all others. The
    prediction is null only if no other entity has a label.
    """
    best = col("_best")
    fit = _cross_fit(df, features, [], label, _fit_discriminants, entity, most_features)
    scored_df = _with_best_prediction(fit, features)
    return scored_df.select(
        *df.columns, when(best.score.isNotNull(), best.label).alias(output_col)
    )


def _fit_discriminants(classes: Mapping[str, Moments]) -> Mapping[str, _LinearModel]:
    overall = Moments.pooled(classes.values())
    within_class = Moments(
        overall.n, overall.mean, sum(moments.scatter for moments in classes.values())
    )
    precision = within_class.precision
    models = {}
    for label, moments in classes.items():
        weights = precision @ (moments.mean - overall.mean)
        models[label] = (
            math.log(moments.n) - weights @ (moments.mean + overall.mean) / 2,
            weights,
        )
    return models


def _cross_fit(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    label: Column,
    solver: _Solver,
    entity: str,
    most_features: int,
) -> _CrossFit:
    """Fit one model per label for each observed fold and pattern, training on the other folds."""
    if len(features) > most_features:
        raise ValueError(
            f"{len(features)} features are more than most_features={most_features}"
        )
    fold_id = pmod(xxhash64(entity), N_FOLDS).cast("int")
    keyed_df = df.withColumns(
        {"_fold": fold_id, "_pattern": null_pattern(features), "_label": label}
    )
    group_moments = _compute_group_moments(keyed_df, [*features, *targets])
    if len({key.fold for key in group_moments if key.label is not None}) == 1:
        keyed_df = _ensure_multiple_folds(keyed_df, entity)
        group_moments = _compute_group_moments(keyed_df, [*features, *targets])

    labelled = {
        key: moments for key, moments in group_moments.items() if key.label is not None
    }
    models = {}
    for fold, pattern in {(key.fold, key.pattern) for key in group_moments}:
        train_moments = {
            key: moments for key, moments in labelled.items() if key.fold != fold
        }
        models[fold, pattern] = (
            _fit_pattern_models(train_moments, pattern, len(features), solver)
            if train_moments
            else {}
        )
    return _CrossFit(keyed_df, group_moments, models)


def _compute_group_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[_GroupKey, Moments]:
    group_moments = compute_grouped_moments(
        df, columns, by=["_fold", "_pattern", "_label"]
    )
    return {_GroupKey(*key): moments for key, moments in group_moments.items()}


def _ensure_multiple_folds(df: DataFrame, entity: str) -> DataFrame:
    """Move the first labelled entity to its own fold.

    If all labelled entities share one fold, they have no out-of-fold training data.
    """
    first_entity = df.filter(col("_label").isNotNull()).agg(F.min(entity)).first()[0]
    fold = when(col(entity).eqNullSafe(first_entity), N_FOLDS).otherwise(col("_fold"))
    return df.withColumn("_fold", fold)


def _fit_pattern_models(
    train_moments: Mapping[_GroupKey, Moments],
    pattern: int,
    n_features: int,
    solver: _Solver,
) -> dict[str, _LinearModel]:
    """Fit each label's intercept and weights for a null pattern. Unused features get weight 0."""
    feature_mask = _select_usable_features(train_moments, pattern)
    feature_indices = [
        index for index in range(n_features) if feature_mask >> index & 1
    ]
    moments_by_label = defaultdict(list)
    for key, moments in train_moments.items():
        if key.pattern & feature_mask == feature_mask:
            moments_by_label[key.label].append(moments)

    def select_columns(moments: Moments) -> Moments:
        return moments.of([*feature_indices, *range(n_features, len(moments.mean))])

    def pad_weights(intercept: float, weights: np.ndarray) -> _LinearModel:
        padded_weights = np.zeros(n_features)
        padded_weights[feature_indices] = weights
        return intercept, padded_weights

    models = solver(
        {
            label: select_columns(Moments.pooled(groups))
            for label, groups in moments_by_label.items()
        }
    )
    return {label: pad_weights(*model) for label, model in models.items()}


def _select_usable_features(
    train_moments: Mapping[_GroupKey, Moments], pattern: int
) -> int:
    """Return the largest observed submask of ``pattern`` with enough complete rows, or 0."""
    row_counts = Counter()
    for key, moments in train_moments.items():
        row_counts[key.pattern & pattern] += moments.n

    def has_enough_rows(candidate: int) -> bool:
        n_rows = sum(
            n for mask, n in row_counts.items() if mask & candidate == candidate
        )
        return n_rows >= _MIN_ROWS_PER_WEIGHT * (candidate.bit_count() + 1)

    return max(
        filter(has_enough_rows, sorted(row_counts)), key=int.bit_count, default=0
    )


def _with_best_prediction(fit: _CrossFit, features: Sequence[str]) -> DataFrame:
    """Add a ``_best`` struct with the ``score`` and ``label`` of the highest-scoring model."""
    labels = sorted({label for models in fit.lines.values() for label in models})
    if not labels:
        null_prediction = lit(None).cast("struct<score: double, label: string>")
        return fit.rows.withColumn("_best", null_prediction)

    input_exprs = ["1", *(f"coalesce({quoted(name)}, 0)" for name in features)]
    weight_cols = {
        label: [f"_weight_{label_index}_{index}" for index in range(len(input_exprs))]
        for label_index, label in enumerate(labels)
    }
    weight_rows = []
    for (fold, pattern), models in fit.lines.items():
        row = {"_fold": fold, "_pattern": pattern}
        for label, names in weight_cols.items():
            row.update(
                zip_longest(names, np.append(*models[label]) if label in models else ())
            )
        weight_rows.append(row)
    weights_df = fit.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(weight_rows)
    )

    def score_label(label: str) -> Column:
        score_sql = " + ".join(map("{} * {}".format, weight_cols[label], input_exprs))
        return struct(expr(score_sql).alias("score"), lit(label).alias("label"))

    joined_df = fit.rows.join(broadcast(weights_df), ["_fold", "_pattern"], "left")
    return joined_df.withColumn("_best", array_max(array(*map(score_label, labels))))
