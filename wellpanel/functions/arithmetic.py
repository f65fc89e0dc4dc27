"""Numeric expressions that return the same result with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    expr,
    isnotnull,
    nanvl,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from wellpanel.functions.text import quoted, sql_double

_DOUBLE_BITS = 53
_STABLE_PRECISION_BITS = 41


def percent_change(base: Column, new: Column) -> Column:
    """Return the percent change from ``base`` to ``new``; null if either is null or base is 0."""
    return try_divide(new - base, base) * 100


def direction(change: Column) -> Column:
    """Label a change as "increase", "decrease" or "unchanged", preserving nulls."""
    return (
        when(change > 0, "increase")
        .when(change < 0, "decrease")
        .when(change == 0, "unchanged")
    )


def to_precision(value: Column, bits: int) -> Column:
    """Round ``value`` to ``bits`` significant bits using Veltkamp splitting."""
    scaled = value * float(2 ** (_DOUBLE_BITS - bits) + 1)
    return nanvl(scaled - (scaled - value), value)


def round_for_comparison(value: Column) -> Column:
    """Round ``value`` to about twelve significant digits.

    The low-order bits of a floating-point sum depend on row order. Rounding lets equal means
    compare as equal regardless of partitioning.
    """
    return to_precision(value, _STABLE_PRECISION_BITS)


def is_non_constant(column: str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value.

    Variance is unreliable here: merging partial means can give a constant column a tiny nonzero
    variance.
    """
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), coefficient)


def root_mean_square(error: Column) -> Column:
    """Aggregate ``error`` to its root mean square, ignoring nulls."""
    return sqrt(avg(error * error))


def bucket_index(column: str, splits: Iterable[float]) -> Column:
    """Return the bucket index: the number of ``splits`` strictly below the column's value."""
    return expr(
        " + ".join(
            ["0", *(f"int({quoted(column)} > {sql_double(split)})" for split in splits)]
        )
    )


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``offset``."""
    terms = [
        f"{sql_double(weight)} * {quoted(name)}"
        for name, weight in zip(columns, weights)
    ]
    return expr(" + ".join([sql_double(offset), *terms]))


def squared_distance(columns: Sequence[str], point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from ``columns`` to a fixed point."""
    diffs = [
        f"({quoted(name)} - {sql_double(value)})" for name, value in zip(columns, point)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def piecewise_linear(
    column: str, segments: Iterable[tuple[float, float, float]], start: float
) -> Column:
    """Evaluate a piecewise linear function of ``column``, preserving nulls.

    The result begins at ``start`` and changes by ``delta`` over each ``(low, high, delta)`` segment.
    """
    value, terms = quoted(column), [sql_double(start)]
    for low, high, delta in segments:
        clamped = (
            f"least(greatest({value} - {sql_double(low)}, 0), {sql_double(high - low)})"
        )
        terms.append(f"{sql_double(delta / (high - low))} * {clamped}")
    return when(isnotnull(value), expr(" + ".join(terms)))
