"""Period means adjusted for changes in the set of reporting entities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.operators.graphs import label_local_components
from wellpanel.operators.series import drop_null_rows

_RESIDUAL_TOLERANCE = 1e-14
_STEPS_PER_PERIOD = 20


def estimate_period_effects(
    df: DataFrame, measure: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Compute each period's ``raw_mean`` and two-way fixed effects ``adjusted_mean``.

    Each value is modelled as a period effect plus an entity effect, fitted by least squares.
    Within periods connected by shared entities, the entity effects average 0 over the rows.

    Entity effects are eliminated algebraically, leaving one equation per period. Spark aggregates
    a coefficient for each pair of periods that share an entity, and only those sums are collected.
    """
    pair_sums = _aggregate_period_pairs(
        drop_null_rows(df, entity, period, measure), measure, entity, period
    ).toArrow()
    src, dst, overlap, *totals = (column.to_numpy() for column in pair_sums.columns)
    periods, src = np.unique(src, return_inverse=True)
    dst = np.searchsorted(periods, dst)
    diagonal = np.flatnonzero(src == dst)
    row_counts, value_sums, deviations = (
        column[diagonal[np.argsort(src[diagonal])]] for column in totals
    )

    # Effects are identified only up to a constant per connected component. Choose it so that the
    # component's row-weighted mean effect equals its mean value.
    components = label_local_components(len(periods), src, dst)

    def average_by_component(sums: np.ndarray) -> np.ndarray:
        return (
            np.bincount(components, sums)[components]
            / np.bincount(components, row_counts)[components]
        )

    is_free = components != np.arange(len(periods))
    effects = _solve_conjugate_gradient(src, dst, overlap, deviations, is_free)
    effects += average_by_component(value_sums - row_counts * effects)
    result = {
        period: periods,
        "n_rows": row_counts,
        "raw_mean": value_sums / row_counts,
        "adjusted_mean": effects,
    }
    return df.sparkSession.createDataFrame(pa.table(result))


def _aggregate_period_pairs(
    df: DataFrame, measure: str, entity: str, period: str
) -> DataFrame:
    """Compute the weighted entity ``overlap`` of each period with itself and each later period.

    Diagonal rows (a period paired with itself) also hold the period's row count, sum of values,
    and sum of deviations from the entity means.
    """
    window_sql = "OVER (PARTITION BY entity)"
    entity_period_df = (
        df.groupBy(col(entity).alias("entity"), col(period).alias("period"))
        .agg(count("*").alias("n"), F.sum(measure).alias("total"))
        .selectExpr(
            "*",
            f"n / sum(n) {window_sql} AS share",
            f"sum(total) {window_sql} AS own_total",
        )
    )
    return (
        entity_period_df.groupBy("entity")
        .agg(
            sort_array(collect_list(struct(*entity_period_df.columns[1:]))).alias(
                "cells"
            )
        )
        .selectExpr("cells", "posexplode(cells) AS (position, first)")
        .selectExpr(
            "first", "explode(slice(cells, position + 1, size(cells))) AS second"
        )
        .groupBy(
            col("first.period").alias("first"), col("second.period").alias("second")
        )
        .agg(
            expr("sum(first.share * second.n) AS overlap"),
            expr("sum(first.n) AS n_rows"),
            expr("sum(first.total) AS total"),
            expr("sum(first.total - first.share * first.own_total) AS deviation"),
        )
    )


def _solve_conjugate_gradient(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    rhs: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve ``L @ x = rhs`` for a weighted graph Laplacian by preconditioned conjugate gradient.

    Variables where ``is_free`` is false stay 0. Each iteration visits only the given edges.
    """
    n = len(rhs)

    def sum_by_node(edge_values: np.ndarray, sign: int) -> np.ndarray:
        return np.bincount(src, edge_values, n) + sign * np.bincount(
            dst, edge_values, n
        )

    preconditioner = np.divide(
        1, sum_by_node(weights * (src != dst), 1), out=np.zeros(n), where=is_free
    )
    solution, residual = np.zeros(n), rhs * is_free
    direction = preconditioner * residual
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_STEPS_PER_PERIOD * n + 1):
        if sq_norm <= _RESIDUAL_TOLERANCE**2 * initial_sq_norm:
            return solution
        matvec = sum_by_node(weights * (direction[src] - direction[dst]), -1) * is_free
        step = sq_norm / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        sq_norm, prev_sq_norm = residual @ (preconditioner * residual), sq_norm
        direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("The period levels did not converge")
