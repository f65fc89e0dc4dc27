"""Per-group means and co-moments, used to derive correlations and linear fits.

Plain sums compile to one tight loop, several times faster than a ``covar`` or ``corr`` aggregate
per column pair, but they lose precision on values far from 0. The first pass therefore computes
each group's means, and the second sums the centred values. Neither depends on row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wellpanel.functions.text import quoted


def null_pattern(columns: Sequence[str]) -> Column:
    """Return a bitmask in which bit ``n`` is set when column ``n`` is not null."""
    bits = (
        f"if({quoted(name)} IS NULL, 0, {1 << n})" for n, name in enumerate(columns)
    )
    return expr(" + ".join(bits))


def compute_co_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the row count ``n``, the ``means`` and the ``scatter`` matrix for each group.

    ``scatter`` holds the sums of products of deviations. Both arrays follow the order of
    ``columns``. A constant column has an exact mean and zero scatter. The number of groups must
    stay small regardless of the data, because the group means are broadcast.
    """

    def array_sql(element_sql: Callable[[int], str]) -> str:
        return f"array({', '.join(map(element_sql, range(len(columns))))})"

    def scatter_sql(i: int, j: int) -> str:
        return f"sum(_{min(i, j)} * _{max(i, j)}) - sum(_{i}) * avg(_{j})"

    def group_mean(name: str) -> Column:
        return when(F.min(name) < F.max(name), avg(name)).otherwise(F.min(name))

    names = list(map(quoted, columns))
    keyed_df = df.withColumn("_group", struct(lit(0), *by))
    means_df = keyed_df.groupBy("_group").agg(
        *(group_mean(n).alias(f"_at{i}") for i, n in enumerate(names))
    )
    return (
        keyed_df.join(broadcast(means_df), "_group")
        .selectExpr("*", *(f"{name} - _at{i} AS _{i}" for i, name in enumerate(names)))
        .groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            expr(f"{array_sql('max(_at{0}) + avg(_{0})'.format)} AS means"),
            expr(
                f"{array_sql(lambda i: array_sql(lambda j: scatter_sql(i, j)))} AS scatter"
            ),
        )
    )


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over rows where both are non-null.

    Rows are grouped by null pattern, and each pair pools the groups that have both measures. The
    coefficient is null if either measure is constant on those rows.
    """
    measures = sorted(measures)
    pattern_df = df.withColumn("_pattern", null_pattern(measures))
    pairs = combinations(range(len(measures)), 2)
    explode_pairs_sql = (
        f"inline(array({', '.join(f'({a} AS a, {b} AS b)' for a, b in pairs)}))"
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        explode_pairs_sql, "0L AS n"
    )

    def mean_offset(x: str) -> Column:
        window_sql = "OVER (PARTITION BY a, b)"
        return expr(
            f"means[{x}] - try_divide(sum(n * means[{x}]) {window_sql}, sum(n) {window_sql})"
        )

    def pooled_scatter(x: str, y: str) -> Column:
        return expr(f"sum(scatter[{x}][{y}] + n * gap_{x} * gap_{y})")

    def has_variance(x: str) -> Column:
        return expr(f"max(scatter[{x}][{x}]) > 0 OR min(means[{x}]) < max(means[{x}])")

    coefficient = try_divide(
        pooled_scatter("a", "b"),
        sqrt(pooled_scatter("a", "a") * pooled_scatter("b", "b")),
    )
    measure_names = lit(measures)
    return (
        compute_co_moments(pattern_df, measures, ["_pattern"])
        .selectExpr("*", explode_pairs_sql)
        .filter("scatter[a][b] IS NOT NULL")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns({"gap_a": mean_offset("a"), "gap_b": mean_offset("b")})
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n_rows"),
            when(has_variance("a") & has_variance("b"), coefficient).alias(
                "correlation"
            ),
        )
        .select(
            *(measure_names[col(x)].alias(f"measure_{x}") for x in "ab"),
            "n_rows",
            "correlation",
        )
    )
