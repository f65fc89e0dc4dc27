"""Distribution drift detection between a baseline table and a new table."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from wellpanel.columns import COUNTRY
from wellpanel.operators.harmonise import union_labelled_sources
from wellpanel.operators.ordered import with_running_total
from wellpanel.operators.series import drop_null_rows

_SIDES = ("base", "new")


def audit_drift(
    base_df: DataFrame,
    new_df: DataFrame,
    measures: Sequence[str],
    max_drift: float,
    max_lost_fraction: float,
    entity: str = COUNTRY,
) -> DataFrame:
    """Report each ``measure``'s entity count per table, lost entity count and ``drift``.

    Each entity contributes its maximum value. Drift is the Kolmogorov-Smirnov statistic (the
    largest gap between the two cumulative distributions), or null if either table has no values.
    ``passed`` is true if both the drift and the fraction of baseline entities lost are within
    their thresholds, compared as exact fractions.
    """

    def max_per_side(measure: str) -> Column:
        maxima = (
            F.max(when(col("source") == s, col(measure))).alias(s) for s in _SIDES
        )
        return struct(lit(measure).alias("measure"), *maxima)

    combined_df = union_labelled_sources(
        {s: df.select(entity, *measures) for s, df in zip(_SIDES, (base_df, new_df))}
    )
    counts_df = (
        drop_null_rows(combined_df, entity)
        .groupBy(entity)
        .agg(array(*map(max_per_side, measures)).alias("values"))
        .select(inline("values"))
        .selectExpr(
            "measure",
            "stack(2, base, 1, 0, int(new IS NULL), new, 0, 1, 0) AS (x, base, new, lost)",
        )
        .filter("x IS NOT NULL")
        .groupBy("measure", "x")
        .agg(*(F.sum(name).alias(name) for name in (*_SIDES, "lost")))
    )
    for side in _SIDES:
        counts_df = with_running_total(
            counts_df,
            side,
            ["measure"],
            col("x"),
            before=f"{side}_below",
            total=f"{side}_total",
        )
    measures_df = base_df.sparkSession.range(1).select(
        explode(lit([*measures])).alias("measure")
    )

    def decimal_sql(name: str) -> str:
        return f"CAST({name} AS DECIMAL(18))"

    def ratio_check_sql(part: str, total: str, threshold: float) -> str:
        numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
        return f"{part} * {denominator} <= {total} * {numerator}"

    max_gap_sql = f"max(abs({decimal_sql('base_below')} * new_total - {decimal_sql('new_below')} * base_total)) AS gap"
    n_pairs_sql = f"{decimal_sql('n_base')} * n_new"
    passed_sql = f"{ratio_check_sql('gap', n_pairs_sql, max_drift)} AND {ratio_check_sql('n_lost', 'n_base', max_lost_fraction)}"
    return (
        counts_df.unionByName(measures_df, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            *(expr(f"nvl(sum({s}), 0) AS n_{s}") for s in (*_SIDES, "lost")),
            expr(max_gap_sql),
        )
        .withColumn("drift", expr(f"try_divide(double(gap), double({n_pairs_sql}))"))
        .withColumn("passed", expr(f"drift IS NOT NULL AND {passed_sql}"))
        .drop("gap")
    )
