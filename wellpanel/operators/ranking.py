"""Top-k, group maximum and ranking operators.

Values rank in descending order with nulls last. Operators that return a fixed number of rows
break ties on additional columns; the others keep all tied rows. None of them sorts the rows of
a group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    struct,
)

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.operators.ordered import with_running_total


def ranking_order(measure: str, ties: Sequence[str] = (COUNTRY,)) -> list[Column]:
    """Return the sort order: ``measure`` descending, then ``ties`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, ties)]


def get_top_k(
    df: DataFrame, measure: str, k: int = 1, ties: Sequence[str] = (COUNTRY,)
) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its own ``k``, avoiding a full sort or shuffle."""
    return df.orderBy(*ranking_order(measure, ties)).limit(k)


def get_ranked_top_k(
    df: DataFrame, measure: str, k: int, ties: Sequence[str] = (COUNTRY,)
) -> DataFrame:
    """Return :func:`get_top_k` with a 1-based ``place``. The window covers only those ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*ranking_order(measure, ties)))
    return get_top_k(df, measure, k, ties).select(
        row_number.cast("bigint").alias("place"), "*"
    )


def get_top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int = 1,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_k_df = df.withColumn(output_col, row_number).filter(col(output_col) <= k)
    return top_k_df.withColumn(output_col, col(output_col).cast("bigint"))


def build_group_max_lookup(df: DataFrame, measure: str, by: Sequence[str]) -> Lookup:
    """Build a lookup keyed by group and maximum; its ``lowest`` metric is the smallest maximum."""
    group_max_df = df.groupBy(*by).agg(F.max(measure).alias(measure))
    return Lookup(group_max_df, [*by, measure], lowest=F.min(measure))


def leaders(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Return all rows equal to their group's maximum; an all-null group keeps all its rows.

    Rows are filtered within their existing partitions, however many of them tie. The smallest
    group maximum is also pushed down to the scan, which can then skip lower values.
    """
    max_lookup = build_group_max_lookup(df, measure, by)
    candidates_df = df.filter(
        isnull(measure) | (col(measure) >= max_lookup.metrics["lowest"])
    )
    return max_lookup.join(candidates_df, "semi")


def count_wins(
    df: DataFrame, measure: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Return how often and when each entity ranked first in a period. Each tied row is a full win."""
    return (
        leaders(df.select(entity, period, measure), measure, [period])
        .groupBy(entity)
        .agg(
            count("*").alias("wins"),
            count_distinct(period).alias("periods_won"),
            F.min(period).alias("first_win"),
            F.max(period).alias("last_win"),
        )
    )


def compute_rank_counts(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Count the tied, higher-ranked and total rows for each group and distinct value.

    Ranks, mid-ranks, deciles and medians can all be derived from ``n_equal``, ``n_above`` and
    ``n_total``. Published values have few decimals, so the result usually stays small regardless
    of the input row count.
    """
    counts_df = df.groupBy(*by, measure).agg(count("*").alias("n_equal"))
    order = desc_nulls_last(measure)
    return with_running_total(
        counts_df, "n_equal", by, order, before="n_above", total="n_total"
    )


def build_rank_lookup(
    df: DataFrame, measure: str, by: Sequence[str], output_col: str
) -> Lookup:
    """Build a lookup of ranks per group and value; ties share a rank and leave a gap (1, 2, 2, 4)."""
    rank = (col("n_above") + 1).alias(output_col)
    return Lookup(
        compute_rank_counts(df, measure, by).select(*by, measure, rank), [*by, measure]
    )


def with_rank(
    df: DataFrame, measure: str, by: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add each row's rank in its group, equivalent to ``rank()`` over a descending window."""
    return build_rank_lookup(df, measure, by, output_col).join(df)


def filter_top_fraction(
    df: DataFrame, measure: str, by: Sequence[str], one_in: int
) -> DataFrame:
    """Keep the top ``1 / one_in`` of each group's non-null rows, rounding up and including ties."""
    non_null_df = df.filter(col(measure).isNotNull())
    cutoffs_df = (
        compute_rank_counts(non_null_df, measure, by)
        .filter(col("n_above") * one_in < col("n_total"))
        .groupBy(*by)
        .agg(F.min(measure).alias("_cutoff"))
    )
    with_cutoff_df = lookup_join(non_null_df, cutoffs_df, by, "inner")
    return with_cutoff_df.filter(col(measure) >= col("_cutoff")).drop("_cutoff")


def with_quantile_band(
    df: DataFrame, measure: str, by: Sequence[str], n_bands: int, output_col: str
) -> DataFrame:
    """Add each row's quantile band within its group, from 1 (highest values) to ``n_bands``.

    Unlike ``ntile``, tied rows share a band: the lowest-numbered one any of them would fall in.
    """
    band = expr(f"n_above * {n_bands:d} DIV n_total + 1").alias(output_col)
    bands_df = compute_rank_counts(df, measure, by).select(*by, measure, band)
    return lookup_join(df, bands_df, [*by, measure])


def rank_top_row_per_group(
    df: DataFrame,
    select_by: str,
    ties: Sequence[Column],
    rank_by: str,
    by: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Return each group's top row by ``select_by``, with its ``rank_by`` rank and the group size.

    ``ties`` breaks ties for the top row. The row is selected first and the rows that outrank it
    are counted, which avoids ranking the whole group.
    """
    top_rows_df = get_top_k_per_group(leaders(df, select_by, by), by, ties)
    top_row_lookup = Lookup(
        top_rows_df.select(*by, struct(*df.columns).alias("picked")), by
    )
    n_above = count_if(_outranks(col(rank_by), col("picked")[rank_by]))
    counts_df = (
        top_row_lookup.join(df.select(*by, rank_by), "inner")
        .groupBy(*by)
        .agg((n_above + 1).alias(output_col), count("*").alias("n_rows"))
    )
    return top_row_lookup.join(counts_df).select("picked.*", output_col, "n_rows")


def rank_top_row_overall(
    df: DataFrame,
    select_by: str,
    ties: Sequence[Column],
    rank_by: str,
    output_col: str = "rank",
) -> DataFrame:
    """Rank the whole table's top row as in :func:`rank_top_row_per_group`, in a single lazy plan."""
    top_row_df = df.orderBy(desc_nulls_last(select_by), *ties).limit(1)
    top_row = top_row_df.select(struct(*df.columns)).scalar()
    return (
        df.filter(_outranks(col(rank_by), top_row[rank_by]))
        .agg((count("*") + 1).alias(output_col))
        .withColumn("picked", top_row)
        .filter(col("picked").isNotNull())
        .select("picked.*", output_col)
    )


def _outranks(value: Column, other: Column) -> Column:
    return (value > other) | (value.isNotNull() & other.isNull())
