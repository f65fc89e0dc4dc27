"""Data profiling: summary statistics, value counts and duplicate keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dense_rank,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField

from wellpanel.functions.text import quoted
from wellpanel.operators.harmonise import union_sources, union_labelled_sources
from wellpanel.operators.skew import split_hot_keys

_NUMERIC_AGGREGATES = {
    "mean": "avg",
    "stddev": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}
_STRING_AGGREGATES = {"min_text": "min", "max_text": "max"}
_FLAGGED_COLUMN = "_flagged"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, reading each column once.

    Unlike ``DataFrame.describe``, the results are typed. Every column gets its non-null count
    ``n``. Numeric columns also get their mean, sample standard deviation, minimum and maximum;
    string columns get their minimum and maximum by code point.
    """
    # Aggregate strings separately, as they would disable code generation for the numeric columns.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in df.schema if field not in string_fields]
    summaries = [
        array(*map(_summarise_column, fields))
        for fields in (string_fields, other_fields)
        if fields
    ]
    return union_sources(
        *(df.agg(summary.alias("part")).select(inline("part")) for summary in summaries)
    )


def profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`profile_columns` on each table and union the results, labelled by ``source``."""
    return union_labelled_sources(
        {label: profile_columns(df) for label, df in sources.items()}
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], flagged: Column
) -> DataFrame:
    """Find keys with more than one row and report whether those rows conflict.

    ``n_versions`` counts the distinct combinations of ``measures``, ``n_flagged`` counts the rows
    that satisfy ``flagged``, and ``lowest`` and ``highest`` give the range of the first measure.

    Most keys have a single row, so partial aggregation would not reduce the shuffle. Regular keys
    take one shuffle and one sort; only hot keys too large for a task use two-stage aggregation.
    """
    regular_df, hot_df = split_hot_keys(
        df.select(*keys, *measures, flagged.alias(_FLAGGED_COLUMN)), keys
    )
    duplicates_df = _find_duplicates_by_sorting(regular_df, keys, measures)
    return (
        duplicates_df
        if hot_df is None
        else union_sources(
            duplicates_df, _find_duplicates_by_grouping(hot_df, keys, measures)
        )
    )


def _find_duplicates_by_sorting(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Find duplicate keys using a window ordered by the measures.

    The dense rank of a key's last row is its number of versions.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(*measures)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = col(measures[0])
    if isinstance(df.schema[measures[0]].dataType, DoubleType):
        # Normalise -0.0 to 0.0 to match groupBy.
        value += 0.0
    return (
        df.withColumn("n_rows", count("*").over(full_window))
        .filter(col("n_rows") > 1)
        .select(
            *keys,
            "n_rows",
            count_if(_FLAGGED_COLUMN).over(full_window).alias("n_flagged"),
            dense_rank().over(ordered_window).cast("bigint").alias("n_versions"),
            F.min(value).over(full_window).alias("lowest"),
            F.max(value).over(full_window).alias("highest"),
            row_number().over(ordered_window).alias("_row_no"),
        )
        .filter(col("_row_no") == col("n_rows"))
        .drop("_row_no")
    )


def _find_duplicates_by_grouping(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Find duplicate keys using two-stage aggregation.

    Identical rows are combined map-side, and a key's versions are distributed across all tasks.
    """
    return (
        df.groupBy(*keys, *measures)
        .agg(count("*").alias("n_rows"), count_if(_FLAGGED_COLUMN).alias("n_flagged"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_flagged").alias("n_flagged"),
            count("*").alias("n_versions"),
            F.min(measures[0]).alias("lowest"),
            F.max(measures[0]).alias("highest"),
        )
        .filter(col("n_rows") > 1)
    )


def _summarise_column(field: StructField) -> Column:
    column = quoted(field.name)

    def build_aggregates(
        aggregates: Mapping[str, str], sql_type: str, supported_type: type
    ) -> Iterator[str]:
        is_supported = isinstance(field.dataType, supported_type)
        for name, aggregate in aggregates.items():
            expr = (
                f"{aggregate}({sql_type}({column}))"
                if is_supported
                else f"{sql_type}(NULL)"
            )
            yield f"{expr} AS {name}"

    agg_exprs = [
        f"count({column}) AS n",
        *build_aggregates(_NUMERIC_AGGREGATES, "double", NumericType),
        *build_aggregates(_STRING_AGGREGATES, "string", StringType),
    ]
    return struct(lit(field.name).alias("column_name"), *map(F.expr, agg_exprs))
