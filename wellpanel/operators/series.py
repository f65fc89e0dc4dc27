"""Per-entity time series operators over integer periods.

Rows are aggregated to one per entity and period before any window is applied, so even a skewed
entity with a third of all rows contributes at most one row per period to a window.
:func:`compute_rolling_means` saves a shuffle by pre-aggregating only the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.functions.arithmetic import percent_change, is_non_constant
from wellpanel.operators.skew import split_hot_keys

_FLAT_SLOPE_TOLERANCE = 1e-9


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def aggregate_per_period(
    df: DataFrame,
    measure: str,
    agg_func: Callable[[str], Column] = F.max,
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Aggregate the non-null values per entity and period, using the maximum by default."""
    return (
        drop_null_rows(df, entity, period, measure)
        .groupBy(entity, period)
        .agg(agg_func(measure).alias(measure))
    )


def aggregate_per_entity(
    df: DataFrame,
    measures: Iterable[str],
    agg_func: Callable[[str], Column] = avg,
    entity: str = COUNTRY,
) -> DataFrame:
    """Aggregate each measure per non-null entity, using the mean by default."""
    aggregates = [agg_func(measure).alias(measure) for measure in measures]
    return drop_null_rows(df, entity).groupBy(entity).agg(*aggregates)


def compute_coverage(
    df: DataFrame, measure: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Compute each non-null entity's range of periods with a value, and the gaps within it."""
    periods = col("known")
    first = array_min(periods)
    last = array_max(periods)
    n_periods = size(periods).cast("bigint")
    gaps = transform(periods, lambda current, i: current - get(periods, i - 1) - 1)
    period_with_value = when(col(measure).isNotNull(), col(period))
    return (
        drop_null_rows(df, entity)
        .groupBy(entity)
        .agg(sort_array(collect_set(period_with_value)).alias("known"))
        .select(
            entity,
            first.alias(f"first_{period}"),
            last.alias(f"last_{period}"),
            n_periods.alias(f"{period}s_scored"),
            coalesce(last - first + 1 - n_periods, lit(0)).alias(f"{period}s_missing"),
            coalesce(array_max(gaps), lit(0)).alias("longest_gap"),
        )
    )


def compute_changes_since_previous(
    df: DataFrame, measure: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Return each value with the entity's previous value, even across gaps, and the percent change."""
    entity_window = Window.partitionBy(entity).orderBy(period)
    previous_value = lag(measure).over(entity_window)
    return aggregate_per_period(df, measure, F.max, entity, period).withColumns(
        {
            f"previous_{period}": lag(period).over(entity_window),
            "previous_value": previous_value,
            "pct_change": percent_change(previous_value, col(measure)),
        }
    )


def compute_rolling_means(
    df: DataFrame,
    measure: str,
    window_size: int,
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Compute each entity's rolling mean and row count over the last ``window_size`` periods.

    Most periods have a single row, so pre-aggregating would not reduce the shuffle. For non-hot
    keys, the per-period and rolling sums share one shuffle and one sort.
    """
    entity_window = Window.partitionBy(entity).orderBy(period)
    period_window = entity_window.rangeBetween(0, 0)
    rolling_window = entity_window.rangeBetween(1 - window_size, 0)
    aggregates = {
        "total": F.sum(measure),
        "n_values": count(measure),
        "n_rows": count("*"),
    }
    mean = try_divide(
        F.sum("total").over(rolling_window), F.sum("n_values").over(rolling_window)
    )

    def apply_rolling_window(period_sums_df: DataFrame) -> DataFrame:
        return period_sums_df.select(
            entity,
            period,
            mean.alias(f"avg_{measure}"),
            F.sum("n_rows").over(rolling_window).alias("num_registers"),
        )

    non_hot_df, hot_df = split_hot_keys(drop_null_rows(df, entity, period), [entity])
    non_hot_sums_df = non_hot_df.select(
        entity,
        period,
        *(
            aggregate.over(period_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
        lag(period).over(entity_window).eqNullSafe(col(period)).alias("is_repeat"),
    ).filter(~col("is_repeat"))
    if hot_df is None:
        return apply_rolling_window(non_hot_sums_df)

    hot_sums_df = hot_df.groupBy(entity, period).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    # Applying the window after the union would shuffle the non-hot keys again.
    return apply_rolling_window(non_hot_sums_df).unionByName(
        apply_rolling_window(hot_sums_df)
    )


def interpolate(
    df: DataFrame, measure: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Linearly interpolate the gaps within each series and flag the new rows with ``is_filled``."""
    entity_window = Window.partitionBy(entity).orderBy(period)
    start = col(period)
    value = col(measure)
    step = col("step")
    interpolated = value + (col("next_value") - value) * step / col("n_steps")
    return (
        aggregate_per_period(df, measure, F.max, entity, period)
        .withColumns(
            {
                "n_steps": coalesce(lead(period).over(entity_window) - start, lit(1)),
                "next_value": lead(measure).over(entity_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), col("n_steps") - 1)))
        .select(
            entity,
            (start + step).alias(period),
            when(step > 0, interpolated).otherwise(value).alias(measure),
            (step > 0).alias("is_filled"),
        )
    )


def get_latest_values(
    df: DataFrame,
    period_aliases: Mapping[str, str],
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Return each entity's latest non-null value per measure, breaking ties by the highest value.

    ``period_aliases`` maps each measure to the output column for that value's period.
    """
    aggregates, columns = [], []
    for measure, period_alias in period_aliases.items():
        observation = when(col(measure).isNotNull(), struct(period, measure))
        aggregates.append(F.max(observation).alias(measure))
        latest = col(measure)
        columns += [latest[measure].alias(measure), latest[period].alias(period_alias)]
    return (
        drop_null_rows(df, entity, period)
        .groupBy(entity)
        .agg(*aggregates)
        .select(entity, *columns)
    )


def pivot_period_means(
    df: DataFrame,
    measure: str,
    periods: Iterable[int],
    prefix: str,
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Pivot to one row per non-null entity and one column of means per period.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    row_period, value = col(period), col(measure)
    aggregates = [
        avg(when(row_period == target, value)).alias(f"{prefix}{target}")
        for target in periods
    ]
    return drop_null_rows(df, entity).groupBy(entity).agg(*aggregates)


def find_consecutive_runs(
    df: DataFrame, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Find all maximal runs of consecutive periods. Expects one row per entity and period."""
    run_id = col(period) - row_number().over(Window.partitionBy(entity).orderBy(period))
    return (
        df.select(entity, period, run_id.alias("run"))
        .groupBy(entity, "run")
        .agg(
            F.min(period).alias(f"first_{period}"),
            F.max(period).alias(f"last_{period}"),
            count("*").alias(f"n_{period}s"),
        )
        .drop("run")
    )


def count_transitions(
    df: DataFrame, state: str, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Count state transitions between consecutive periods.

    ``df`` must have one row per entity and period. ``share`` is a pair's fraction of all
    transitions from its source state, including self-transitions.
    """
    from_col, to_col = f"from_{state}", f"to_{state}"
    entity_window = Window.partitionBy(entity).orderBy(period)
    is_consecutive = lag(period).over(entity_window) == col(period) - 1
    previous_state = when(is_consecutive, lag(state).over(entity_window))
    return (
        drop_null_rows(
            df.select(previous_state.alias(from_col), col(state).alias(to_col)),
            from_col,
        )
        .groupBy(from_col, to_col)
        .agg(count("*").alias("n_moves"))
        .withColumn(
            "share",
            col("n_moves") / F.sum("n_moves").over(Window.partitionBy(from_col)),
        )
    )


def fit_trend_lines(
    df: DataFrame, measure: str, at: int, entity: str = COUNTRY, period: str = YEAR
) -> DataFrame:
    """Fit a least-squares line to all rows of each entity; return its slope and value at ``at``.

    Both are null for an entity with a single period.
    """
    offset, slope = col(period) - at, col("slope")
    return (
        drop_null_rows(df, entity, period, measure)
        .groupBy(entity)
        .agg(
            count("*").alias("n_rows"),
            when(is_non_constant(period), regr_slope(measure, offset)).alias("slope"),
            when(is_non_constant(period), regr_intercept(measure, offset)).alias(
                f"fitted_{at}"
            ),
        )
        .withColumn(
            "slope", when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(slope)
        )
    )


def detect_level_shifts(
    df: DataFrame,
    measure: str,
    min_segment_length: int,
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Find the change point that best splits each series of period means into two constant levels.

    Minimising the within-segment error is equivalent to maximising the between-segment variance,
    which running sums give for every split at once. Series too short to split are omitted.
    """
    entity_window = Window.partitionBy(entity)
    preceding_window = entity_window.orderBy(period).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = col("n_before")
    n_after = col("n") - col("n_before")
    mean_before = try_divide("sum_before", n_before)
    mean_after = try_divide(col("total") - col("sum_before"), n_after)
    split = struct(
        (-n_before * n_after * F.pow(mean_after - mean_before, 2)).alias("cost"),
        col("n").alias(f"n_{period}s"),
        col(period).alias(f"shift_{period}"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
    )
    return (
        aggregate_per_period(df, measure, avg, entity, period)
        .withColumns(
            {
                "n_before": count("*").over(preceding_window),
                "sum_before": F.sum(measure).over(preceding_window),
                "n": count("*").over(entity_window),
                "total": F.sum(measure).over(entity_window),
            }
        )
        .filter((n_before >= min_segment_length) & (n_after >= min_segment_length))
        .groupBy(entity)
        .agg(F.min(split).alias("best"))
        .select(entity, "best.*")
        .drop("cost")
    )
