"""Exponential smoothing forecasts, with the decay factor selected by backtesting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, lit, nullif

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.operators.series import aggregate_per_period
from wellpanel.runtime import checkpoint_with_metrics

# Candidate decay factors: the fraction of an observation's weight retained per period.
DECAYS = (0.1, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def forecast_with_smoothing(
    df: DataFrame,
    measure: str,
    decays: Sequence[float] = DECAYS,
    entity: str = COUNTRY,
    period: str = YEAR,
) -> DataFrame:
    """Return each entity's ``last_value`` and an exponentially smoothed ``forecast``.

    The forecast is a weighted average of the entity's period means. It uses the decay with the
    lowest mean absolute error, across all entities, when predicting the last value from the
    earlier ones. All decays are evaluated in a single pass.
    """
    age = F.max(period).over(Window.partitionBy(entity)) - col(period)
    weights = {
        f"weight_{i}": exp(col("age") * math.log(decay))
        for i, decay in enumerate(decays)
    }
    # The last value's age is set to null, so the weighted sums cover only earlier values.
    sums_df = (
        aggregate_per_period(df, measure, avg, entity, period)
        .select(entity, col(measure).alias("value"), age.alias("age"))
        .withColumn("age", nullif(col("age"), lit(0)))
        .withColumns(weights)
        .groupBy(entity)
        .agg(
            expr("max(value) FILTER (WHERE age IS NULL) AS last_value"),
            *(expr(f"sum({weight}) AS {weight}") for weight in weights),
            *(expr(f"sum({weight} * value) AS {weight}_total") for weight in weights),
        )
    )
    mae_exprs = {
        weight: expr(f"avg(abs(try_divide({weight}_total, {weight}) - last_value))")
        for weight in weights
    }
    sums_df, backtest_mae = checkpoint_with_metrics(sums_df, **mae_exprs)
    best_weight = min(weights, key=lambda weight: backtest_mae[weight] or 0.0)
    forecast = expr(
        f"coalesce(({best_weight}_total + last_value) / ({best_weight} + 1), last_value)"
    )
    return sums_df.select(entity, "last_value", forecast.alias("forecast"))
