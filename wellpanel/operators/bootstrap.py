"""Bootstrap confidence intervals for the change in a mean."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, try_divide, when, xxhash64

from wellpanel.functions.arithmetic import percent_change
from wellpanel.operators.series import drop_null_rows

_VALUES_PER_BATCH = 1024
# Truncate the Poisson distribution at this many standard deviations; the tails are negligible.
_POISSON_TAIL_CUTOFF = 16


def bootstrap_mean_change(
    base_df: DataFrame,
    target_df: DataFrame,
    measure: str,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the percent change in the mean and its percentile confidence interval.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each row gets a Poisson(1) weight, so a
    value shared by ``n`` rows gets a Poisson(``n``) weight. Draws are hashed from the seed, side,
    value and resample, so a seed gives the same interval regardless of row order or partitioning.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Axes: side, statistic (count or total), sample. Sample 0 is the original data.
        sums = np.zeros((2, 2, 1 + n_resamples))
        for batch in batches:
            for offset in range(0, len(batch), _VALUES_PER_BATCH):
                chunk = batch[offset : offset + _VALUES_PER_BATCH]
                sides, values, counts, seeds = (
                    column.to_numpy() for column in chunk.columns
                )
                weights = np.column_stack(
                    [counts, _sample_poisson(counts, seeds, n_resamples)]
                )
                side_mask = np.eye(2)[:, sides]
                sums += np.stack(
                    [side_mask @ weights, side_mask * values @ weights], axis=1
                )
        column_names = ["sample", "base_n", "base_total", "target_n", "target_total"]
        yield pa.record_batch(
            [np.arange(1 + n_resamples), *sums.reshape(4, -1)], column_names
        )

    combined_df = base_df.select(lit(0).alias("side"), measure).union(
        target_df.select(lit(1), measure)
    )
    means = (
        try_divide(F.sum(f"{prefix}_total"), F.sum(f"{prefix}_n"))
        for prefix in ("base", "target")
    )
    change = col("change")
    is_original = col("sample") == 0
    tail_prob = (1 - confidence) / 2
    ci_bounds = when(col("pct_change").isNotNull(), col("ends"))
    return (
        drop_null_rows(combined_df, measure)
        .groupBy("side", col(measure).cast("double").alias("value"))
        .count()
        .withColumn("seed", xxhash64(lit(seed), "side", "value"))
        .mapInArrow(
            resample,
            "sample long, base_n double, base_total double, target_n double, target_total double",
        )
        .groupBy("sample")
        .agg(percent_change(*means).alias("change"))
        .agg(
            F.max(when(is_original, change)).alias("pct_change"),
            percentile(when(~is_original, change), [tail_prob, 1 - tail_prob]).alias(
                "ends"
            ),
        )
        .select(
            "pct_change", ci_bounds[0].alias("ci_low"), ci_bounds[1].alias("ci_high")
        )
    )


def _sample_poisson(means: np.ndarray, seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Draw ``n_draws`` Poisson samples for each integer mean, deterministically from its seed."""
    keys = seeds.astype(np.uint64)[:, None] + hash_array(np.arange(n_draws))
    uniforms = hash_array(keys.ravel()).reshape(keys.shape) / 2.0**64
    draws = np.empty(uniforms.shape)
    for mean in np.unique(means).tolist():
        half_width = math.ceil(_POISSON_TAIL_CUTOFF * math.sqrt(mean))
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
        draws[means == mean] = support[
            np.searchsorted(cdf / cdf[-1], uniforms[means == mean])
        ]
    return draws
