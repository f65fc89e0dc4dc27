"""Link series that end under one name and continue under another, using only their values.

Endpoint pairs are scored as in probabilistic record linkage (Fellegi and Sunter, 1969). Each measure
adds the log odds that a difference this small comes from one series rather than two unrelated ones.
The noise scale and typical drift are estimated from all series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wellpanel.columns import COUNTRY, YEAR
from wellpanel.models.linkage import find_candidate_matches
from wellpanel.operators.ranking import get_top_k_per_group
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.statistics import compute_coarse_quantiles
from wellpanel.runtime import checkpoint

# Each endpoint value is the median over this many periods.
_END_PERIODS = 3
_QUARTILES = (0.25, 0.5, 0.75)
_IQR_IN_STDDEVS = 1.349


def get_series_endpoints(
    df: DataFrame,
    measures: Sequence[str],
    entity_col: str = COUNTRY,
    period_col: str = YEAR,
) -> DataFrame:
    """Return the ``first`` and ``last`` periods and the ``start`` and ``end`` values per ``name``.

    Values are detrended by the median drift and scaled by the typical period-over-period noise.
    """
    mean_cols = [f"mean_{n}" for n in range(len(measures))]
    series = checkpoint(
        drop_null_rows(df, entity_col, period_col)
        .groupBy(col(entity_col).alias("name"), col(period_col).alias("period"))
        .agg(
            *(
                avg(measure).alias(mean_col)
                for measure, mean_col in zip(measures, mean_cols)
            )
        )
        # Collect after the shuffle; each list has one entry per period, regardless of row count.
        .repartition("name")
        .groupBy("name")
        .agg(sort_array(collect_list(struct("period", *mean_cols))).alias("periods"))
    )
    periods = col("periods")
    current = col("now")
    previous = col("then")
    next_periods = F.slice(periods, 2, array_size(periods))
    deltas = (
        series.select(inline(arrays_zip(periods, next_periods)).alias("then", "now"))
        .filter(current["period"] == previous["period"] + 1)
        .select(
            array(
                *(current[mean_col] - previous[mean_col] for mean_col in mean_cols)
            ).alias("steps")
        )
    )
    drifts, noise_scales = _compute_robust_stats(deltas, "steps", len(measures))

    def compute_endpoint(entries: list[Column]) -> Column:
        def normalise(
            entry: Column, mean_col: str, drift: float, noise_scale: float
        ) -> Column:
            in_window = F.abs(entry["period"] - entries[0]["period"]) < _END_PERIODS
            return when(
                in_window, (entry[mean_col] - drift * entry["period"]) / noise_scale
            )

        measure_stats = zip(mean_cols, drifts, noise_scales)
        return array(
            *(
                _row_median([normalise(entry, *stats) for entry in entries])
                for stats in measure_stats
            )
        )

    earliest = [try_element_at(periods, lit(1 + n)) for n in range(_END_PERIODS)]
    latest = [try_element_at(periods, lit(-1 - n)) for n in range(_END_PERIODS)]
    period_bounds = {"first": earliest[0]["period"], "last": latest[0]["period"]}
    endpoints = series.withColumns(
        {
            **period_bounds,
            "start": compute_endpoint(earliest),
            "end": compute_endpoint(latest),
        }
    )
    return checkpoint(endpoints.drop("periods"))


def find_continuations(
    endpoints: DataFrame, n_measures: int, max_gap: int, before: int
) -> DataFrame:
    """Return pairs of an ``old_name`` and the ``new_name`` that continues it from period ``since``.

    ``endpoints`` comes from :func:`get_series_endpoints`. The old series must end earlier than
    ``before``. The new one must start 1 to ``max_gap`` periods later, with match odds far above the
    number of series starting in that period. Matches are one-to-one; ties go to the first name.

    Equivalent to scoring every pair in the time window; see :mod:`wellpanel.models.linkage`.
    """
    _, stddevs = _compute_robust_stats(endpoints, "start", n_measures)
    weights = {f"axis_{n}": math.log(2 * stddev) for n, stddev in enumerate(stddevs)}

    def select_points(values_col: str, since: Column) -> DataFrame:
        axes = (col(values_col)[n].alias(axis) for n, axis in enumerate(weights))
        return endpoints.select("name", since.alias("since"), *axes)

    last = col("last")
    candidate_start = explode(when(last < before, sequence(last + 1, last + max_gap)))
    candidates = find_candidate_matches(
        select_points("end", candidate_start),
        select_points("start", col("first")),
        weights,
    )
    score_desc = col("surety").desc()
    best_per_old_name = get_top_k_per_group(
        checkpoint(candidates), ["old_name"], [score_desc, "new_name"]
    )
    matches = get_top_k_per_group(
        best_per_old_name, ["new_name"], [score_desc, "old_name"]
    )
    return matches.select("old_name", "new_name", "since")


def _row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of ``values``, ignoring nulls."""
    sorted_values = sort_array(array(*values), asc=False)
    n_non_null = sum(value.isNotNull().cast("int") for value in values)
    upper, lower = (
        get(sorted_values, shiftright(n, 1)) for n in (n_non_null - 1, n_non_null)
    )
    return upper / 2 + lower / 2


def _compute_robust_stats(
    df: DataFrame, array_col: str, width: int
) -> tuple[list[float], list[float]]:
    """Return the median and IQR-based standard deviation for each position of an array column."""
    medians, stddevs = [0.0] * width, [1.0] * width
    for position, (q1, median, q3) in compute_coarse_quantiles(
        df, col(array_col), _QUARTILES
    ).items():
        medians[position], stddevs[position] = (
            median,
            (q3 - q1) / _IQR_IN_STDDEVS or 1.0,
        )
    return medians, stddevs
