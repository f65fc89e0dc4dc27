"""Save model output together with its quality metrics."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from wellpanel.runtime import make_scratch_path
from wellpanel.sources.parquet import save

_log = logging.getLogger(__name__)


def save_with_quality_metrics(
    result_df: DataFrame,
    output_root: str | None,
    name: str,
    *metric_only_columns: str,
    **metrics: Column,
) -> DataFrame:
    """Save ``result_df`` as ``name`` and its ``metrics`` as ``<name>_quality``.

    Metrics are computed in the same pass as the write and stored as ``(metric, value)`` rows.
    ``metric_only_columns`` are available to the metrics but dropped from the saved output.
    """
    spark = result_df.sparkSession
    observation = Observation()
    output_root = output_root or make_scratch_path(spark, "models")
    metrics = {"n_rows": count("*"), **metrics}
    metric_exprs = [
        metric.cast("double").alias(label) for label, metric in metrics.items()
    ]
    saved_df = save(
        result_df.observe(observation, *metric_exprs).drop(*metric_only_columns),
        output_root,
        name,
    )
    metric_values = observation.get
    metrics_table = pa.table(
        {"metric": list(metric_values), "value": list(metric_values.values())}
    )
    save(
        spark.createDataFrame(metrics_table).coalesce(1), output_root, f"{name}_quality"
    )
    _log.info("Quality of %s: %s", name, metric_values)
    return saved_df
