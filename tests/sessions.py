"""Configuration and inspection helpers for the shared test SparkSession."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wellpanel.runtime import TASK_ROWS_SETTING

# Simulate large inputs: disable automatic broadcast joins and lower the per-task row threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TASK_ROWS_SETTING: "40",
}

# Write a plain-text event log, excluding the large events that ``work_done`` does not need.
EVENT_LOG_SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        f"SparkListener{event}"
        for event in (
            *("SQLExecutionStart", "SQLAdaptiveExecutionUpdate", "JobStart"),
            *("StageSubmitted", "TaskStart", "TaskEnd"),
        )
    ),
}


@dataclass
class ExecutionMetrics:
    n_jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for all Spark jobs in the block, including those upstream of a checkpoint."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = ExecutionMetrics()
    listener_bus.waitUntilEmpty()
    with log_path.open() as log_file:
        log_file.seek(0, io.SEEK_END)
        yield metrics
        listener_bus.waitUntilEmpty()
        for event in map(json.loads, log_file):
            metrics.n_jobs += event["Event"] == "SparkListenerJobEnd"
            if event["Event"] == "SparkListenerStageCompleted":
                totals = {
                    acc["Name"]: acc["Value"]
                    for acc in event["Stage Info"]["Accumulables"]
                }
                metrics.rows_read += totals.get("internal.metrics.input.recordsRead", 0)
                metrics.rows_shuffled += totals.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def is_cache_empty(spark: SparkSession) -> bool:
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()
