"""Stateful transformations for the revision feed, which has unordered, at-least-once delivery.

No watermark is set, because revisions must be processed however late they arrive. Both
transformations are aggregations: unlike streaming ``dropDuplicates``, they partially aggregate
before the shuffle, so a hot key does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from wellpanel.operators.revisions import KEY_COLUMNS, has_key, latest_revision_agg


def deduplicate_revisions(revisions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit ``revision_id`` and ``columns`` once per revision, in the batch it first arrives in."""
    return (
        _with_batch_time(revisions_df)
        .groupBy("revision_id", *columns)
        .agg(_is_new())
        .filter("is_new")
        .drop("is_new")
    )


def track_winning_revisions(revisions_df: DataFrame) -> DataFrame:
    """For each key in a batch, emit its latest revision across all batches so far.

    Revisions with an incomplete key are emitted individually, with ``is_new`` true on first
    arrival.
    """
    keyless_id = when(~has_key(), col("revision_id")).alias("keyless_id")
    return (
        _with_batch_time(revisions_df)
        .groupBy(*KEY_COLUMNS, keyless_id)
        .agg(latest_revision_agg().alias("last"), _is_new())
        .select(*KEY_COLUMNS, "last.*", "is_new")
    )


def _with_batch_time(df: DataFrame) -> DataFrame:
    # On a stream this is the batch's checkpointed start time, so a replay gets the same timestamp.
    return df.withColumn("batch_time", current_timestamp())


def _is_new() -> Column:
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")
