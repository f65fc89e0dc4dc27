"""Data skew handling: hot key detection and range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, spark_partition_id, xxhash64

from wellpanel.runtime import checkpoint, get_shuffle_partitions, get_max_task_rows

SLICE_COLUMN = "_slice"

# A key must exceed a quarter of an average shuffle partition to be considered hot.
_SHARES_PER_PARTITION = 4
# Rows sampled per task's worth of input, enough to estimate a hot key's size to about 5%.
_SAMPLES_PER_TASK = 400


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key that has too many rows for one task.

    The list is bounded to a few entries per shuffle partition, regardless of the data. Sampling is
    safe because it affects only how rows are distributed across tasks, never query results.
    """
    spark = df.sparkSession
    max_hot_keys = _SHARES_PER_PARTITION * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / get_max_task_rows(spark))
    top_key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .agg(count("*").alias("n_rows"))
        .orderBy(desc("n_rows"))
        .take(max_hot_keys + 1)
    )
    estimated_counts = {row.key_hash: row.n_rows / fraction for row in top_key_counts}
    threshold = max(
        get_max_task_rows(spark), estimated_counts.pop(None, 0) / max_hot_keys
    )
    return [
        key_hash for key_hash, n_rows in estimated_counts.items() if n_rows > threshold
    ]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot and hot key rows; the latter is None if there are no hot keys."""
    hot_key_hashes = find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return df, None
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return df.filter(~is_hot), df.filter(is_hot)


def with_range_slices(
    df: DataFrame,
    order: Sequence[Column | str],
    n_slices: int,
    output_col: str = SLICE_COLUMN,
) -> DataFrame:
    """Range-partition by ``order`` into ``n_slices`` balanced slices, with 0-based IDs in ``output_col``.

    Spark resamples the range bounds each time a plan runs, so the result is checkpointed to keep
    the slices stable for downstream use.
    """
    partitioned_df = df.repartitionByRange(n_slices, *order)
    return checkpoint(partitioned_df.withColumn(output_col, spark_partition_id()))
