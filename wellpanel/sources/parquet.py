"""Parquet sinks. Each overwrites its target directory and returns the saved table, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wellpanel.functions.text import quoted
from wellpanel.runtime import checkpoint
from wellpanel.sources.files import child_path, exists, list_folder, rename

_STAGING_PREFIX = ".incoming-"
_BACKUP_PREFIX = ".replaced-"


def save(df: DataFrame, root: str, name: str) -> DataFrame:
    """Save ``df`` unpartitioned to ``root/name``, leaving sibling directories untouched."""
    path = child_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return _read_with_same_schema(df, path)


def spread(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` round-robin into ``n_partitions``, by default one per core."""
    return df.repartition(
        n_partitions or df.sparkSession.sparkContext.defaultParallelism
    )


def save_balanced(df: DataFrame, root: str, name: str, n_files: int) -> DataFrame:
    """Save ``df`` as ``n_files`` files, each with at most twice the mean row count.

    Rows are distributed round-robin, so key skew has no effect.
    """
    # Each input partition may add one extra row to an output file, so coalesce small tables until
    # the partition count does not exceed the number of rows per file.
    max_input_partitions = max(1, df.count() // n_files)
    if df.rdd.getNumPartitions() > max_input_partitions:
        df = checkpoint(df.coalesce(max_input_partitions))
    path = child_path(root, name)
    spread(df, n_files).write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(
        path
    )
    return _read_with_same_schema(df, path)


def save_partitioned(df: DataFrame, root: str, name: str, *columns: str) -> DataFrame:
    """Save ``df`` partitioned by ``columns``.

    Each task writes one file per partition value it holds. If there are many, rebalance first.
    """
    path = child_path(root, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*columns).parquet(path)
    return _read_with_same_schema(df, path)


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Like :func:`save`, but keep existing data readable if the write fails or is interrupted.

    Data is written to a hidden staging directory, which replaces the target once complete. The
    old data stays in a hidden ``.replaced-*`` backup for a retention job to delete. If the swap
    fails midway, the backup is restored immediately. If the process dies mid-swap, it is restored
    by the next call for ``root`` or by :func:`recover`. Only one process may publish under a root
    at a time.
    """
    spark = df.sparkSession
    path = child_path(root, name)
    load_id = f"{name}-{uuid.uuid4().hex}"
    recover(spark, root)
    staging_path = child_path(root, _STAGING_PREFIX + load_id)
    df.write.parquet(staging_path)
    try:
        if exists(spark, path):
            rename(spark, path, child_path(root, _BACKUP_PREFIX + load_id))
        rename(spark, staging_path, path)
    except BaseException:
        recover(spark, root)
        raise
    return _read_with_same_schema(df, path)


def recover(spark: SparkSession, root: str) -> list[str]:
    """Roll back interrupted :func:`publish` swaps and return the restored directory names."""
    entries = set(list_folder(spark, root))
    restored = []
    for backup_name in sorted(
        entry for entry in entries if entry.startswith(_BACKUP_PREFIX)
    ):
        load_id = backup_name.removeprefix(_BACKUP_PREFIX)
        name = load_id.rpartition("-")[0]
        if _STAGING_PREFIX + load_id in entries and name not in entries:
            rename(spark, child_path(root, backup_name), child_path(root, name))
            entries.add(name)
            restored.append(name)
    return restored


def replace_partition(
    df: DataFrame, root: str, name: str, column: str, value: int
) -> DataFrame:
    """Overwrite partition ``column=value`` with the matching rows of ``df`` using :func:`publish`.

    No other partition is read or written. Unlike a dynamic partition overwrite, this also empties
    the partition when no rows match.
    """
    path = child_path(root, name)
    partition_df = df.filter(df[column] == value).drop(column)
    publish(partition_df.hint("rebalance"), path, f"{column}={value:d}")
    return _read_with_same_schema(df, path)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
