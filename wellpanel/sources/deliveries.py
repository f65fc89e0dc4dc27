"""Read delivered CSV files as raw numbered lines, before any parsing or validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.streaming import DataStreamReader

from wellpanel.columns import HISTORY, SNAPSHOT
from wellpanel.operators.harmonise import union_sources
from wellpanel.operators.joins import lookup_join
from wellpanel.runtime import checkpoint
from wellpanel.sources.files import (
    BATCH_BYTES,
    create_file_stream_reader,
    to_stream_path,
)

LINES_SCHEMA = "file_id bigint, file_kind string, line_no bigint, line_text string"


def read_lines(spark: SparkSession, snapshot_dir: str, history_dir: str) -> DataFrame:
    """Read all files in both directories as numbered lines; see :func:`number_lines`."""
    return number_lines(_scan_text(spark.read, snapshot_dir, history_dir))


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream numbered lines from Parquet files, each of which holds complete delivered files."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(LINES_SCHEMA)
        .parquet(to_stream_path(spark, path))
    )


def stream_text(
    spark: SparkSession,
    snapshot_dir: str,
    history_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream raw lines from both landing directories as input for :func:`number_lines`."""
    return _scan_text(
        create_file_stream_reader(spark, batch_bytes), snapshot_dir, history_dir
    )


def _scan_text(
    reader: DataFrameReader | DataStreamReader, snapshot_dir: str, history_dir: str
) -> DataFrame:
    """Read lines with their file split metadata from both directories, in batch or as a stream."""
    return union_sources(
        *(
            reader.text(input_dir).select(
                col("_metadata.file_path").alias("file_path"),
                col("_metadata.file_block_start").alias("split_start"),
                lit(file_kind).alias("file_kind"),
                col("value").alias("line_text"),
            )
            for file_kind, input_dir in (
                (SNAPSHOT, snapshot_dir),
                (HISTORY, history_dir),
            )
        )
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``file_id`` (a hash of the file kind and path) and a ``line_no`` to each line.

    A large file is read by many tasks. Each task numbers its own split, and only per-split line
    counts are combined to compute the offsets that convert those numbers to file line numbers.
    """
    split_keys = ["file_id", "split_start"]
    indexed_df = checkpoint(
        lines_df.withColumns(
            {
                "file_id": xxhash64("file_kind", "file_path"),
                "position": monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    n_preceding_lines = F.sum("n_lines").over(cumulative_window) - col("n_lines")
    offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(F.min("position").alias("first_position"), count("*").alias("n_lines"))
        .select(
            *split_keys, (n_preceding_lines + 1 - col("first_position")).alias("shift")
        )
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    joined_df = lookup_join(indexed_df, offsets_df, split_keys)
    return joined_df.select("file_id", "file_kind", line_no, "line_text", "file_path")
