"""Batch and streaming readers for the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpanel.sources.files import (
    BATCH_BYTES,
    create_file_stream_reader,
    to_stream_path,
)

FEED_SCHEMA = """
    revision_id bigint, country_name string, year bigint, change_type string,
    life_ladder double, log_gdp_per_capita double, healthy_life_expectancy_at_birth double,
    issued_at timestamp_ntz, received_at timestamp_ntz, note string
"""

# A history row plus the ID of the revision that produced it, if any.
REVISED_SCHEMA = """
    country_name string, year bigint, life_ladder double, log_gdp_per_capita double,
    healthy_life_expectancy_at_birth double, revision_id bigint
"""


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all revisions from a Parquet file or directory."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream revisions from ``path``, processing each new file once."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(FEED_SCHEMA)
        .parquet(to_stream_path(spark, path))
    )
