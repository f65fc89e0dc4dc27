"""Tests for shared scratch paths, checkpointing, caching and other runtime helpers."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from wellpanel import runtime


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (runtime.make_scratch_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/wellpanel/job-") and first != second
    assert set(session.sparkContext.folders) == {"hdfs:///shared/"}


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(fake_cluster_session({}))


@pytest.mark.parametrize(
    ("text", "n_bytes"), [("-1", -1), ("512b", 512), ("64MB", 64 * 2**20)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, text, n_bytes):
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert runtime.get_broadcast_threshold(spark) == n_bytes


def test_checkpoint_is_independent_of_source_and_executor_storage(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    checkpointed, n_rows = runtime.checkpoint_with_count(
        spark.read.parquet(str(tmp_path / "source"))
    )
    spark.range(0).write.mode("overwrite").parquet(str(tmp_path / "source"))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert checkpointed.count() == n_rows == 10


def test_nested_cached_blocks_unpersist_only_on_outer_exit(spark):
    df = spark.range(3)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_map_concurrently_propagates_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "report")
    try:
        owners = runtime.map_concurrently(
            spark, context.getLocalProperty, ["owner"] * 2
        )
        assert owners == ["report"] * 2
    finally:
        context.setLocalProperty("owner", None)
