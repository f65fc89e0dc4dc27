"""Base classes for streaming jobs with an output root, a checkpoint and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wellpanel.runtime import checkpoint_with_count, settings, get_max_task_rows
from wellpanel.sources.files import child_path
from wellpanel.sources.stores import BatchStore

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"

# State has an entry for every key ever seen, so use RocksDB to keep it on disk and off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains tables under ``root``.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. All table
    writes are keyed by batch ID, so the replay neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, where Spark manages state."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the job
        processes all available input and then stops.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", child_path(self.root, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._take_batch)
        )
        conf = stream_df.sparkSession.conf
        state_store_conf = {
            key: conf.get(key, None) or default
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        with settings(stream_df.sparkSession, state_store_conf):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)

    def _table(self, name: str, schema: str, *partition_by: str) -> BatchStore:
        return BatchStore(
            self.spark, child_path(self.root, name), schema, partition_by=partition_by
        )


class StatefulJob(StreamJob):
    """A job with a stateful :meth:`prepare`. Batches are checkpointed so each is computed once."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        checkpointed_df, n_rows = checkpoint_with_count(batch_df)
        # Spark disables AQE because the state store needs many fixed partitions. The remaining
        # work is batch processing, so coalesce and restore AQE to minimise tasks and output files.
        n_partitions = n_rows // get_max_task_rows(self.spark) + 1
        with settings(
            batch_df.sparkSession,
            {_AQE_ENABLED_SETTING: self.spark.conf.get(_AQE_ENABLED_SETTING)},
        ):
            self.store(checkpointed_df.coalesce(n_partitions), batch_id)
