"""Parquet tables with idempotent writes keyed by batch ID.

Each batch is written to its own subfolder and is committed once Spark writes its ``_SUCCESS``
marker. If a job fails mid-write, the previous state remains readable and the replay overwrites
the partial output. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from wellpanel.operators.joins import lookup_join
from wellpanel.sources import files

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\d+)")


class BatchStore:
    """Store batches by ID, read as appends (``read_all``) or as full versions (``read_last``).

    Files are sorted by ``sort_by``, so filters on those columns can skip most of each file.
    Filters on the ``partition_by`` columns skip whole files through partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.sort_by = sort_by
        self.partition_by = partition_by

    def folder(self, batch_id: int) -> str:
        """Return the folder path of a batch."""
        return files.child_path(self.path, f"batch={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, overwriting any previous attempt."""
        df = df.select(*self.schema.names)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").partitionBy(*self.partition_by).parquet(
            self.folder(batch_id)
        )

    def finished(self, after: int = -1, before: float = math.inf) -> Iterator[int]:
        """Yield the committed batch IDs strictly between the two bounds, newest first."""
        names = files.list_folder(self.spark, self.path)
        matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, names))
        for batch_id in sorted((int(match[1]) for match in matches), reverse=True):
            if after < batch_id < before and self._is_finished(batch_id):
                yield batch_id

    def newest(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch ID below ``before``, or ``None``."""
        # Fast path: a running stream finds its previous batch without a directory listing.
        if before < math.inf and self._is_finished(before - 1):
            return before - 1
        return next(self.finished(before=before), None)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        return self._scan([self.folder(batch_id) for batch_id in batch_ids])

    def read_parts(self, batch_by_partition: Mapping[int, int]) -> DataFrame:
        """Read each given partition from its mapped batch, without listing other partitions.

        The table must have exactly one partition column.
        """
        (column,) = self.partition_by
        folders = [
            files.child_path(self.folder(batch_id), f"{column}={value}")
            for value, batch_id in batch_by_partition.items()
        ]
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        return self._scan(existing_folders).drop("batch")

    def read_all(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches below ``before``, assuming only the last can be partial."""
        latest_batch_id = self.newest(before)
        df = self._scan([] if latest_batch_id is None else [self.path])
        return df.filter(col("batch") <= latest_batch_id).drop("batch")

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch below ``before``, or return an empty DataFrame."""
        latest_batch_id = self.newest(before)
        return self.read([] if latest_batch_id is None else [latest_batch_id]).drop(
            "batch"
        )

    def _is_finished(self, batch_id: int) -> bool:
        return files.exists(
            self.spark, files.child_path(self.folder(batch_id), "_SUCCESS")
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not folders:
            empty_df = self.spark.range(0).select(lit(None).cast(schema).alias("row"))
            return empty_df.select("row.*").limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)


class UpsertTable:
    """A merge-on-read table that supports upserts and deletes by key.

    A merge writes only its changes, which readers apply to the latest full version. Pending
    changes are compacted into a new version once they reach ``fold_share`` of the table's size or
    ``fold_count`` batches. Most merges therefore scale with the changes rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        fold_share: float = 0.1,
        fold_count: int = 500,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.fold_share = fold_share
        self.fold_count = fold_count
        self.versions = BatchStore(
            spark, files.child_path(path, "versions"), schema, sort_by
        )
        self.changes = BatchStore(
            spark, files.child_path(path, "changes"), f"{schema}, is_deleted boolean"
        )

    def next_batch_id(self) -> int:
        """Return the batch ID that follows the latest committed one."""
        version, pending_ids = self._state()
        return max([version, *pending_ids]) + 1

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Keys need not be unique."""
        self.versions.write(df, self.next_batch_id())

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one change per key, replacing all existing rows for that key.

        A change with ``is_deleted`` set deletes those rows instead.
        """
        version, _ = self._state()
        if version >= batch_id:
            return
        if version < 0:
            self.versions.write(changes_df.filter(~col("is_deleted")), batch_id)
            return
        self.changes.write(changes_df, batch_id)
        if self._is_due_to_fold():
            self.versions.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the latest full version with all pending changes applied."""
        version, pending_ids = self._state()
        base_df = self.versions.read_last(before=version + 1)
        if not pending_ids:
            return base_df
        changes_df = self.changes.read(pending_ids)
        if len(pending_ids) > 1:
            latest_change = max_by(struct(*changes_df.columns), "batch").alias("newest")
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_change).select("newest.*")
            )
        unchanged_df = lookup_join(
            base_df, changes_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col("is_deleted")).select(*base_df.columns)
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that :meth:`read` no longer needs, for a retention job to delete."""
        version, _ = self._state()
        return [
            *map(self.versions.folder, self.versions.finished(before=version)),
            *map(self.changes.folder, self.changes.finished(before=version + 1)),
        ]

    def _state(self) -> tuple[int, list[int]]:
        """Return the batch IDs of the latest full version (-1 if none) and of later merges."""
        version = next(self.versions.finished(), -1)
        return version, list(self.changes.finished(after=version))

    def _is_due_to_fold(self) -> bool:
        version, pending_ids = self._state()
        pending_bytes = sum(
            files.get_total_bytes(self.spark, self.changes.folder(batch_id))
            for batch_id in pending_ids
        )
        base_bytes = files.get_total_bytes(self.spark, self.versions.folder(version))
        return (
            len(pending_ids) >= self.fold_count
            or pending_bytes >= self.fold_share * base_bytes
        )
