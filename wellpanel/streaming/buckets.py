"""A static lookup table, hash-bucketed so that each micro-batch reads only the buckets it needs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wellpanel.runtime import get_max_task_rows
from wellpanel.sources.stores import BatchStore

BUCKET = "bucket"

_MIN_BUCKETS = 16
_TASKS_PER_BUCKET = 50


class BucketedTable:
    """The result of ``transform(source)``, materialised on first use and bucketed by ``keys``.

    The bucket count scales with the source's row count. It is also used as the batch ID of the
    table's only write, so a restarted job can recover it.
    """

    def __init__(
        self,
        path: str,
        source: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        self._source = source
        self._rows = transform(source)
        self._keys = keys
        columns = [*self._rows.dtypes, (BUCKET, "bigint")]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)
        self._table = BatchStore(
            source.sparkSession, path, schema, partition_by=[BUCKET]
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of each row's key."""
        return self._dealt(df, self._n_buckets)

    def read(self, bucket_ids: Sequence[int]) -> DataFrame:
        """Read the given buckets."""
        return self._table.read_parts(dict.fromkeys(bucket_ids, self._n_buckets))

    @cached_property
    def _n_buckets(self) -> int:
        n_buckets = self._table.newest()
        if n_buckets is None:
            rows_per_bucket = _TASKS_PER_BUCKET * get_max_task_rows(
                self._source.sparkSession
            )
            n_buckets = max(_MIN_BUCKETS, self._source.count() // rows_per_bucket)
            self._table.write(
                partition_by_bucket(self._dealt(self._rows, n_buckets)), n_buckets
            )
        return n_buckets

    def _dealt(self, df: DataFrame, n_buckets: int) -> DataFrame:
        # Cast to string so that a year hashes the same regardless of its integer type.
        key_hash = xxhash64(*(col(name).cast("string") for name in self._keys))
        return df.withColumn(BUCKET, pmod(key_hash, lit(n_buckets)))


def collect_bucket_ids(df: DataFrame) -> list[int]:
    """Collect the distinct bucket IDs in ``df`` to the driver."""
    return [row[BUCKET] for row in df.select(BUCKET).distinct().collect()]


def partition_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance rows by bucket to reduce the number of output files per bucket."""
    return df.hint("rebalance", BUCKET)
