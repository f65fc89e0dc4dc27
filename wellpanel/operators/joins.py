"""Many-to-one joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from wellpanel.functions.text import quoted
from wellpanel.operators.skew import find_hot_key_hashes
from wellpanel.runtime import (
    get_broadcast_threshold,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

_WORD_BYTES = 8


class Lookup:
    """A lookup table with one row per key, checkpointed and measured once for many-to-one joins.

    The table is broadcast if its measured size is within the session's broadcast threshold.
    Otherwise both sides are shuffled, except for rows with hot keys: those stay in their input
    partitions, and only their few lookup rows are broadcast. Filters and projections are pushed
    down to the scan on every path. Adaptive query execution alone would learn the size only after
    shuffling the large side. A sort-merge join is used only if even a single shuffle partition of
    the table exceeds the threshold.

    Extra ``metrics`` are aggregates computed over the table in the same pass.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        n_bytes = F.sum(_estimate_row_bytes(lookup_df.schema))
        self.table, self.metrics = checkpoint_with_metrics(
            lookup_df, n_bytes=n_bytes, **metrics
        )
        size_bytes = self.metrics["n_bytes"] or 0
        threshold = get_broadcast_threshold(lookup_df.sparkSession)
        self.is_small = size_bytes <= threshold
        self._parts_are_small = size_bytes <= threshold * get_shuffle_partitions(
            lookup_df.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        keyed: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table's non-key columns to ``df`` using null-safe equality.

        ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``on`` names the join keys in ``df``
        if they differ from the table's. If given, ``keyed`` is used for hot key detection; it
        should have the same keys as ``df`` and be cheaper to read.
        """
        left_keys = list(on or self.keys)
        right_keys = [f"_lookup_{key}" for key in self.keys]
        lookup_df = self.table.withColumnsRenamed(dict(zip(self.keys, right_keys)))

        def join_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
            conditions = [
                col(a).eqNullSafe(col(b)) for a, b in zip(left_keys, right_keys)
            ]
            return left.join(right, conditions, how).drop(*right_keys)

        if self.is_small:
            return join_null_safe(df, broadcast(lookup_df))
        # The hint stops the optimiser from broadcasting on a size estimate that may be far too low.
        hinted_df = lookup_df.hint("shuffle_hash" if self._parts_are_small else "merge")
        hot_hashes = find_hot_key_hashes(df if keyed is None else keyed, left_keys)
        if not hot_hashes:
            return join_null_safe(df, hinted_df)
        cast_keys = [
            col(right).try_cast(df.schema[left].dataType)
            for left, right in zip(left_keys, right_keys)
        ]
        # Safe to broadcast: one row per hot key, and at most a few hot keys per shuffle partition.
        hot_lookup_df = broadcast(
            lookup_df.filter(xxhash64(*cast_keys).isin(hot_hashes))
        )
        is_hot = xxhash64(*left_keys).isin(hot_hashes)
        return join_null_safe(df.filter(~is_hot), hinted_df).union(
            join_null_safe(df.filter(is_hot), hot_lookup_df)
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key; see :class:`Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def join_lookups(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left-join lookups on columns of ``df`` without recomputing earlier joins to find hot keys."""
    joined_df = df
    for lookup in lookups:
        joined_df = lookup.join(joined_df, keyed=df)
    return joined_df


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the broadcast size of a row in bytes."""
    terms = [str(_WORD_BYTES * (len(schema) + 1))]
    for field in schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"coalesce({_WORD_BYTES} * array_size({name}), 0)")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            terms.append(f"coalesce(octet_length(to_json({name})), 0)")
    return expr(" + ".join(terms))
