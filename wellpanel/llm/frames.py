"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from wellpanel.llm import arrays
from wellpanel.llm.texts import BLOCK_BYTES, TextBlock, iter_text_blocks
from wellpanel.operators.joins import Lookup
from wellpanel.runtime import checkpoint, settings
from wellpanel.sources.files import get_total_bytes

MAX_LABELS = 1000

_SMALL_SCAN_BYTES_PER_CORE = 2**23
_SHARD_BYTES = 2**17
_HASH_RANGE = 2**40
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` so its Python worker releases unused memory to the OS on completion.

    Workers are reused across tasks and would otherwise hold that memory during later JVM stages.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def make_block_udf(
    process: Callable[[TextBlock], Mapping[str, Any]],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a text column to a struct column in blocks of complete texts.

    ``process`` must return one array per field of ``schema``, with one element per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, max_bytes):
                yield pa.record_batch(process(block)).to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF when filtering on its result.
    return arrow_udf(with_memory_release(process_batches), schema).asNondeterministic()


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards by the byte size of ``piece``, never splitting a ``lot`` group.

    The input must be sorted by ``lot``.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = arrays.run_offsets(rows["lot"].to_numpy())[:-1]
        offsets, _ = arrays.from_binary_array(rows["piece"], np.uint8)
        shard_starts = group_starts[
            arrays.changes(offsets[group_starts] // _SHARD_BYTES)
        ]
        for start, stop in zip(shard_starts, shard_starts[1:]):
            yield rows[start:stop]
        remainder = rows[shard_starts[-1] :]
    if remainder is not None:
        yield remainder


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    field_cols = {field: col(temp_col)[field] for field in fields}
    return struct_df.drop(*fields).withColumns(field_cols).drop(temp_col)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per key.

    Skewed keys are joined separately. Columns of ``df`` with the same names are replaced.
    """
    join_key = temp_column_name()
    value_cols = [column for column in lookup_df.columns if column != lookup_key]
    with shuffle_cleanup(df.sparkSession):
        lookup = Lookup(lookup_df.withColumnRenamed(lookup_key, join_key), [join_key])
    return lookup.join(df.withColumn(join_key, key).drop(*value_cols)).drop(join_key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files once a query is materialised.

    These queries fill the JVM heap, so the size of off-heap Arrow batches is also capped.
    """
    return settings(spark, _LOW_FOOTPRINT_SETTINGS)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files that would otherwise leave most cores idle."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(get_total_bytes(spark, file) for file in files)
    return (
        df.repartition(cores)
        if total_bytes < cores * _SMALL_SCAN_BYTES_PER_CORE
        else df
    )


def stratified_sample(
    labelled_df: DataFrame, key: str, per_label: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Sample by hash up to ``per_label`` distinct values of ``key`` for each non-null ``label``.

    Returns the sample and the total row count per label. The sample stores the scaled hash in
    ``lot`` and is independent of partitioning. Each label is prefiltered to about twice its quota
    before rows are shuffled.
    """
    labelled_df = labelled_df.filter(col("label").isNotNull()).select("label", key)
    counts_df = labelled_df.groupBy("label").agg(count("*"), approx_count_distinct(key))
    label_counts = counts_df.orderBy("label").take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes {MAX_LABELS} distinct labels at most")

    def is_below(thresholds: Mapping[Any, float]) -> Column:
        pairs = [lit(item) for pair in thresholds.items() for item in pair]
        return (
            col("lot") < create_map(*pairs)[col("label")] if thresholds else lit(False)
        )

    sample_hash = pmod(xxhash64(lit("sample"), key), lit(_HASH_RANGE)) / _HASH_RANGE
    fractions = {
        label: 2 * per_label / max(n_keys, 1) for label, _, n_keys in label_counts
    }
    candidates_df = checkpoint(
        labelled_df.withColumn("lot", sample_hash)
        .filter(is_below(fractions))
        .distinct()
    )
    hashes_by_label = defaultdict(list)
    for label, hash_value in sorted(candidates_df.select("label", "lot").collect()):
        hashes_by_label[label].append(hash_value)
    cutoffs = {
        label: min(hashes[per_label:], default=1.0)
        for label, hashes in hashes_by_label.items()
    }
    return candidates_df.filter(is_below(cutoffs)), {
        label: n_rows for label, n_rows, _ in label_counts
    }
