"""Pack tokenized documents into fixed-length training sequences with little splitting or padding.

Only the piece count per length is collected to the driver. The resulting :class:`BinPlan` matches
the single-machine plan for the whole corpus, and each task looks up its own pieces in it.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer

from wellpanel.llm import arrays, frames
from wellpanel.llm.bin_plan import BinPlan
from wellpanel.llm.stretches import PreTokenizedBlock
from wellpanel.llm.texts import TextBlock
from wellpanel.runtime import checkpoint

_BLOCK_BYTES = 2**22
_MAX_CACHED_CHUNKS = 2**19
_MAX_CACHED_BYTES = 2**24
_CHUNKS_PER_CALL = 2**10


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the id, a 0-based ``piece`` index, ``start`` (the piece's token offset in the document),
    ``length``, and ``ids`` as little-endian uint32 values. A null or empty text yields one piece
    containing only the end id. Rows with null or duplicate ids are kept. The tokenizer must be
    compatible with :class:`~wellpanel.llm.stretches.PreTokenizedBlock`.
    """
    encoder = frames.share(docs.sparkSession, _CachingEncoder(tokenizer_path))

    def tokenize_block(block: TextBlock) -> dict[str, pa.Array]:
        token_offsets, ids = encoder.value.encode(block)
        ids = np.insert(ids, token_offsets[1:], end_id).astype("<u4")
        n_ids = np.diff(token_offsets) + 1
        piece_offsets = arrays.lengths_to_offsets(-(-n_ids // capacity))
        text_indices = arrays.owners(piece_offsets)
        starts = (np.arange(len(text_indices)) - piece_offsets[text_indices]) * capacity
        lengths = np.minimum(n_ids[text_indices] - starts, capacity)
        pieces = {
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": arrays.to_binary_array(arrays.lengths_to_offsets(lengths), ids),
        }
        return {
            "pieces": arrays.to_list_array(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            )
        }

    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    tokenize_udf = frames.make_block_udf(tokenize_block, schema, _BLOCK_BYTES)
    tokenized = docs.select(
        id_col, tokenize_udf(frames.sanitise_text(text_col))["pieces"].alias("pieces")
    )
    return tokenized.select(id_col, inline("pieces"))


def pack(
    pieces: DataFrame, capacity: int = 4096, length_col: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``; sequences are contiguous from offset 0.

    Lengths above ``capacity`` are rejected. A row with a null or non-positive length is not packed
    and gets nulls. Rows of equal length, including duplicates, are placed in input order.
    """
    size_col, row_col, partition_col, base_rank_col = (
        frames.temp_column_name() for _ in range(4)
    )
    length = col(length_col).cast("long")
    # Group rows by length and input partition so that a common length does not skew one task.
    indexed = checkpoint(
        pieces.withColumns(
            {
                size_col: when(length > 0, least(length, lit(capacity + 1))).otherwise(
                    0
                ),
                row_col: monotonically_increasing_id(),
                partition_col: spark_partition_id(),
            }
        )
    )
    partition_counts = checkpoint(indexed.groupBy(size_col, partition_col).count())
    size_counts = dict(
        partition_counts.filter(col(size_col) > 0)
        .groupBy(size_col)
        .sum("count")
        .collect()
    )
    plan = frames.share(pieces.sparkSession, BinPlan(size_counts, capacity))

    def get_placements(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        is_nonempty = sizes.to_numpy() > 0
        placements = np.zeros((2, len(sizes)), np.int64)
        placements[:, is_nonempty] = plan.value.places(
            *(x.to_numpy()[is_nonempty] for x in (sizes, ranks))
        )
        columns = [pa.array(values, mask=~is_nonempty) for values in placements]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    running_count = F.sum("count").over(
        Window.partitionBy(size_col).orderBy(partition_col)
    )
    base_ranks = partition_counts.select(
        size_col, partition_col, (running_count - col("count")).alias(base_rank_col)
    )
    rank = (
        col(base_rank_col)
        + row_number().over(
            Window.partitionBy(size_col, partition_col).orderBy(row_col)
        )
        - 1
    )
    ranked = indexed.join(
        base_ranks.hint("shuffle_hash"), [size_col, partition_col]
    ).withColumn(row_col, rank)
    placement = arrow_udf(
        get_placements, "sequence_id long, offset long"
    ).asNondeterministic()(size_col, row_col)
    return frames.with_struct_fields(ranked, placement).drop(
        size_col, row_col, partition_col, base_rank_col
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and ``pieces`` layout.

    Rows that were not packed have a null ``sequence_id`` and are dropped.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", id_col, "piece", "ids"))
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            expr(
                "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


class _CachingEncoder:
    """Encodes blocks with ``tokenizers``, caching chunks up to a size limit with no eviction."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and token ids for the block."""
        chunks = PreTokenizedBlock(block)
        indices = (
            pc.index_in(chunks.distinct, self._known).fill_null(-1).to_numpy().copy()
        )
        uncached = chunks.distinct.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        batch_starts = range(0, len(uncached), _CHUNKS_PER_CALL)
        new_ids = (
            self._encode_new(uncached[i : i + _CHUNKS_PER_CALL]) for i in batch_starts
        )
        all_chunks = pa.concat_arrays([self._known, uncached])
        ids = pa.concat_arrays([self._ids, *new_ids])
        if (
            len(all_chunks) <= _MAX_CACHED_CHUNKS
            and all_chunks.nbytes <= _MAX_CACHED_BYTES
        ):
            self._known, self._ids = all_chunks, ids
        return chunks.spell_out(*arrays.from_list_array(ids.take(indices)))

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        texts = [chunk.decode() for chunk in chunks.tolist()]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
        return arrays.to_list_array(offsets, np.array(encoded.ids, np.uint32))
