"""Word shingle sets for each distinct text, globally ordered by document frequency, rarest first.

Shingles are counted over the whole corpus without shuffling any text. A task reads a *chunk* of
texts and emits eight bytes per distinct shingle to the hash *bucket* that counts it, so even a
very common shingle is shuffled only once per chunk. Buckets respond only for shingles shared by
several texts, and the responses are regrouped by chunk.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, octet_length

from wellpanel.llm import arrays
from wellpanel.llm.frames import with_memory_release
from wellpanel.llm.texts import (
    BLOCK_TEXTS,
    TextBlock,
    byte_set,
    iter_text_blocks,
    hash_words,
)
from wellpanel.runtime import get_shuffle_partitions

_WORD_BYTES = byte_set(set(range(256)) - set(b" \t\n\v\f\r"))
_CHUNK_BYTES = 2**21
_TEXT_BYTES_PER_BUCKET = 2**23

# A token packs a shingle's hash into the low bits and its count's bit length into the next six.
_HASH_BITS = 57
_HASH_MASK = np.uint64(2**_HASH_BITS - 1)
# An entry packs the hash, minus its bucket bits, above a tag. A tag below BLOCK_TEXTS indexes the
# only text in the chunk with that shingle; a higher tag is BLOCK_TEXTS plus the number of texts.
_TAG_BITS = 16
_ENTRY_HASH_BITS = 64 - _TAG_BITS

_MESSAGES_DDL = "bucket int, chunk binary, entries binary"
_RESPONSES_DDL = "chunk binary, tokens binary, tags binary"
_SETS_DDL = "digest binary, n_copies long, first_id long, size long, tokens array<long>, home long"


class _Chunk(NamedTuple):
    """Chunk metadata: a row per text, and (hash, text index) pairs for shingles shared within it."""

    texts: pa.RecordBatch
    hashes: np.ndarray
    owners: np.ndarray


def hash_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle of ``width`` words.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words produces a single shingle containing all of them.
    """
    starts, ends = block.runs(block.is_in(_WORD_BYTES))
    text_offsets = block.by_text(starts)
    n_words = np.diff(text_offsets)
    text_starts = text_offsets[:-1] + np.arange(len(block)) * width
    word_hashes = np.zeros(len(starts) + len(block) * width, np.uint64)
    word_hashes[arrays.concat_ranges(text_starts, n_words)] = hash_words(
        block.data.lower(), starts, ends
    )
    hashes = word_hashes
    for step in range(1, width):
        hashes = hashes[:-1] * arrays.GOLDEN_RATIO_64 + word_hashes[step:]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return arrays.mix64(
        hashes[arrays.concat_ranges(text_starts, counts)]
    ), arrays.owners(arrays.lengths_to_offsets(counts))


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text, given the columns ``digest``, ``id`` and ``text``.

    ``size`` is the text's distinct shingle count, ``n_copies`` its row count and ``first_id`` its
    smallest id. ``tokens`` holds the shingles shared with any other text, in ascending order
    (rarest first). It is null if they make up less than ``threshold`` of the size, since such a
    text cannot be similar to any other. Similar texts usually have the same ``home``, their
    minimum shared hash.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), n_bytes // _TEXT_BYTES_PER_BUCKET
    )
    bucket_bits = (n_buckets - 1).bit_length()

    def count_bucket(messages: pa.Table) -> pa.Table:
        return _count_bucket_shingles(messages, bucket_bits)

    def assemble_chunk(responses: pa.Table) -> pa.Table:
        return _assemble_chunk(responses, threshold)

    first_value_aggs = [
        first(name, ignorenulls=True).alias(name) for name in ("size", "tokens", "home")
    ]
    # Sort so that duplicates are adjacent and a retried task produces the same chunks.
    return (
        texts.sortWithinPartitions("digest", "id")
        .mapInArrow(
            with_memory_release(
                partial(_emit_chunk_messages, width=width, bucket_bits=bucket_bits)
            ),
            _MESSAGES_DDL,
        )
        .repartitionById(2**bucket_bits, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket, _RESPONSES_DDL)
        .groupBy("chunk")
        .applyInArrow(assemble_chunk, _SETS_DDL)
        .groupBy("digest")
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.min("first_id").alias("first_id"),
            *first_value_aggs,
        )
    )


def _split_hash_bits(bucket_bits: int) -> tuple[int, int]:
    """Return the number of hash bits below the bucket bits, and how many do not fit in an entry."""
    low_bits = _HASH_BITS - bucket_bits
    return low_bits, max(0, low_bits - _ENTRY_HASH_BITS)


def _emit_chunk_messages(
    batches: Iterator[pa.RecordBatch], width: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    chunk_id_hasher = xxhash.xxh3_128(seed=TaskContext.get().partitionId())
    for batch in batches:
        digest_offsets = arrays.run_offsets(
            arrays.from_binary_array(batch["digest"], "S16")[1]
        )
        ids = pa.table({"text": arrays.owners(digest_offsets), "id": batch["id"]})
        first_ids = (
            ids.group_by("text").aggregate([("id", "min")]).sort_by("text")["id_min"]
        )
        n_processed = 0
        for block in iter_text_blocks(
            batch["text"].take(digest_offsets[:-1]), _CHUNK_BYTES
        ):
            text_idx = np.arange(n_processed, n_processed := n_processed + len(block))
            text_metadata = {
                "digest": batch["digest"].take(digest_offsets[text_idx]),
                "n_copies": digest_offsets[text_idx + 1] - digest_offsets[text_idx],
                "first_id": first_ids.take(text_idx).combine_chunks(),
            }
            chunk_id_hasher.update(text_metadata["digest"][0].as_py())
            yield _build_chunk_messages(
                chunk_id_hasher.digest(), block, text_metadata, width, bucket_bits
            )


def _build_chunk_messages(
    chunk_id: bytes, block: TextBlock, text_metadata: dict, width: int, bucket_bits: int
) -> pa.RecordBatch:
    low_bits, dropped_bits = _split_hash_bits(bucket_bits)
    hashes, text_idx = hash_shingles(block, width)
    hashes = hashes >> (64 - _HASH_BITS + dropped_bits) << dropped_bits
    order = np.argsort(hashes)
    is_new = arrays.changes(hashes[order])
    hashes = hashes[order[is_new]]
    pairs = np.sort((np.cumsum(is_new) - 1) * BLOCK_TEXTS + text_idx[order])
    shingle_idx, text_idx = np.divmod(pairs[arrays.changes(pairs)], BLOCK_TEXTS)

    shingle_offsets = arrays.run_offsets(shingle_idx)
    n_texts = np.diff(shingle_offsets)
    tags = np.where(n_texts > 1, BLOCK_TEXTS + n_texts, text_idx[shingle_offsets[:-1]])
    entries = (hashes & (2**low_bits - 1)) >> dropped_bits << _TAG_BITS | tags.astype(
        np.uint64
    )
    buckets = (hashes >> low_bits).astype(np.int64)
    bucket_offsets = arrays.run_offsets(buckets)

    is_shared = n_texts[shingle_idx] > 1
    text_rows = pa.record_batch(
        text_metadata | {"size": np.bincount(text_idx, minlength=len(block))}
    )
    chunk = _Chunk(
        text_rows, hashes[shingle_idx[is_shared]], text_idx[is_shared].astype(np.uint16)
    )
    payloads = [
        arrays.to_binary_array(bucket_offsets, entries),
        pa.array([pickle.dumps((*chunk,))], pa.binary()),
    ]
    metadata_bucket = -1 - xxhash.xxh32_intdigest(chunk_id) // 2
    return pa.record_batch(
        {
            "bucket": np.append(buckets[bucket_offsets[:-1]], metadata_bucket).astype(
                np.int32
            ),
            "chunk": pa.repeat(chunk_id, len(bucket_offsets)),
            "entries": pa.concat_arrays(payloads),
        }
    )


def _count_bucket_shingles(messages: pa.Table, bucket_bits: int) -> pa.Table:
    """Count a bucket's shingles and return the tokens and tags of each chunk's shared shingles.

    A negative bucket holds chunk metadata, which is passed through with null tags.
    """
    bucket = messages["bucket"][0].as_py()
    chunk_ids = messages["chunk"]
    if bucket < 0:
        null_tags = pa.nulls(len(messages), pa.binary())
        return pa.table(
            {"chunk": chunk_ids, "tokens": messages["entries"], "tags": null_tags}
        )
    chunk_offsets, entries = arrays.from_binary_array(messages["entries"], np.uint64)
    tags = entries.astype(np.uint16)
    order = np.argsort(entries)
    shingle_offsets = arrays.run_offsets(entries[order] >> _TAG_BITS)
    n_texts = np.maximum(tags[order].astype(np.int32) - BLOCK_TEXTS, 1)
    bit_lengths = np.empty(len(entries), np.uint8)
    bit_lengths[order] = np.repeat(
        np.frexp(arrays.segment_sums(n_texts, shingle_offsets))[1],
        np.diff(shingle_offsets),
    )
    shared_idx = np.flatnonzero(bit_lengths > 1)
    low_bits, dropped_bits = _split_hash_bits(bucket_bits)
    hashes = entries[shared_idx] >> _TAG_BITS << dropped_bits | np.uint64(
        bucket << low_bits
    )
    tokens = bit_lengths[shared_idx].astype(np.uint64) << _HASH_BITS | hashes
    response_offsets = np.searchsorted(shared_idx, chunk_offsets)
    responses = {
        "chunk": chunk_ids,
        "tokens": arrays.to_binary_array(response_offsets, tokens),
        "tags": arrays.to_binary_array(response_offsets, tags[shared_idx]),
    }
    return pa.table(responses).filter(np.diff(response_offsets) > 0)


def _assemble_chunk(responses: pa.Table, threshold: Fraction) -> pa.Table:
    is_metadata = responses["tags"].is_null()
    chunk = _Chunk(*pickle.loads(responses["tokens"].filter(is_metadata)[0].as_py()))
    responses = responses.filter(pc.invert(is_metadata))
    tokens = arrays.from_binary_array(responses["tokens"], np.uint64)[1]
    tags = arrays.from_binary_array(responses["tags"], np.uint16)[1]

    is_single_text = tags < BLOCK_TEXTS
    multi_text_tokens = tokens[~is_single_text][
        np.argsort(tokens[~is_single_text] & _HASH_MASK)
    ]
    multi_text_tokens = multi_text_tokens[
        np.searchsorted(multi_text_tokens & _HASH_MASK, chunk.hashes)
    ]
    tokens = np.concatenate([tokens[is_single_text], multi_text_tokens]).view(np.int64)
    text_idx = np.concatenate([tags[is_single_text], chunk.owners])

    sizes = chunk.texts["size"].to_numpy()
    n_shared = np.bincount(text_idx, minlength=len(sizes))
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    tokens = tokens[is_candidate[text_idx]]
    text_idx = text_idx[is_candidate[text_idx]]
    token_order = np.argsort(tokens)
    tokens = tokens[token_order[np.argsort(text_idx[token_order], kind="stable")]]
    text_offsets = arrays.lengths_to_offsets(n_shared * is_candidate)
    min_hashes = np.zeros(len(sizes), np.int64)
    min_hashes[is_candidate] = np.minimum.reduceat(
        tokens & int(_HASH_MASK), text_offsets[:-1][is_candidate]
    )
    token_lists = pa.ListArray.from_arrays(
        text_offsets.astype(np.int32), tokens, mask=pa.array(~is_candidate)
    )
    return (
        pa.table(chunk.texts)
        .append_column("tokens", token_lists)
        .append_column("home", pa.array(min_hashes, mask=~is_candidate))
    )
