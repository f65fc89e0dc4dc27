"""Detect repeated word n-grams, regardless of their length in bytes.

A *run* is an n-gram of ``n_words`` whitespace-delimited words. Its *anchor* is its minimiser, the
lowest hash among the half-length n-grams inside it, so equal runs have equal anchors. Consecutive
runs with the same anchor position form a *piece*. A piece with a unique anchor cannot repeat; runs
in all other pieces are compared by 128-bit digests of their words. Pieces are partitioned by
anchor. Only skewed anchors are salted across tasks, and their runs are counted with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    first,
    inline,
    octet_length,
    struct,
)

from wellpanel.llm import arrays, frames
from wellpanel.llm.texts import TextBlock, byte_set, iter_text_blocks, hash_words
from wellpanel.operators.joins import Lookup
from wellpanel.runtime import checkpoint, get_max_task_rows

MIN_WORDS = 3

_NOT_SPACE = byte_set(value for value in range(256) if not bytes([value]).isspace())
# The remaining Unicode whitespace characters, keyed by UTF-8 byte length.
_UNICODE_SPACE_PATTERNS = {
    1: "[\x1c-\x1f]",
    2: "[\x85\xa0]",
    3: "[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]",
}
_POSITION_MASK = np.uint64(2**32 - 1)
# Anchors with more pieces than this are treated as skewed and salted. Does not affect results.
_ANCHOR_PIECES = 2**10
_PIECES_PER_BATCH = 2**11

_PIECES_DDL = "pieces array<struct<anchor bigint, first bigint, n_runs bigint>>"
_CANDIDATES_DDL = (
    "digest binary, n_copies long, anchor long, n_lots long, start long, piece binary"
)
_RUNS_DDL = "digest binary, n_copies bigint, run binary, start bigint, end bigint"


def find_repeated_runs(docs: DataFrame, text: Column, n_words: int) -> DataFrame:
    """Return byte ranges ``start`` to ``end`` covering only the repeated runs, by text ``digest``.

    Matching ignores differences in the whitespace between words. A run may also start at the last
    alphanumeric sequence of its first word and end after the first such sequence of its last word,
    so quotation marks or a full stop do not prevent a match.
    """
    texts = docs.filter(octet_length(text) >= 2 * n_words - 1).select(
        frames.text_digest(text).alias("digest"), text.alias("text")
    )
    with frames.shuffle_cleanup(docs.sparkSession):
        shard_results = checkpoint(
            _find_candidate_pieces(texts, n_words)
            .repartition("lot")
            .sortWithinPartitions("lot")
            .mapInArrow(
                frames.with_memory_release(partial(_compare_pieces, n_words=n_words)),
                _RUNS_DDL,
            )
        )
        local_matches = shard_results.filter("run IS NULL")
        skewed_runs = shard_results.filter("run IS NOT NULL")
        repeated_runs = (
            skewed_runs.groupBy("run")
            .agg(F.sum("n_copies").alias("n_seen"))
            .filter("n_seen > 1")
        )
        cross_shard_matches = Lookup(repeated_runs.select("run"), ["run"]).join(
            skewed_runs.filter("n_copies = 1"), "semi"
        )
        return checkpoint(
            local_matches.union(cross_shard_matches).select("digest", "start", "end")
        )


def _find_candidate_pieces(texts: DataFrame, n_words: int) -> DataFrame:
    """Return the pieces with a repeated anchor, including their bytes, once per distinct text.

    Pieces with the same salted key ``lot`` must share a shard; an anchor has ``n_lots`` salt buckets.
    """
    pieces_udf = frames.make_block_udf(
        partial(_list_pieces, n_words=n_words), _PIECES_DDL
    )
    pieces = checkpoint(
        texts.select("digest", pieces_udf("text")["pieces"].alias("pieces"))
        .groupBy("digest")
        .agg(count("*").alias("n_copies"), first("pieces").alias("pieces"))
    ).select("digest", "n_copies", inline("pieces"))
    n_salt_buckets = ceil(
        count("*") / min(_ANCHOR_PIECES, get_max_task_rows(texts.sparkSession))
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(n_salt_buckets.alias("n_lots"), F.sum("n_copies").alias("n_seen"))
        .filter("n_seen > 1")
        .select("anchor", "n_lots")
    )
    candidates = checkpoint(
        Lookup(repeated_anchors, ["anchor"])
        .join(pieces, "inner")
        .groupBy("digest", "n_copies")
        .agg(
            collect_list(struct("anchor", "n_lots", "first", "n_runs")).alias("wanted")
        )
    )
    return (
        texts.dropDuplicates(["digest"])
        .join(candidates.hint("merge"), "digest")
        .mapInArrow(
            frames.with_memory_release(partial(_fetch_pieces, n_words=n_words)),
            _CANDIDATES_DDL,
        )
        .withColumn(
            "lot", expr("xxhash64(anchor, pmod(xxhash64(digest, start), n_lots))")
        )
    )


def _normalise_whitespace(block: TextBlock) -> TextBlock:
    """Replace Unicode whitespace with ASCII spaces, preserving every word's byte offsets."""
    texts = block.texts
    for n_bytes, pattern in _UNICODE_SPACE_PATTERNS.items():
        texts = pc.replace_substring_regex(texts, pattern, " " * n_bytes)
    return TextBlock(texts)


def _list_pieces(block: TextBlock, n_words: int) -> dict[str, pa.Array]:
    """Return the pieces of each text. ``first`` is the index of a piece's first word in its text."""
    block = _normalise_whitespace(block)
    starts, ends = block.runs(block.is_in(_NOT_SPACE))
    text_offsets = block.by_text(starts)
    run_starts = arrays.concat_ranges(
        text_offsets[:-1], np.maximum(np.diff(text_offsets) - n_words + 1, 0)
    )
    # A run's first and last words may match only partially, so the anchor excludes them.
    hashes = hash_words(block.data, starts, ends)[1:]
    n_inner = n_words - 2
    for step in _doubling_steps(n_words // 2):
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
    minimisers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(n_inner - n_words // 2 + 1):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
    anchor_positions = minimisers[run_starts] & _POSITION_MASK
    piece_offsets = arrays.run_offsets(anchor_positions)
    first_word = run_starts[piece_offsets[:-1]]
    list_offsets = np.searchsorted(first_word, text_offsets)
    fields = {
        "anchor": hashes[anchor_positions[piece_offsets[:-1]]].view(np.int64),
        "first": first_word - text_offsets[arrays.owners(list_offsets)],
        "n_runs": np.diff(piece_offsets),
    }
    return {
        "pieces": arrays.to_list_array(
            list_offsets, pa.record_batch(fields).to_struct_array()
        )
    }


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to ``length``, at most doubling it each time."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        yield step
        window_size += step


def _fetch_pieces(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Extract the candidate pieces from each text, one row per piece."""
    for batch in batches:
        offset = 0
        for block in map(_normalise_whitespace, iter_text_blocks(batch["text"])):
            texts, offset = batch[offset : offset + len(block)], offset + len(block)
            starts, ends = block.runs(block.is_in(_NOT_SPACE))
            text_offsets = block.by_text(starts)
            candidates = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
            parent_idx = texts["wanted"].value_parent_indices().to_numpy()
            for i in range(0, len(candidates), _PIECES_PER_BATCH):
                chunk, text_idx = (
                    candidates[i : i + _PIECES_PER_BATCH],
                    parent_idx[i : i + _PIECES_PER_BATCH],
                )
                first_word = text_offsets[text_idx] + chunk["first"].to_numpy()
                last_word = first_word + chunk["n_runs"].to_numpy() + n_words - 2
                spans = zip(starts[first_word].tolist(), ends[last_word].tolist())
                yield pa.record_batch(
                    {
                        name: texts[name].take(text_idx)
                        for name in ("digest", "n_copies")
                    }
                    | {name: chunk[name] for name in ("anchor", "n_lots")}
                    | {"start": starts[first_word] - block.bounds[text_idx]}
                    | {"piece": [block.data[start:end] for start, end in spans]}
                )


def _compare_pieces(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for shard in frames.iter_shards(batches):
        yield _compare_shard(shard, n_words)


def _compare_shard(shard: pa.RecordBatch, n_words: int) -> pa.RecordBatch:
    """Return the spans that repeat within the shard, plus each distinct ``run`` of a skewed anchor."""
    encoded_pieces = shard["piece"].dictionary_encode()
    piece_ids = encoded_pieces.indices.to_numpy()
    block = TextBlock(encoded_pieces.dictionary)
    spans = _get_run_spans(block, n_words)
    starts, ends = spans[:, spans[0].argsort(kind="stable")]
    piece_offsets = block.by_text(starts)
    run_hashes = _hash_runs(block, starts, ends)
    run_ids = run_hashes.dictionary_encode().indices.to_numpy()
    piece_counts = np.bincount(piece_ids, shard["n_copies"].to_numpy())
    run_counts = np.bincount(
        run_ids, piece_counts[arrays.owners(piece_offsets)]
    ).astype(np.int64)[run_ids]
    is_repeated = run_counts > 1
    # All runs in a piece overlap at its anchor, so the repeated ones merge into a single span.
    span_starts = np.minimum.reduceat(
        np.where(is_repeated, starts, len(block.data)), piece_offsets[:-1]
    )[piece_ids]
    span_ends = np.maximum.reduceat(np.where(is_repeated, ends, 0), piece_offsets[:-1])[
        piece_ids
    ]

    matched_rows = np.flatnonzero(span_starts < span_ends)
    row_by_run = np.unique(piece_ids, return_index=True)[1][
        arrays.owners(piece_offsets)
    ]
    skewed_runs = np.flatnonzero(shard["n_lots"].to_numpy()[row_by_run] > 1)
    distinct_runs = skewed_runs[np.unique(run_ids[skewed_runs], return_index=True)[1]]
    output_rows = np.append(matched_rows, row_by_run[distinct_runs])
    shift = (shard["start"].to_numpy() - block.bounds[piece_ids])[output_rows]
    return pa.record_batch(
        {
            "digest": shard["digest"].take(output_rows),
            "n_copies": np.append(
                np.zeros_like(matched_rows), run_counts[distinct_runs]
            ),
            "run": pa.concat_arrays(
                [
                    pa.nulls(len(matched_rows), pa.binary()),
                    run_hashes.take(distinct_runs),
                ]
            ),
            "start": np.append(span_starts[matched_rows], starts[distinct_runs])
            + shift,
            "end": np.append(span_ends[matched_rows], ends[distinct_runs]) + shift,
        }
    )


def _hash_runs(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Hash each run after collapsing its whitespace to single spaces."""
    in_word = block.is_in(_NOT_SPACE)
    keep_mask = in_word | np.append(False, in_word[:-1])
    normalised = np.where(in_word, np.frombuffer(block.data, np.uint8), ord(" "))[
        keep_mask
    ].tobytes()
    dropped_idx = np.flatnonzero(~keep_mask)
    spans = zip(
        *(
            (offsets - np.searchsorted(dropped_idx, offsets)).tolist()
            for offsets in (starts, ends)
        )
    )
    return pa.array(
        [xxhash.xxh3_128_digest(normalised[start:end]) for start, end in spans],
        pa.binary(),
    )


def _get_run_spans(block: TextBlock, n_words: int) -> np.ndarray:
    """Return start and end offsets of all runs, plus variants with ends trimmed at punctuation."""
    starts, ends = block.runs(block.is_in(_NOT_SPACE))
    text_offsets = block.by_text(starts)
    first_word = arrays.concat_ranges(
        text_offsets[:-1], np.diff(text_offsets) - n_words + 1
    )
    last_word = first_word + n_words - 1
    start, end = starts[first_word], ends[last_word]

    alnum_starts, alnum_ends = block.runs(block.is_in_word())
    trimmed_start = np.append(0, alnum_starts)[
        np.searchsorted(alnum_starts, ends[first_word])
    ]
    trimmed_end = np.append(alnum_ends, len(block.data))[
        np.searchsorted(alnum_ends, starts[last_word], side="right")
    ]
    spans = np.hstack(
        [
            [start, end],
            [trimmed_start, end],
            [start, trimmed_end],
            [trimmed_start, trimmed_end],
        ]
    )
    has_prefix = trimmed_start > start
    has_suffix = trimmed_end < end
    return spans[
        :,
        np.concatenate(
            [np.ones_like(has_prefix), has_prefix, has_suffix, has_prefix & has_suffix]
        ),
    ]
