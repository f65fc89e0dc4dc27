"""Exact substring deduplication of long passages, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer, the lowest hash
among its byte n-grams, so equal windows have equal anchors. A *piece* is the span of text covered
by consecutive windows with the same anchor.

1. A single scan extracts the pieces. Those whose anchor occurs once cannot repeat and are dropped.
2. The remaining pieces are partitioned into shards by anchor. Each shard builds a suffix array and
   a longest common prefix (LCP) array to find the windows that repeat within it.
3. Skewed anchors are salted across as many shards as needed. Their sorted runs of windows are
   hash-partitioned, and each partition is merged across the shards by binary search.

Window hashes are only used for partitioning; matches are decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from wellpanel.llm import arrays, frames
from wellpanel.llm.suffix_array import (
    MAX_SHARD_BYTES,
    LOCATION_DTYPE,
    Run,
    build_lcp_array,
    find_repeats_across_runs,
    build_suffix_array,
)
from wellpanel.llm.texts import TextBlock
from wellpanel.llm.word_runs import MIN_WORDS, find_repeated_runs
from wellpanel.operators.joins import Lookup
from wellpanel.runtime import checkpoint

MIN_BYTES_RANGE = range(8, 4097)

_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)

_PIECES_DDL = "pieces array<struct<anchor bigint, start bigint, n_windows bigint, n_anchors bigint>>"
_SPAN_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int64(), "end": pa.int64()}
)
_RUN_SCHEMA = pa.schema(
    {
        "merger": pa.int64(),
        "data": pa.binary(),
        "starts": pa.binary(),
        "places": pa.binary(),
    }
)
_SPAN_DDL = "digest binary, start bigint, end bigint"
_RUN_DDL = "merger bigint, data binary, starts binary, places binary"


def find_repeats(
    docs: DataFrame,
    text_col: str = "text",
    min_bytes: int = 400,
    anchor_pieces: int = 96,
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Add ``repeats``: the sorted ``(start, end)`` byte ranges covered by repeated windows.

    A window repeats if the same ``min_bytes`` bytes also start anywhere else, in the same text or
    in another row, and windows may overlap. Ranges are maximal. Every occurrence is marked, so a
    duplicate row is covered entirely. A null, empty or shorter text gets an empty list.

    ``anchor_pieces`` is the average number of pieces per shard for one anchor; it does not affect
    the result. With ``min_words``, the ranges also cover every repeated run of that many words, even
    in a text shorter than ``min_bytes``; see :func:`wellpanel.llm.word_runs.find_repeated_runs`.
    With ``report_words``, the ranges covered by such runs go in a separate ``word_repeats`` column
    and have no effect on ``repeats``.
    """
    if min_bytes not in MIN_BYTES_RANGE:
        raise ValueError(f"min_bytes must be in {MIN_BYTES_RANGE}")
    for name, n_words in {"min_words": min_words, "report_words": report_words}.items():
        if n_words is not None and n_words < MIN_WORDS:
            raise ValueError(f"{name} must be {MIN_WORDS} at least")
    # A piece is shorter than three windows; the rest is headroom for larger-than-average shards.
    anchor_pieces = min(anchor_pieces, MAX_SHARD_BYTES // (12 * min_bytes))
    text = frames.sanitise_text(text_col)
    word_spans = find_repeated_runs(docs, text, min_words) if min_words else None
    report_spans = (
        find_repeated_runs(docs, text, report_words) if report_words else None
    )
    texts = docs.filter(octet_length(text) >= min_bytes).select(
        frames.text_digest(text).alias("digest"), text.alias("text")
    )
    search_shards = frames.with_memory_release(partial(_search_shards, width=min_bytes))
    with frames.shuffle_cleanup(docs.sparkSession):
        shard_results = checkpoint(
            _find_candidate_pieces(texts, min_bytes, anchor_pieces)
            .repartition("lot")
            .sortWithinPartitions("lot")
            .mapInArrow(search_shards, f"{_SPAN_DDL}, {_RUN_DDL}")
        )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in find_repeats_across_runs(_read_runs(batches, min_bytes)):
            starts = locations["start"].copy()
            yield pa.record_batch(
                [locations["digest"].tolist(), starts, starts + min_bytes], _SPAN_SCHEMA
            )

    within_shard_spans = shard_results.filter(col("merger").isNull()).select(
        *_SPAN_SCHEMA.names
    )
    runs = shard_results.filter(col("merger").isNotNull()).select(*_RUN_SCHEMA.names)
    cross_shard_spans = runs.groupBy("merger").applyInArrow(merge_runs, _SPAN_DDL)
    byte_spans = within_shard_spans.union(cross_shard_spans)
    spans = _merge_overlapping_spans(
        byte_spans if word_spans is None else byte_spans.union(word_spans)
    )
    if report_spans is not None:
        word_repeats = _merge_overlapping_spans(report_spans).withColumnRenamed(
            "repeats", "word_repeats"
        )
        spans = spans.join(word_repeats, "digest", "full")
    annotated = frames.join_lookup(docs, frames.text_digest(text), spans, "digest")
    return annotated.withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )


def remove_repeats(
    docs: DataFrame, text_col: str = "text", **options: int
) -> DataFrame:
    """Add ``repeats`` as in :func:`find_repeats`, plus each text with those ranges removed.

    ``kept_bytes`` holds exactly the remaining bytes. ``kept_text`` holds them as valid UTF-8,
    dropping any partially removed character. Both are empty for a null text.
    """
    text = frames.sanitise_text(text_col)
    has_repeats = size("repeats") > 0
    remove_spans_udf = arrow_udf(
        _remove_spans, "kept_bytes binary, kept_text string"
    ).asNondeterministic()
    annotated = find_repeats(docs, text_col, **options)
    return frames.with_struct_fields(
        annotated, remove_spans_udf(when(has_repeats, text), "repeats")
    ).withColumns(
        {
            "kept_bytes": coalesce("kept_bytes", text.cast("binary")),
            "kept_text": coalesce("kept_text", text),
        }
    )


def _find_candidate_pieces(
    texts: DataFrame, width: int, anchor_pieces: int
) -> DataFrame:
    """Return the pieces with a repeated anchor, including their bytes, once per distinct text.

    ``lot`` is the anchor salted ``n_lots`` ways. Pieces with the same ``lot`` must share a shard.
    """
    list_pieces_udf = frames.make_block_udf(
        partial(_list_pieces, width=width), _PIECES_DDL
    )
    pieces = checkpoint(
        texts.select("digest", list_pieces_udf("text")["pieces"].alias("pieces"))
        .groupBy("digest")
        .agg(count("*").alias("n_copies"), first("pieces").alias("pieces"))
    ).select("digest", "n_copies", inline("pieces"))
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(count("*").alias("n_pieces"), expr("sum(n_anchors * n_copies) AS n_seen"))
        .filter("n_seen > 1")
        .select("anchor", ceil(col("n_pieces") / anchor_pieces).alias("n_lots"))
    )
    piece_struct = struct("anchor", "n_lots", "start", "n_windows")
    candidates = checkpoint(
        Lookup(repeated_anchors, ["anchor"])
        .join(pieces, "inner")
        .groupBy("digest", "n_copies")
        .agg(collect_list(piece_struct).alias("wanted"))
    )
    return (
        texts.dropDuplicates(["digest"])
        .join(candidates.hint("merge"), "digest")
        .mapInArrow(
            frames.with_memory_release(partial(_fetch_pieces, width=width)),
            "digest binary, n_copies long, anchor long, n_lots long, start long, piece binary",
        )
        .withColumn(
            "lot", expr("xxhash64(anchor, pmod(xxhash64(digest, start), n_lots))")
        )
    )


def _list_pieces(block: TextBlock, width: int) -> dict[str, pa.Array]:
    """Return the pieces of each text. ``n_anchors`` counts the anchor's positions in a piece."""
    n_windows = len(block.data) - width + 1
    last_windows = block.bounds[1:] - width
    boundaries = np.concatenate([block.bounds[:-1], last_windows + 1])
    batch_results = []
    for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - offset)
        batch_boundaries = (
            boundaries[(boundaries >= offset) & (boundaries < offset + batch_size)]
            - offset
        )
        batch_data = block.data[offset : offset + batch_size + width - 1]
        starts, anchors, n_anchors = _split_batch_into_pieces(
            batch_data, batch_boundaries, width
        )
        batch_results.append((starts + offset, anchors, n_anchors))
    starts, anchors, n_anchors = map(np.concatenate, zip(*batch_results))
    lengths = np.diff(starts, append=n_windows)
    text_idx = arrays.owners(block.by_text(starts))
    is_within_text = starts <= last_windows[text_idx]
    fields = {
        "anchor": anchors.view(np.int64),
        "start": starts - block.bounds[text_idx],
        "n_windows": lengths,
        "n_anchors": n_anchors,
    }
    pieces = pa.record_batch(fields).filter(is_within_text).to_struct_array()
    return {
        "pieces": arrays.to_list_array(block.by_text(starts[is_within_text]), pieces)
    }


def _split_batch_into_pieces(
    data: bytes, boundaries: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's first window, anchor and anchor count. Boundaries start new pieces."""
    hashes = arrays.uint64_windows(data)[:-8] * arrays.GOLDEN_RATIO_64
    ngram_bytes = 8
    while 6 * ngram_bytes <= width:
        left = hashes[:-ngram_bytes]
        hashes = ((left ^ (left >> 29)) + hashes[ngram_bytes:]) * arrays.GOLDEN_RATIO_64
        ngram_bytes *= 2
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    ngrams_per_window = width - ngram_bytes + 1
    while n_compared < ngrams_per_window:
        step = min(n_compared, ngrams_per_window - n_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared += step
    is_new_minimizer = arrays.changes(minimizers)
    is_new_minimizer[boundaries] = True
    starts = np.flatnonzero(is_new_minimizer)
    anchors = hashes[minimizers[starts] & _POSITION_MASK]
    # Periodic text keeps the same anchor indefinitely, so split about once per window length.
    is_new_piece = (
        arrays.changes(anchors)
        | arrays.changes(starts // width)
        | np.isin(starts, boundaries)
    )
    return (
        starts[is_new_piece],
        anchors[is_new_piece],
        np.diff(np.flatnonzero(is_new_piece), append=len(starts)),
    )


def _fetch_pieces(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per candidate piece of each text, in batches of up to a few shards in size."""
    chunk_size = max(1, MAX_SHARD_BYTES // width)
    for batch in batches:
        text_offsets, content = arrays.from_binary_array(batch["text"], np.uint8)
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        parent_idx = batch["wanted"].value_parent_indices().to_numpy()
        for offset in range(0, len(candidates), chunk_size):
            chunk, row_idx = (
                candidates[offset : offset + chunk_size],
                parent_idx[offset : offset + chunk_size],
            )
            starts = text_offsets[row_idx] + chunk["start"].to_numpy()
            ends = starts + chunk["n_windows"].to_numpy() + width - 1
            pieces = [content[start:end].tobytes() for start, end in zip(starts, ends)]
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in ("digest", "n_copies")}
                | {name: chunk[name] for name in ("anchor", "n_lots", "start")}
                | {"piece": pieces}
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows holding either a repeated span or a sorted run of windows to merge across shards."""
    schema = pa.unify_schemas([_SPAN_SCHEMA, _RUN_SCHEMA])
    for rows in frames.iter_shards(batches):
        shard = _Shard(rows, width)
        yield from pa.concat_tables(
            [schema.empty_table(), shard.repeated_spans()], promote_options="default"
        ).to_batches()
        for runs in shard.runs_to_merge():
            yield pa.RecordBatch.from_pylist(runs, schema)


class _Shard:
    """The deduplicated, concatenated pieces of a batch of rows, with repeated windows flagged."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.rows, self.width = rows, width
        encoded = rows["piece"].dictionary_encode()
        self.piece_of_row = encoded.indices.to_numpy()
        self.bounds, self.content = arrays.from_binary_array(
            encoded.dictionary, np.uint8
        )
        self.piece_at = arrays.owners(self.bounds)
        data = self.content.tobytes()

        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array, width) < width)
        is_window = suffix_array + width <= self.bounds[1:][self.piece_at[suffix_array]]
        starts = suffix_array[is_window]
        group_offsets = arrays.run_offsets(group_ids[is_window])
        n_copies = np.bincount(self.piece_of_row, rows["n_copies"].to_numpy()).astype(
            np.int64
        )
        n_occurrences = arrays.segment_sums(
            n_copies[self.piece_at[starts]], group_offsets
        )
        self.repeats_at = np.zeros(len(data), bool)
        self.repeats_at[starts] = np.repeat(n_occurrences > 1, np.diff(group_offsets))
        self.distinct_windows = starts[group_offsets[:-1]]

    def repeated_spans(self) -> pa.Table:
        """Return the spans of each row's text covered by windows that repeat within this shard."""
        edges = np.flatnonzero(np.diff(self.repeats_at, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] - 1 + self.width
        piece_offsets = np.searchsorted(starts, self.bounds)
        counts = np.diff(piece_offsets)[self.piece_of_row]
        span_idx = arrays.concat_ranges(piece_offsets[self.piece_of_row], counts)
        row_idx = arrays.owners(arrays.lengths_to_offsets(counts))
        shift = self._shift_to_text(row_idx)
        digests = self.rows["digest"].take(row_idx)
        return pa.table(
            [digests, starts[span_idx] + shift, ends[span_idx] + shift], _SPAN_SCHEMA
        )

    def runs_to_merge(self) -> Iterator[list[dict]]:
        """Yield each salted anchor's distinct windows in suffix order, partitioned by hash."""
        _, row_of_piece = np.unique(self.piece_of_row, return_index=True)
        row_idx = row_of_piece[self.piece_at[self.distinct_windows]]
        anchors = self.rows["anchor"].to_numpy()
        n_salts = self.rows["n_lots"].to_numpy()
        digests = arrays.from_binary_array(
            self.rows["digest"], LOCATION_DTYPE["digest"]
        )[1]
        data = self.content.tobytes()
        for anchor in np.unique(anchors[n_salts > 1]):
            has_anchor = anchors[row_idx] == anchor
            starts, anchor_rows = self.distinct_windows[has_anchor], row_idx[has_anchor]
            locations = np.empty(len(starts), LOCATION_DTYPE)
            locations["digest"] = digests[anchor_rows]
            locations["start"] = starts + self._shift_to_text(anchor_rows)
            locations["start"][self.repeats_at[starts]] = -1
            hashes = [
                xxhash.xxh32_intdigest(data[start : start + self.width])
                for start in starts.tolist()
            ]
            merge_keys = anchor ^ np.array(hashes) % n_salts[anchor_rows]
            order = np.argsort(merge_keys, kind="stable")
            partitions = np.split(order, arrays.run_offsets(merge_keys[order])[1:-1])
            yield [
                self._run(merge_keys[idx[0]], starts[idx], locations[idx])
                for idx in partitions
            ]

    def _run(self, merge_key: int, starts: np.ndarray, locations: np.ndarray) -> dict:
        """Serialise a run as a row, storing bytes shared by overlapping windows only once."""
        order = np.argsort(starts)
        sorted_starts = starts[order]
        lengths = np.minimum(
            np.diff(sorted_starts, append=len(self.content)), self.width
        )
        packed_starts = np.empty(len(starts), np.int32)
        packed_starts[order] = arrays.lengths_to_offsets(lengths)[:-1]
        data = self.content[arrays.concat_ranges(sorted_starts, lengths)]
        return dict(
            zip(
                _RUN_SCHEMA.names,
                [
                    merge_key,
                    data.tobytes(),
                    packed_starts.tobytes(),
                    locations.tobytes(),
                ],
            )
        )

    def _shift_to_text(self, row_idx: np.ndarray) -> np.ndarray:
        return (
            self.rows["start"].to_numpy()[row_idx]
            - self.bounds[self.piece_of_row[row_idx]]
        )


def _read_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Run]:
    for batch in batches:
        for data, starts, locations in zip(
            batch["data"], batch["starts"], batch["places"]
        ):
            windows = sliding_window_view(np.frombuffer(data.as_py(), np.uint8), width)
            run_windows = (
                windows[np.frombuffer(starts.as_py(), np.int32)]
                .view(f"S{width}")
                .ravel()
            )
            yield Run(
                run_windows, np.frombuffer(locations.as_py(), LOCATION_DTYPE).copy()
            )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one sorted list per text."""
    window_prefix = (
        "PARTITION BY digest ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS opens"
        )
        .selectExpr(
            "*",
            "count_if(opens) OVER (PARTITION BY digest ORDER BY start, end) AS number",
        )
        .groupBy("digest", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    kept_bytes = [None] * len(texts)
    kept_text = [None] * len(texts)
    for row_idx in np.flatnonzero(texts.is_valid()):
        data = texts[row_idx].as_buffer().to_pybytes()
        edges = [
            0,
            *(offset for span in repeats[row_idx].as_py() for offset in span.values()),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(edges[::2], edges[1::2])]
        kept_bytes[row_idx] = b"".join(parts)
        kept_text[row_idx] = "".join(part.decode(errors="ignore") for part in parts)
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(kept_text, pa.string())]
    return pa.StructArray.from_arrays(columns, ["kept_bytes", "kept_text"])
