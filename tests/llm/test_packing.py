"""Tests for sequence packing against a reference that tokenizes and packs one item at a time."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel.llm import jobs
from wellpanel.llm.bin_plan import BinPlan
from wellpanel.llm.packing import tokenize_and_split, pack, assemble_sequences
from wellpanel.llm.stretches import get_tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(jobs.WORD_TOKENIZER)


def reference_bin_loads(sizes: list[int], capacity: int) -> list[int]:
    """Pack items one at a time and return the sorted bin loads."""
    large_sizes = sorted(size for size in sizes if 3 * size > capacity)
    loads = []
    while large_sizes:
        loads.append(large_sizes.pop())
        if candidates := [size for size in large_sizes if size + loads[-1] <= capacity]:
            large_sizes.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for size in sorted((size for size in sizes if 3 * size <= capacity), reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + size <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    return sorted(loads)


def validated_bin_loads(placements) -> list[int]:
    """Assert that (bin, offset, size) placements are contiguous and return the sorted bin loads."""
    loads = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    return sorted(loads.values())


def reference_pieces(path: str, texts: dict, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append((doc_id, piece, start, len(piece_ids), piece_ids.tobytes()))
    return pieces


@given(st.lists(st.integers(1, 30) | st.integers(1, 12), max_size=120))
@settings(deadline=None, database=None)
def test_bin_plan_from_counts_matches_item_by_item_packing(sizes):
    sizes.sort()
    ranks = [i - sizes.index(size) for i, size in enumerate(sizes)]
    bins, offsets = BinPlan(Counter(sizes), 30).places(
        np.array(sizes, int), np.array(ranks, int)
    )
    assert validated_bin_loads(zip(bins, offsets, sizes)) == reference_bin_loads(
        sizes, 30
    )


def test_bin_plan_is_near_optimal_for_trillions_of_items():
    counts = {size: 10**12 // size for size in range(1, 4097)}
    lower_bound = sum(size * count for size, count in counts.items()) / 4096
    assert lower_bound <= BinPlan(counts, 4096).n_bins < 1.0001 * lower_bound


def test_pieces_match_reference_tokenizer_and_reassemble(spark, path):
    rng = random.Random(0)
    length_cases = ["a " * 63, "a " * 64, corpora.random_text(rng, 40_000)]
    texts = [
        *corpora.make_tokenizer_edge_cases(rng),
        *corpora.EDGE_CASE_TEXTS,
        *length_cases,
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts), "pieces", "length"
    )
    packed = pack(tokenize_and_split(docs, path, end_id=1, capacity=64), capacity=64)
    rows = packed.collect()
    expected = reference_pieces(path, dict(enumerate(texts)), 64)
    assert_same_rows([(*row[:4], bytes(row.ids)) for row in rows], expected)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        assembled[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert max(map(len, assembled.values())) == 4 * 64


def test_packs_duplicate_rows_and_leaves_null_or_zero_lengths_unassigned(spark):
    lengths = [*[3] * 500, 10, 6, 4, None, 0]
    df = spark.createDataFrame([(n,) for n in lengths], "length int")
    rows = pack(corpora.with_conflicting_columns(df, "offset"), capacity=10).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert [p[:2] for p in placements if not p[2]] == [(None, None)] * 2
    assert validated_bin_loads(p for p in placements if p[2]) == reference_bin_loads(
        lengths[:-2], 10
    )
    with pytest.raises(ValueError, match="capacity"):
        pack(df, capacity=9)


def test_null_or_zero_length_rows_produce_no_sequence(spark):
    rows = [(1, 0, 1, b"abcd"), (2, 0, 0, b""), (3, 0, None, None)]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, ids binary"
    )
    assert [row[:2] for row in assemble_sequences(pack(pieces)).collect()] == [
        (0, b"abcd")
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert (
        pack(tokenize_and_split(corpora.documents(spark, []), path, end_id=1)).collect()
        == []
    )


def test_packing_layout_job_covers_every_document(spark, small_dir, path):
    rows = jobs.packing_layout(spark, small_dir).collect()
    pieces = reference_pieces(path, corpora.load_texts(small_dir), 4096)
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    loads = validated_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_bin_loads([piece[3] for piece in pieces], 4096)
