"""Tests for repeated passage detection against brute-force sliding window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel.llm import jobs
from wellpanel.llm.repeats import find_repeats, remove_repeats
from wellpanel.llm.suffix_array import build_lcp_array, build_suffix_array

LETTERS = re.compile(r"[0-9A-Za-z\xc0-\u1fff\u3000-\U0010ffff]+")


def brute_force_repeats(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + width)
                )
        result.append(spans)
    return result


def count_passages(texts: list[str], n_words: int = 51) -> list[int]:
    """Count merged spans of repeated n-grams per text, with or without surrounding punctuation."""

    def extract_ngrams(text: str) -> list[tuple]:
        words = list(re.finditer(r"\S+", text))
        parts = [list(LETTERS.finditer(text, *word.span())) or [word] for word in words]
        return [
            (start, end, " ".join(text[start:end].split()))
            for first, last in enumerate(range(n_words - 1, len(words)))
            for start in {words[first].start(), parts[first][-1].start()}
            for end in {words[last].end(), parts[last][0].end()}
        ]

    ngram_counts = Counter(
        ngram for text in texts for _, _, ngram in extract_ngrams(text)
    )
    passage_counts = []
    for text in texts:
        count, max_end = 0, -1
        for start, end, ngram in sorted(extract_ngrams(text)):
            if ngram_counts[ngram] > 1:
                count = count + (start > max_end)
                max_end = max(max_end, end)
        passage_counts.append(count)
    return passage_counts


def remove_spans(text: str, spans: list[tuple[int, int]]) -> bytes:
    data = text.encode()
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def collect_repeat_spans(spark, texts, **options) -> list[list[tuple[int, int]]]:
    rows = (
        find_repeats(corpora.documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.repeats] for row in rows]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=300), st.integers(1, 12)
)
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(values, limit):
    data = bytes(values) * 2
    suffix_array = build_suffix_array(data)
    suffixes = [data[i:] for i in suffix_array]
    assert suffixes == sorted(data[i:] for i in range(len(data)))
    lcp = [len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array, limit).tolist() == [
        min(n, limit) for n in lcp
    ]


@pytest.mark.parametrize("n_words", [3, 12])
def test_repeated_word_ngrams_match_brute_force(spark, large_scale, n_words):
    rng = random.Random(n_words)
    spaces = [" ", " ", "\n\n", "\xa0", "\u3000"]
    words = ["a", "éb"] if n_words > 3 else corpora.random_text(rng, 12).split()
    texts = [
        "".join(
            rng.choice(words) + rng.choice(spaces) for _ in range(rng.randrange(50))
        ).strip()
        for _ in range(80)
    ]
    texts += [None, "", "- " * 30, *[corpora.random_text(rng, 20)] * 2]

    def extract_ngrams(text: str | None) -> list[tuple]:
        word_spans = [word.span() for word in re.finditer(r"\S+", text or "")]
        return [
            (
                tuple(text[start:end].split()),
                len(text[:start].encode()),
                len(text[:end].encode()),
            )
            for (start, _), (_, end) in zip(word_spans, word_spans[n_words - 1 :])
        ]

    ngram_counts = Counter(
        ngram for text in texts for ngram, _, _ in extract_ngrams(text)
    )
    expected = [[] for _ in texts]
    for text, spans in zip(texts, expected):
        for ngram, start, end in extract_ngrams(text):
            if ngram_counts[ngram] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
                )
    assert collect_repeat_spans(spark, texts, min_words=n_words) == expected


def test_minimum_repeat_length_is_inclusive(spark):
    passage = corpora.random_text(random.Random(0), 300, "abcdefgh")
    long_enough = passage[:400]
    too_short = passage[500:899]
    texts = [f"1{long_enough}2", f"33{long_enough}", f"4{too_short}5", f"6{too_short}7"]
    partial_overlaps = [passage[900:1150], passage[1150:1400], passage[900:1400]]
    assert collect_repeat_spans(spark, texts + partial_overlaps) == [
        [(1, 401)],
        [(2, 402)],
        [],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("width", "anchor_pieces"), [(8, 2), (50, 1), (400, 3), (400, 256)]
)
def test_spans_match_brute_force_regardless_of_anchor_sharding(
    spark, width, anchor_pieces
):
    rng = random.Random(width)
    common = corpora.random_text(rng, 45)
    original = corpora.random_text(rng, 300)
    contexts = [corpora.random_text(rng, 20) for _ in range(14)]
    texts = [
        *(rng.choice(contexts) + common + rng.choice(contexts) for _ in range(40)),
        *(corpora.apply_random_edits(rng, original, 3) for _ in range(8)),
        *("a" * 400, "b" * 401, "xyz" * 500, "é" * 333, original + original[:450]),
        *corpora.EDGE_CASE_TEXTS,
    ]
    expected = brute_force_repeats(texts, width)
    assert (
        collect_repeat_spans(spark, texts, min_bytes=width, anchor_pieces=anchor_pieces)
        == expected
    )


def test_handles_very_long_texts_and_large_duplicate_groups(spark, large_scale):
    rng = random.Random(1)
    long_text = corpora.random_text(rng, 400_000, "abcdefgh")
    duplicate = corpora.random_text(rng, 90, "xyz")
    texts = [long_text, "#" + long_text[-500:], "ab" * 600_000, *[duplicate] * 200]
    n = len(long_text)
    expected = [
        [(n - 500, n)],
        [(1, 501)],
        [(0, 1_200_000)],
        *[[(0, len(duplicate))]] * 200,
    ]
    assert collect_repeat_spans(spark, texts) == expected


def test_removal_drops_partial_utf8_characters_and_handles_nulls_and_duplicates(spark):
    texts = ["<é12345678ñ>", "(ĩ12345678ò)", None, "repeated row", "repeated row"]
    docs = corpora.documents(spark, texts, ids=[1, None, 2, 3, 3])
    rows = remove_repeats(
        corpora.with_conflicting_columns(docs, "repeats"), min_bytes=8
    ).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [(row.doc_id, bytes(row.kept_bytes), row.kept_text) for row in rows],
        [
            (1, b"<\xc3\xb1>", "<>"),
            (None, b"(\xc4\xb2)", "()"),
            (2, b"", ""),
            *[(3, b"", "")] * 2,
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(corpora.documents(spark, [])).collect() == []


def test_job_output_matches_brute_force(spark, small_dir):
    texts = corpora.load_texts(small_dir)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_repeats(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        kept_bytes = remove_spans(text, spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    expected = [
        (*row, n) for row, n in zip(expected, count_passages(list(texts.values())))
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_job_counts_passages_over_50_words_below_byte_removal_threshold(
    spark, any_scale, tmp_path
):
    rng = random.Random(2)
    rare, common, too_short, long = (
        corpora.random_text(rng, n, "abcdefgh") for n in (51, 55, 50, 90)
    )
    assert len(rare) < 390 and len(common) < 390 and len(long) > 400
    texts = [
        f'a "{rare}." b',
        f"{rare} c d {common}",
        f"e {too_short} f",
        f"g {too_short} h",
        None,
    ]
    texts += [f"({long})", f"[{long}]", *(f"{n} {common} {n}" for n in range(60))]
    corpora.documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_repeated_passages for row in rows] == [1, 2, 0, 0, 0, 1, 1, *[1] * 60]
    assert [row.n_removed for row in rows] == [
        0,
        0,
        0,
        0,
        0,
        len(long),
        len(long),
        *[0] * 60,
    ]
