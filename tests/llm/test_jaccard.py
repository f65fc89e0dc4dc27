"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel.llm import jobs, jobs_sql
from wellpanel.llm.jaccard import drop_near_duplicates, similarity_groups
from wellpanel.llm.prefix_tree import PrefixTree, TokenSet


def brute_force_groups(
    texts, width=5, threshold=0.75
) -> list[tuple[int, int, int, int]]:
    """Return the id, shingle count, connected component and link count of each text."""
    sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    component, n_links = list(range(len(sets))), [0] * len(sets)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and b and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            low, high = sorted((component[i], component[j]))
            component = [low if label == high else label for label in component]
    return list(zip(range(len(sets)), map(len, sets), component, n_links))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a large cluster with outliers, an edit chain, a shared passage, and small clusters."""
    rng = random.Random(0)
    original = corpora.random_text(rng, 120)
    passage = corpora.random_text(rng, 60)
    chain = [corpora.random_text(rng, 80)]
    for _ in range(30):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 2))
    base_texts = [corpora.random_text(rng, rng.randint(1, 70)) for _ in range(40)]
    texts = [
        *(
            corpora.apply_random_edits(
                rng, original, rng.choice([0, 1, 1, 1, 1, 2, 4, 5])
            )
            for _ in range(160)
        ),
        *(
            f"{passage} {corpora.random_text(rng, rng.randint(5, 19))}"
            for _ in range(40)
        ),
        *(corpora.apply_random_edits(rng, text, 1).upper() for text in base_texts),
        *(
            *chain,
            *base_texts,
            *base_texts[:5],
            *[original] * 60,
            *corpora.EDGE_CASE_TEXTS,
        ),
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
@settings(deadline=None, database=None)
def test_prefix_tree_search_matches_brute_force(samples, threshold):
    sets = [
        TokenSet(sorted(s), len(s) + n_unique, n, n, 1)
        for n, (s, n_unique) in enumerate(samples)
    ]
    tree = PrefixTree(sets, threshold)
    for probe in sets:
        overlaps = [(other, len({*probe.tokens} & {*other.tokens})) for other in sets]
        expected = [
            other
            for other, n in overlaps
            if n >= threshold * (probe.size + other.size - n)
        ]
        assert sorted(tree.similar(probe)) == sorted(expected)


@pytest.mark.parametrize("block_sets", [8, 100, 512])
def test_groups_match_brute_force_for_any_block_size(spark, texts, block_sets):
    groups = similarity_groups(corpora.documents(spark, texts), block_sets=block_sets)
    expected = [row[:3] for row in brute_force_groups(texts)]
    assert_same_rows(groups.select("doc_id", "n_shingles", "component_id"), expected)


def test_variants_are_grouped_transitively_through_original(spark):
    rng = random.Random(3)
    original = corpora.random_text(rng, 150)
    texts = [
        *(
            corpora.apply_random_edits(rng, original, rng.choice([4, 5]))
            for _ in range(700)
        ),
        original,
    ]
    groups = similarity_groups(corpora.documents(spark, texts), block_sets=64)
    expected = [row[:3] for row in brute_force_groups(texts)]
    assert_same_rows(groups.select("doc_id", "n_shingles", "component_id"), expected)


def test_link_counts_are_exact_with_custom_settings(spark, large_scale, texts):
    options = {
        "shingle_words": 3,
        "threshold": 0.8,
        "count_links": True,
        "block_sets": 32,
    }
    groups = similarity_groups(corpora.documents(spark, texts), **options)
    actual = groups.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_same_rows(actual, brute_force_groups(texts, 3, 0.8))


def test_threshold_is_inclusive_and_edge_cases_get_expected_groups(spark):
    long_text = corpora.random_text(random.Random(1), 300_000)
    rows = [
        (9, "a b c d e f g h", 4, 5),
        (5, "A b\tc\nd  e f g", 3, 5),
        (None, "a b c d e f g", 3, 5),
        (1, "a b c d e f", 2, 1),
        *[(2, "É", 1, 2), (3, "é", 1, 3), (3, "é", 1, 3), (None, "no id", 1, None)],
        *[(6, "", 0, 6), (7, None, 0, 7), (8, "", 0, 8)],
        *[(11, long_text, 299_996, 10), (10, f"{long_text} more", 299_997, 10)],
    ]
    docs = corpora.documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    groups = similarity_groups(
        corpora.with_conflicting_columns(docs, "component_id")
    ).collect()
    corpora.assert_conflicting_columns_preserved(groups)
    assert_same_rows(
        [(g.doc_id, g.text, g.n_shingles, g.component_id) for g in groups], rows
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = corpora.random_text(random.Random(2), 100)
    docs = corpora.documents(
        spark,
        [text, text, f"{text} end", "other", "other", None, ""],
        [4, 4, 7, 1, 2, 5, 6],
    )
    deduped = drop_near_duplicates(
        corpora.with_conflicting_columns(docs, "component_id")
    ).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 4, 5, 6]
    assert {row.component_id for row in deduped} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(corpora.documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    expected = corpora.run_duckdb_query(jobs_sql.NEAR_DUPLICATE_GROUPS, small_dir)
    assert_same_rows(jobs.near_duplicate_groups(spark, small_dir), expected)
