"""Tests for prefix forest and MaxScore search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel import runtime
from wellpanel.llm import jobs, jobs_sql
from wellpanel.llm.maxscore import InvertedIndex, quantise, top_k
from wellpanel.llm.prefix_forest import nearest_neighbours
from wellpanel.sources.tables import read_table

EDGE_CASE_VECTORS = [
    *[
        (0, [1.0, 0.0]),
        (1, [0.5, 0.5]),
        (2, [0.5, -0.5]),
        (2, [0.5, -0.5]),
        (3, [-1.0]),
    ],
    *[
        (4, [0.0, 0.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
    ],
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(
        3
    )


def brute_force_top_k(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    hits = []
    for query in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query]).sum(axis=1)
        top_ids = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ][:k]
        hits += [
            (query, rank, row, scores[row].item())
            for rank, row in enumerate(top_ids, 1)
        ]
    return hits


def assert_recall_and_exact_scores(
    actual, matrix: np.ndarray, query_stride: int
) -> None:
    actual, expected = sorted(map(tuple, actual.collect())), brute_force_top_k(
        matrix, query_stride, 20
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        score == pytest.approx(matrix[q] @ matrix[r], rel=1e-12)
        for q, _, r, score in actual
    )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_neighbour_job_meets_recall_target(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert_recall_and_exact_scores(
        jobs.embedding_neighbours(spark, small_dir), matrix, 20
    )


def test_recall_across_many_leaves_with_clusters_unequal_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    clustered = centres + rng.normal(0, 0.3, centres.shape)
    matrix = (
        (clustered * rng.uniform(0.7, 1.3, (3000, 1))).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    options = {
        "leaf_rows": 200,
        "sample_rows": 500,
        "pilot_queries": 100,
        "trees_per_pass": 12,
    }
    actual = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), **options)
    assert_recall_and_exact_scores(actual, matrix, 10)


def test_handles_many_identical_queries_with_small_arrow_batches(spark):
    matrix = (
        np.random.default_rng(1).normal(size=(400, 8)).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    with runtime.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = nearest_neighbours(df, df, n_trees=6, leaf_rows=50)
    assert_recall_and_exact_scores(actual, matrix, 1)


def test_forest_excludes_invalid_and_zero_vectors(spark):
    df = corpora.with_conflicting_columns(
        make_vectors_df(spark, EDGE_CASE_VECTORS), "score", "vector"
    )
    actual = nearest_neighbours(
        df, df.filter("vec_id IN (0, 4, 5, 6, 7, 8)"), n_trees=4
    )
    assert_same_rows(actual, [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_VECTORS[:1]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    df = make_vectors_df(spark, rows)
    assert nearest_neighbours(df, df, n_trees=2).collect() == []
    assert top_k(quantise(df), quantise(df)).collect() == []


@given(
    st.integers(0, 2**32),
    st.sampled_from([0.1, 0.4, 1.0]),
    st.sampled_from([3, 100, 2**30]),
)
@settings(deadline=None, database=None, max_examples=60)
def test_maxscore_is_exact_on_sparse_and_dense_signed_weights(
    seed, density, max_weight
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-max_weight, max_weight, (80, 7)) * (
        rng.random((80, 7)) < density
    )
    terms = [np.flatnonzero(row) for row in matrix]
    weights = [row[row != 0] for row in matrix]
    index = InvertedIndex(
        pa.table({"id": range(80), "terms": terms, "weights": weights})
    )
    actual = [
        (query, rank, *hit)
        for query in range(0, 80, 9)
        for rank, hit in enumerate(
            zip(*index.search(terms[query], weights[query], 3, query)), 1
        )
    ]
    assert actual == brute_force_top_k(matrix, 9, 3)


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (900, 6))
    matrix[::3] = matrix[0]
    df = quantise(make_vectors_df(spark, list(enumerate((matrix / 256).tolist()))))
    actual = top_k(df, df.filter("vec_id % 10 = 0"), shard_rows=200, block_queries=40)
    assert_same_rows(actual, brute_force_top_k(matrix, 10, 5))


def test_exact_search_includes_zero_vectors_and_saturates_on_overflow(spark):
    rows = [*EDGE_CASE_VECTORS, (9, [3e38, 0.0]), (10, [-0.001, 0.0])]
    df = quantise(
        corpora.with_conflicting_columns(
            make_vectors_df(spark, rows), "terms", "vector"
        )
    )
    actual = top_k(df, df.filter("vec_id IN (0, 5, 6, 7, 8)"), k=9, shard_rows=2)
    scores = [(9, 2**63 - 1), (1, 32768), (2, 32768), (4, 0), (10, -256), (3, -65536)]
    assert_same_rows(actual, [(0, rank, *hit) for rank, hit in enumerate(scores, 1)])


def test_exact_search_job_matches_reference_sql(spark, small_dir):
    expected = corpora.run_duckdb_query(jobs_sql.QUANTISED_TOP_MATCHES, small_dir)
    assert_same_rows(jobs.quantised_top_matches(spark, small_dir), expected)
