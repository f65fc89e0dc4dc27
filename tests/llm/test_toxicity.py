"""Toxicity tests: index vs. brute-force scoring, and held-out accuracy. Insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpora
from wellpanel.llm import arrays, jobs
from wellpanel.llm.block_max import BlockMaxIndex
from wellpanel.llm.toxicity import fit_toxicity_model, score_toxicity
from wellpanel.sources.tables import read_table

INSULTS = ["zwyx", "quvvy", "wuzzq"]
LABELS_SCHEMA = "doc_id long, toxic int"


def random_toxic_text(rng: random.Random, n_words: int) -> str:
    return " ".join([corpora.random_text(rng, n_words), *rng.choices(INSULTS, k=3)])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        random_toxic_text(rng, 60) if n % 8 == 0 else corpora.random_text(rng, 60)
        for n in range(800)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, [*texts, None]), "toxic"
    )
    labels_df = spark.createDataFrame([*labels, (800, 0)], LABELS_SCHEMA)
    return fit_toxicity_model(docs.union(docs), labels_df, examples_per_label=200)


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_block_max_index_returns_exact_top_k_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 9, (1500, 40)) / 8 * (rng.random((1500, 40)) < 0.08)
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    rows, terms = np.nonzero(matrix)
    offsets = arrays.lengths_to_offsets((matrix > 0).sum(axis=1))
    index = BlockMaxIndex(offsets, terms, matrix[rows, terms], 40)
    for query in matrix[::15]:
        scores = matrix @ query
        top_ids = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        hit_ids, hit_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (hit_ids.tolist(), hit_scores.tolist()) == (
            top_ids.tolist(),
            scores[top_ids].tolist(),
        )


def test_scores_and_evidence_separate_toxic_from_clean_and_edge_case_texts(
    spark, model
):
    rng = random.Random(1)
    toxic_texts = [
        random_toxic_text(rng, 40).upper(),
        "fine " * 400_000 + " ".join(INSULTS * 3000),
    ]
    texts = [*toxic_texts, corpora.random_text(rng, 40), *corpora.EDGE_CASE_TEXTS]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, texts), "score")
    rows = score_toxicity(docs, model).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    assert all(0.9 < row.score <= 1 for row in rows[:2])
    assert all(0 <= row.score < 0.05 for row in rows[2:])
    assert [(example.doc_id % 8, example.toxic) for example in rows[0].evidence] == [
        (0, 1)
    ] * 10
    assert [row.evidence for row in rows if not row.text] == [[]] * 3


def test_learns_shared_prefix_from_two_examples_without_overfitting_repeated_word(
    spark,
):
    rng = random.Random(2)

    def make_prefixed_words() -> str:
        return " ".join(f"zwyxq{corpora.random_text(rng, 1)}" for _ in range(4))

    texts = [corpora.random_text(rng, 60) for _ in range(18)]
    texts[:2] = [f"{text} {make_prefixed_words()} {'well ' * 50}" for text in texts[:2]]
    labels_df = spark.createDataFrame(
        [(n, int(n < 2)) for n in range(len(texts))], LABELS_SCHEMA
    )
    unseen = [
        f"{corpora.random_text(rng, 60)} {suffix}"
        for suffix in (make_prefixed_words(), "well " * 50)
    ]
    docs = corpora.documents(spark, [*texts, *unseen])
    *_, prefix_row, repeated_word_row = score_toxicity(
        docs, fit_toxicity_model(docs, labels_df)
    ).collect()
    assert prefix_row.score > 0.5 and repeated_word_row.score < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 1)]])
def test_returns_scores_with_insufficient_labels(spark, labels):
    docs = corpora.documents(spark, ["some words", None])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    (score,) = {round(row.score, 6) for row in score_toxicity(docs, model).collect()}
    assert score == {0: 0, 1: 0.333333, 2: 0.75}[len(labels)]
    assert score_toxicity(corpora.documents(spark, []), model).collect() == []


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        jobs.document_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall, precision, bias = held_out_df.selectExpr(
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(score - toxic)",
    ).first()
    assert recall > 0.9 and precision > 0.9 and abs(bias) < 0.02
