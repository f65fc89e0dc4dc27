"""Tests for language identification: n-gram kernel correctness and held-out accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, when

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel.llm import jobs
from wellpanel.llm.frames import stratified_sample
from wellpanel.llm.language import NgramMatrix, fit_language_model, identify_language

ALPHABETS = {"aa": "aeioklmn", "bb": "aeioprst", "cc": "αβγδεζ"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = rng.choices(list(ALPHABETS), [8, 1, 1], k=400)
    texts = [
        corpora.random_text(rng, rng.randint(3, 80), ALPHABETS[lang]) for lang in langs
    ]
    docs = corpora.documents(
        spark, [*texts, None, "42", "kal"], langs=[*langs, "x", "y", None]
    )
    return fit_language_model(docs, texts_per_language=60, n_landmarks=45)


def test_kernel_is_cosine_similarity_of_ngram_sets():
    texts = ["Banana", "bandana", "é", "a\x00a", "ab", "NAB é", "banana"]
    encoded = [text.lower().encode() for text in texts]
    sets = [
        {data[i : i + n] for n in (1, 2, 3, 4) for i in range(len(data))}
        for data in encoded
    ]
    expected = [[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets] for a in sets]
    matrix = NgramMatrix.of(corpora.make_text_block(texts))
    vocabulary = np.unique(matrix.grams)
    assert np.allclose(
        matrix.times(vocabulary, matrix.transposed(vocabulary)), expected
    )


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rng = random.Random(1)
    padded_text = "1 " * 1_000_000 + corpora.random_text(rng, 200, ALPHABETS["bb"])
    cases = [
        (corpora.random_text(rng, 30, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    cases += [
        cases[0],
        (padded_text, "bb"),
        (None, "und"),
        ("", "und"),
        ("12 ?! 😀", "und"),
    ]
    docs = corpora.documents(
        spark, [text for text, _ in cases], ids=[None] * len(cases)
    )
    rows = identify_language(
        corpora.with_conflicting_columns(docs, "score"), model
    ).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    assert model.languages == list(ALPHABETS)
    assert [(row.text, row.lang_pred) for row in rows] == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.7 < row.score <= 1
        for row in rows
    )


def test_unknown_script_scores_low(model):
    assert (
        model.predict(corpora.make_text_block(["это совсем другой язык, не из тех"]))[
            "score"
        ]
        < 0.2
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = corpora.documents(spark, [])
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert identify_language(corpora.documents(spark, ["word"]), model).first()[
        -2:
    ] == ("und", 0)


def test_stratified_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "int(id < 20) AS label", "string(least(id, 6000)) AS text"
    )
    sample, label_counts = stratified_sample(df, "text", 50)
    assert label_counts == {0: 8980, 1: 20}
    assert dict(sample.groupBy("label").agg(count_distinct("text")).collect()) == {
        0: 50,
        1: 20,
    }
    assert_same_rows(sample, stratified_sample(df.repartition(5), "text", 50)[0])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = jobs.read_documents(spark, medium_dir)
    masked_df = docs.withColumn(
        "lang", when(jobs.is_held_out(), "leak").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        jobs.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
