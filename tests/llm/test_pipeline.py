"""Tests for each stage of the corpus pipeline. The injected email address is fake."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm import corpora


def run_pipeline(spark, docs, data_dir) -> dict[str, list]:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: spark.read.parquet(str(data_dir / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {n: corpora.random_text(rng, 150) for n in range(30)}
    passage, first, second, third = (corpora.random_text(rng, 100) for _ in range(4))
    dirty_texts = {
        **{100: None, 101: "12345 !!", 102: "это совсем другой язык"},
        **{
            103: clean_texts[0],
            104: corpora.apply_random_edits(rng, clean_texts[1], 1),
        },
        **{
            105: f"{first}.{passage}",
            106: f"{passage}!{second}",
            107: "ab ka lo " * 200,
        },
        108: f"{third} ann@example.org",
    }
    texts = clean_texts | dirty_texts
    docs = corpora.documents(
        spark, [*texts.values()], [*texts], ["xx"] * 29 + [None] * 10
    )
    docs = corpora.with_conflicting_columns(
        docs, "score", "repeats", "others", "component_id"
    )
    *filter_outputs, chunks = run_pipeline(spark, docs, tmp_path).values()

    for rows in filter_outputs:
        corpora.assert_conflicting_columns_preserved(rows)
        assert all(
            list(row.asDict()) == docs.columns and row.score == "mine" for row in rows
        )
        assert all(row.n_chars == len(row.text) for row in rows)
    stage_texts = [{row.doc_id: row.text for row in rows} for rows in filter_outputs]
    assert stage_texts[0] == {
        n: text for n, text in texts.items() if n not in (100, 101, 102)
    }
    assert stage_texts[1] == {
        n: text for n, text in stage_texts[0].items() if n not in (103, 104)
    }
    assert stage_texts[2] == clean_texts | {
        105: f"{first}.",
        106: f"!{second}",
        108: dirty_texts[108],
    }
    assert stage_texts[3] == stage_texts[2] | {108: f"{third} [EMAIL]"}
    assert sorted(chunk.doc_id for chunk in chunks) == sorted(stage_texts[3])
    assert all(
        len(chunk.ids) == 4 * chunk.length <= 4 * (4096 - chunk.offset)
        for chunk in chunks
    )


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark):
    rng = random.Random(1)
    unquoted, quoted, too_short = (
        corpora.random_text(rng, n_words) for n_words in (51, 51, 50)
    )
    single_letter_words = " ".join(rng.choices("abcdefgh", k=51))
    long_word = "".join(rng.choices("abcdefgh", k=400))
    assert max(len(passage.encode()) for passage in (unquoted, quoted, too_short)) < 390
    cases = [
        (f"one {unquoted} two", "one  two"),
        (unquoted.replace(" ", "\n") + " three", " three"),
        (f'four "{quoted}".', 'four "".'),
        (f"five.{quoted}!six", "five.!six"),
        (f"seven {single_letter_words}", "seven "),
        (single_letter_words, None),
        (f"1{long_word}2", "12"),
        (f"3{long_word}4", "34"),
        *(
            (text, text)
            for text in (f"eight. {too_short} nine", f"ten. {too_short} none")
        ),
    ]
    docs = corpora.documents(spark, [text for text, _ in cases])
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    expected = {
        n: cleaned_text for n, (_, cleaned_text) in enumerate(cases) if cleaned_text
    }
    assert {row.doc_id: row.text for row in rows} == expected


def test_empty_table_produces_no_rows_at_any_stage(spark, tmp_path):
    assert (
        list(run_pipeline(spark, corpora.documents(spark, []), tmp_path).values())
        == [[]] * 5
    )
