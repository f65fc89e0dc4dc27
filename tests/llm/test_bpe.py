"""Tests for the lexicon tokenizer, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm import corpora
from wellpanel.llm import arrays, jobs
from wellpanel.llm.bpe import LexiconTokenizer, word_counts
from wellpanel.llm.merges import ByteVocabulary
from wellpanel.llm.stretches import get_tokenizer_path
from wellpanel.llm.transducer import Transducer, compile_transducer


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def to_mmap_transducer(lexicon, output_dir) -> Transducer:
    (output_dir / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(output_dir / "lexicon"))


def test_transducer_returns_ids_only_for_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    lexicon = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    n_ids, ids = to_mmap_transducer(lexicon, tmp_path).look_up(
        *arrays.from_binary_array(pa.array(words), np.uint8)
    )
    actual = arrays.to_list_array(arrays.lengths_to_offsets(n_ids), ids).tolist()
    assert actual == [lexicon.get(word, []) for word in words]


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert (
        to_mmap_transducer(lexicon, tmp_path).n_arcs == len("wt" "alk" "ing" "ed") + 1
    )


@pytest.mark.parametrize("n_words", [0, 300])
def test_encoding_matches_reference_and_round_trips_for_any_lexicon(
    spark, path, library, n_words
):
    rng = random.Random(n_words)
    long_words = [
        "a" * 3001,
        corpora.random_text(rng, 9000).replace(" ", ""),
        " " * 500,
        "=" * 70,
    ]
    texts = [
        *corpora.make_tokenizer_edge_cases(rng),
        *corpora.EDGE_CASE_TEXTS,
        *long_words,
        "word and, " * 150_000,
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts), "ids", "decoded"
    )
    tokenizer = LexiconTokenizer.compile(docs, path, n_words=n_words)
    rows = tokenizer.decode(tokenizer.encode(docs)).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference(spark, path, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=rng.randint(0, 8))
        for _ in range(500)
    ]
    tokenizer = LexiconTokenizer.compile(corpora.documents(spark, []), path)
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 64]]], "ids array<int>"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, [], [64]]
    ]
    assert [row.decoded for row in tokenizer.decode(df).collect()] == expected
    assert tokenizer.encode(corpora.documents(spark, [])).collect() == []


def test_invalid_utf8_becomes_replacement_character(spark, path):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    encoded = LexiconTokenizer.compile(docs, path).encode(docs, and_decode=True)
    assert encoded.select("decoded").collect() == [("a\ufffdb",)]


def test_lexicon_contains_most_frequent_words(spark, path, tmp_path):
    docs = corpora.documents(spark, ["c b b a a d d d"])
    LexiconTokenizer.compile(
        docs, path, n_words=2, lexicon_path=str(tmp_path / "two-words")
    )
    lexicon = Transducer(str(tmp_path / "two-words"))
    n_ids, _ = lexicon.look_up(
        *arrays.from_binary_array(pa.array([" a", " b", "c", " d"]), np.uint8)
    )
    assert n_ids.tolist() == [1, 0, 0, 1]


def test_word_counts_aggregate_across_documents(spark, path):
    docs = corpora.documents(spark, ["it's it's, it", None, "it\n\nit"])
    counts = {
        bytes(word): n for word, n in word_counts(docs, ByteVocabulary(path)).collect()
    }
    assert counts == Counter({b"it": 3, b" it": 2, b"'s": 2, b",": 1, b"\n": 2})


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(get_tokenizer_path(jobs.WORD_TOKENIZER))


def test_round_trip_job_digests_match_reference(spark, small_dir, library):
    expected = []
    for doc_id, text in corpora.load_texts(small_dir).items():
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_round_trip(spark, small_dir), expected)
