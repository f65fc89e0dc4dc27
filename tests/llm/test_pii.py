"""Tests for PII detection and masking. All names, addresses, numbers and credentials are fake."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm import corpora
from wellpanel.llm import jobs, pii
from wellpanel.llm.pii_examples import generate_synthetic_examples
from wellpanel.llm.pii_patterns import pattern_spans
from wellpanel.llm.pii_tokens import Tokens
from wellpanel.llm.skip_chain import Graph, SkipChainCrf

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return pii.fit_tagger_to_corpus(jobs.read_documents(spark, medium_dir))


def extract_entities(tagger, *texts: str) -> list[list[str]]:
    _, spans = pii.find_spans(corpora.make_text_block(texts), tagger)
    return [
        [text[start:end] for _, start, end in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"a@@.._+-( )19é",
        "b.c",
        "255",
        "256",
        "007",
        "1.2.",
        "+1 555",
        "4111 1111 ",
        "1" * 8,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 16))) for _ in range(20_000)]
    expected = [reference_spans(text) for text in texts]
    assert [pattern_spans(text) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert pattern_spans("7" * 300_000 + "@" + "a" * 300_000) == []


@pytest.mark.parametrize(("skips", "tolerance"), [([], 0.01), ([(0, 3), (1, 4)], 0.05)])
def test_crf_marginals_match_exact_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    chain_edges = (np.arange(4), np.arange(1, 5))
    skip_edges = tuple(np.array(skips, int).reshape(-1, 2).T)
    graph = Graph(
        np.arange(5)[None], np.ones((3, 5), bool), [chain_edges], [skip_edges]
    )
    crf = SkipChainCrf(
        np.arange(5), rng.normal(size=(3, 6)), rng.normal(0, 0.6, (2, 3, 3))
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_score = sum(
            p[labels[a], labels[b]].sum()
            for p, (a, b) in zip(crf.potentials, graph.edges)
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + edge_score
        )
    assert np.allclose(crf.marginals(graph), exact / exact.sum(axis=0), atol=tolerance)


def test_skip_edges_propagate_name_labels_only_within_a_document(tagger):
    filler = corpora.random_text(random.Random(0), 3000)
    text = f"we asked Lane and {filler} then Dr. Lane spoke {filler} so LANE left"
    assert extract_entities(tagger, text, "we asked Lane and left") == [
        ["Lane", "Lane", "LANE"],
        [],
    ]
    chain_only_potentials = tagger.potentials * np.array([1, 1, 0, 0])[:, None, None]
    assert (
        len(
            extract_entities(replace(tagger, potentials=chain_only_potentials), text)[0]
        )
        < 3
    )


def test_single_honorific_tags_all_mentions_of_a_name(tagger):
    rng = random.Random(0)
    mentions = " ".join(
        f"{corpora.random_text(rng, 12)} Lane. Then" for _ in range(500)
    )
    assert extract_entities(tagger, f"{mentions} so Dr. Lane {mentions}", mentions) == [
        ["Lane"] * 1001,
        [],
    ]


def test_detects_credentials_without_digits_by_key_name(tagger):
    secrets = [
        "use password=plumtreehorse now",
        'Token = "QwErTyUiOp"',
        '{"api_key": "ab-cd-ef"}',
    ]
    assert extract_entities(tagger, *secrets) == [
        ["plumtreehorse"],
        ["QwErTyUiOp"],
        ["ab-cd-ef"],
    ]
    non_secrets = [
        'colour = "green" and size=Large',
        "the password is long",
        "password=",
        "ends here",
    ]
    assert extract_entities(tagger, *non_secrets) == [[]] * 4


def test_ignores_repeated_words_but_tags_repeated_name_tokens(tagger):
    repeated_tokens = Tokens(
        corpora.make_text_block(["At " * 40, "The, so.\n" * 20 + "The,\nThe end"])
    )
    assert tagger.marginals(repeated_tokens.graph)[0].min() > 0.9
    assert extract_entities(tagger, "so Dr. Li Li spoke") == [["Li Li"]]


def test_detects_synthetic_spans_in_unseen_texts(tagger, small_dir):
    base_texts = list(corpora.load_texts(small_dir).values())
    texts, true_spans = zip(*generate_synthetic_examples(base_texts[::-1], 200))
    _, spans = pii.find_spans(corpora.make_text_block(texts), tagger)
    n_correct = sum(
        len(set(actual) & set(expected)) for actual, expected in zip(spans, true_spans)
    )
    assert n_correct > 0.8 * max(sum(map(len, spans)), sum(map(len, true_spans)))


def test_masking_replaces_only_pii(spark, tagger):
    long_text = "Word and so on. " * 100_000
    cases = {
        "é mail ann.b@example.org or 10.0.0.1 now": "é mail [EMAIL] or [IP] now",
        "pay 4111 1111 1111 1111 or ring +1 (555) 010-2030.": "pay [CARD] or ring [PHONE].",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" ok': 'set token = "[SECRET]" ok',
        f"{long_text}a@b.example": f"{long_text}[EMAIL]",
    }
    clean_texts = [
        "The Report of 2019 has version 1.2.3, under CC BY-NC 4.0.",
        "Was " * 300,
    ]
    texts = [*cases, *clean_texts, *corpora.EDGE_CASE_TEXTS]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, texts), "spans")
    rows = pii.mask_personal_data(
        pii.find_personal_data(docs, tagger), tagger
    ).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows] == [cases.get(text, text) for text in texts]
    assert [tuple(span) for span in rows[0].spans] == [("email", 7, 24), ("ip", 28, 36)]


def test_empty_table_and_texts_without_tokens_return_no_spans(spark):
    empty_df = corpora.documents(spark, [])
    tagger = pii.fit_tagger_to_corpus(empty_df)
    assert pii.find_personal_data(empty_df, tagger).collect() == []
    assert [extract_entities(tagger, text) for text in ("", "@", "plain words")] == [
        [[]]
    ] * 3


def test_job_reports_all_pattern_matches_and_no_spans_in_clean_documents(
    spark, medium_dir
):
    texts = corpora.load_texts(medium_dir)
    rows = jobs.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialised = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialised).encode()).hexdigest()
        )
        assert set(serialised) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", texts[row.doc_id])
