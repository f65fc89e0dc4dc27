"""Test fuzzy name matching and rename graphs against brute-force results."""

from __future__ import annotations

import random
import unicodedata
from itertools import pairwise, product

import pytest

from tests.comparison import assert_same_rows
from tests.datasets import EDGE_CASE_NAMES, load, write_tables
from wellpanel.columns import COUNTRY
from wellpanel.operators.graphs import resolve_chain_ends, find_connected_components
from wellpanel.operators.spelling import find_fuzzy_matches
from wellpanel.plans.names import suggest_name_matches
from wellpanel.plans.rules import find_rule_name_near_matches
from wellpanel.runtime import settings


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance if at most ``limit``, otherwise a value above ``limit``."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return len(a) + len(b)
    if limit == 0:
        return 1
    return 1 + min(
        edit_distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def fold(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip(" ").lower())


def expected_suggestions(data_dir: str) -> list[tuple]:
    known_names = {
        name: fold(name)
        for name in load(data_dir, "wellbeing_snapshot")[COUNTRY].dropna()
    }
    rows = []
    for name, n_rows in (
        load(data_dir, "wellbeing_history")[COUNTRY].value_counts().items()
    ):
        if name not in known_names:
            key = fold(name)
            candidates = [
                (edit_distance(key, known_key, 1), known_name)
                for known_name, known_key in known_names.items()
                if key and known_key
            ]
            distance, suggestion = min(
                (pair for pair in candidates if pair[0] <= 1), default=(None, None)
            )
            rows.append((name, n_rows, suggestion, distance))
    return rows


def test_suggestions_match_brute_force(spark, data_dir):
    assert_same_rows(
        suggest_name_matches(spark, data_dir), expected_suggestions(data_dir)
    )


def test_suggestions_handle_near_duplicate_and_very_long_names(
    spark, any_scale, tmp_path
):
    rng = random.Random(3)
    alphabet = ["a", "A", "b", " ", "é", "é", "\U00010330"]
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(700)]
    long_name = EDGE_CASE_NAMES[-1]
    typos = [
        long_name[:-1],
        long_name + "x",
        long_name[:-9] + "x" + long_name[-8:],
        long_name[:-2] + "xx",
        long_name.upper(),
    ]
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[(name,) for name in [*names[:150], *EDGE_CASE_NAMES]],
        wellbeing_history=[(name,) for name in [*names[150:], *typos, "  ", None]],
    )
    assert_same_rows(
        suggest_name_matches(spark, data_dir), expected_suggestions(data_dir)
    )


def test_rule_name_fuzzy_matching_agrees_with_brute_force(spark, data_dir):
    country_lists = load(data_dir, "label_rules")[
        ["only_countries", "except_countries"]
    ]
    counts = load(data_dir, "wellbeing_snapshot")[COUNTRY].value_counts()
    expected = []
    for listed_name in set(country_lists.melt().value.explode().dropna()):
        candidates = [
            (listed_name, name, edit_distance(listed_name, name, 2), n)
            for name, n in counts.items()
        ]
        expected += [row for row in candidates if row[2] <= 2] or [
            (listed_name, None, None, 0)
        ]
    assert_same_rows(find_rule_name_near_matches(spark, data_dir), expected)


def test_fuzzy_match_distance_counts_code_points(spark):
    words = [
        "".join(chars) for n in range(5) for chars in product("aé\U00010330", repeat=n)
    ]
    names_df = spark.createDataFrame([(word,) for word in words], [COUNTRY])
    pairs = [(a, b, edit_distance(a, b, 2), 1) for a, b in product(words, words)]
    assert_same_rows(
        find_fuzzy_matches(names_df, names_df.toDF("listed_name")),
        [p for p in pairs if p[2] <= 2],
    )


def test_finds_connected_components_split_across_tasks(spark, any_scale):
    rng = random.Random(5)
    names = [f"name {number}" for number in rng.sample(range(400), 400)]
    chain = names[:150]
    star = names[150:350]
    ring = names[350:398]
    pair = names[398:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0]]),
        pair,
    ]
    rng.shuffle(edges)
    df = spark.createDataFrame(
        [*edges, ("alone", "alone"), ("half", None)], "x string, y string"
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        result = find_connected_components(df, "x", "y").toPandas()
    components = [sorted(group) for _, group in result.groupby("component")["name"]]
    assert sorted(components) == sorted(map(sorted, (chain, star, ring, pair)))


@pytest.mark.parametrize("length", [1, 4, 17])
def test_chain_ends_resolve_unless_path_reaches_cycle(spark, any_scale, length):
    chain = [f"step {number}" for number in range(length + 1)]
    edges = [*pairwise(chain), ("tail", "a"), ("a", "b"), ("b", "a")]
    assert_same_rows(
        resolve_chain_ends(
            spark.createDataFrame(edges, "x string, y string"), "x", "y"
        ),
        [(name, chain[-1], length - n) for n, name in enumerate(chain[:-1])]
        + [(name, None, None) for name in ("tail", "a", "b")],
    )
