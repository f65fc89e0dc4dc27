"""Test how the six report queries handle ties, nulls and missing years."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from wellpanel.operators.ranking import leaders, with_rank
from wellpanel.plans import questions

PANEL_SCHEMA = (
    "country_name string, year bigint, ladder_score double, logged_gdp_per_capita double, "
    "healthy_life_expectancy double"
)


@pytest.fixture
def panel(spark):
    """Return a panel factory for (country, year, value) rows; value fills all three measures."""
    return lambda *rows: spark.createDataFrame(
        [(c, y, x, x, x) for c, y, x in rows], PANEL_SCHEMA
    )


def test_happiest_country_breaks_ties_by_name_in_code_point_order(panel):
    tied_df = panel(
        (None, 2021, 7.0),
        ("\U00010330", 2021, 7.0),
        ("Ｚ", 2021, 7.0),
        ("A", 2021, None),
    )
    assert_same_rows(questions.find_happiest_country(tied_df), [("Ｚ", 7.0)])


def test_ranks_leave_gaps_and_put_nulls_last(panel):
    scores = panel(
        *(
            (name, None, x)
            for name, x in zip("abcdef", [8.0, 7.0, 7.0, -1.0, None, None])
        )
    )
    ranked_df = with_rank(scores, "ladder_score", ["year"]).select(
        "country_name", "rank"
    )
    assert_same_rows(ranked_df, zip("abcdef", [1, 2, 2, 4, 5, 5]))


def test_all_rows_rank_first_in_year_with_only_null_scores(panel):
    scores = panel(
        ("a", 2004, None), ("b", 2004, None), ("c", 2005, None), ("d", 2005, 0.0)
    )
    assert_same_rows(
        leaders(scores, "ladder_score", ["year"]).select("country_name"), zip("abd")
    )


def test_most_frequent_leader_counts_ties_and_duplicates(panel):
    scores = panel(
        ("a", 2019, 7.0), ("b", 2019, 7.0), ("b", 2019, 7.0), ("c", 2020, 1.0)
    )
    assert_same_rows(questions.find_most_frequent_leader(scores), [("b", 2)])


def test_top_gdp_country_with_null_score_ranks_last(spark):
    rows = [
        ("rich", 2020, None, 12.0, None),
        ("a", 2020, 1.0, None, None),
        (None, 2020, None, 1.0, None),
    ]
    result = questions.get_top_gdp_happiness_rank(
        spark.createDataFrame(rows, PANEL_SCHEMA), 2020
    )
    assert_same_rows(result, [(*rows[0], 2)])


@pytest.mark.parametrize(
    ("base", "target", "change", "direction"),
    [
        (8.0, 10.0, 25.0, "increase"),
        (8.0, 8.0, 0.0, "unchanged"),
        (0.0, 8.0, None, None),
        (None, 8.0, None, None),
    ],
)
def test_gdp_change_returns_percentage_and_direction(
    panel, base, target, change, direction
):
    history = panel(("a", 2020, base), ("a", 2021, 99.0))
    result = questions.compute_gdp_change(panel(("b", 2021, target)), history, 2020)
    assert_same_rows(result, [(base, target, change, direction)])


def test_gdp_change_ignores_floating_point_error(panel):
    result = questions.compute_gdp_change(
        panel(*[("a", 2021, 0.1)] * 3), panel(("a", 2020, 0.1)), 2020
    )
    assert result.select("pct_change", "direction").first() == (0.0, "unchanged")


def test_equal_means_tie_despite_floating_point_error(panel):
    assert (0.1 + 0.1 + 0.1) / 3 > 0.1
    df = panel(("a", 2020, 0.1), *[("b", 2020, 0.1)] * 3, ("c", 2016, 99.0))
    assert_same_rows(questions.longest_lived(df, after=2016), [("a", 0.1, 1)])


@pytest.mark.parametrize("best", [("a", 2020, 80.0), (None, 2019, 80.0)])
def test_winner_life_expectancy_does_not_fall_back_to_runner_up(panel, best):
    df = panel(best, ("b", 2019, 70.0))
    assert questions.get_winner_life_expectancy(
        questions.longest_lived(df, 2016), df, 2019
    ).isEmpty()
