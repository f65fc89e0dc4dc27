"""Tests for rename suggestions: a worked example and evaluation against held-out known renames."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, randn

from tests.comparison import assert_same_rows
from tests.datasets import load, load_panel, write_tables
from tests.sessions import work_done
from wellpanel.columns import COUNTRY, YEAR
from wellpanel.models.continuations import find_continuations, get_series_endpoints
from wellpanel.models.linkage import find_candidate_matches
from wellpanel.plans import names


def make_series(name: str, years: range, level: float) -> list[tuple]:
    return [(name, year, *[level + (year * 7 % 5) / 100] * 7) for year in years]


@pytest.mark.parametrize("listed", [("Old", "New"), ("Old", "Unlike")])
def test_matches_nearest_series_within_max_gap_regardless_of_known_renames(
    spark, tmp_path, listed
):
    history = [
        *make_series("Old", range(2005, 2012), 5.0),
        *make_series("Rival", range(2005, 2012), 5.02),
        *make_series("New", range(2014, 2022), 5.0),
        *make_series("Unlike", range(2012, 2022), 9.0),
        *make_series("Gone", range(2005, 2010), 1.0),
        *make_series("Too late", range(2013, 2022), 1.0),
    ]
    data_dir = write_tables(
        tmp_path, wellbeing_history=history * 2, country_renames=[listed] * 2
    )
    assert_same_rows(
        names.rename_suggestions(spark, data_dir),
        [
            ("Old", 2011, "New", 2014, listed == ("Old", "New")),
            ("Rival", 2011, None, None, False),
            ("Gone", 2009, None, None, False),
        ],
    )


def test_matches_series_with_missing_measures_in_skewed_year(spark):
    vectors = np.random.default_rng(0).normal(0, 100, (30_000, 7)).tolist()
    rows = [
        (f"new {n}", 2012, 2021, vector, vector) for n, vector in enumerate(vectors)
    ]
    for n, vector in enumerate(vectors[:4200]):
        rows.append((f"old {n}", 2005, 2011, vector, [None, None, *vector[2:]]))
    schema = "name string, first int, last int, start array<double>, end array<double>"
    matches = find_continuations(
        spark.createDataFrame(rows, schema), 7, 3, before=2021
    ).collect()
    n_correct = sum(
        row.new_name == row.old_name.replace("old", "new") for row in matches
    )
    assert n_correct == len(matches) == 4200


def test_shuffle_scales_linearly_with_series_count_in_skewed_year(spark):
    stddevs = [4, 30, 4, 40, 4, 3, 4]
    vector_col = array(
        *(F.round(randn(n) * stddev, 1) for n, stddev in enumerate(stddevs))
    )

    def measure_shuffle_per_pair(n_pairs: int) -> float:
        endpoints_df = spark.range(0, n_pairs, 1, 1).withColumns(
            {"start": vector_col, "end": vector_col}
        )
        old_df = endpoints_df.selectExpr(
            "*", "string(id) AS name", "2005 AS first", "2011 AS last"
        )
        new_df = endpoints_df.selectExpr(
            "*", "id || '+' AS name", "2012 AS first", "2021 AS last"
        )
        with work_done(spark) as metrics:
            matches = find_continuations(
                old_df.union(new_df), 7, 3, before=2021
            ).collect()
        assert (
            sum(row.new_name == f"{row.old_name}+" for row in matches)
            == len(matches)
            == n_pairs
        )
        return metrics.rows_shuffled / n_pairs

    assert measure_shuffle_per_pair(36_000) < 1.2 * measure_shuffle_per_pair(9_000)


@pytest.mark.parametrize("weights", [[9.0, 8.0, 7.0, 6.0], [6.0, 5.0, 3.0, -1.0]])
def test_top_candidates_match_brute_force_scoring(spark, any_scale, weights):
    # Synthetic data, rounded to produce ties, with duplicates, decimal shifts and missing measures.
    rng = np.random.default_rng(0)
    n_series = 1500
    measures = ["a", "b", "c", "d"]
    vectors = rng.normal(0, [20, 8, 3, 1], (n_series, 4))[
        rng.integers(n_series, size=n_series)
    ]
    ends, starts = endpoints = (vectors + rng.normal(0, 0.6, (2, n_series, 4))).round()
    endpoints[rng.random(endpoints.shape) < 0.05] *= 10
    endpoints[rng.random(endpoints.shape) < 0.15] = np.nan

    def make_df(values: np.ndarray):
        rows = [
            (f"{n:04}", 2012, *vector)
            for n, vector in enumerate(np.where(values == values, values, None))
        ]
        return spark.createDataFrame(rows, ["name", "since", *measures])

    penalties = np.minimum((ends[:, None] - starts) ** 2 / 2, 8)
    score_matrix = np.nansum(weights - penalties, axis=2) - np.log(n_series)
    expected = {
        f"{n:04}": (f"{scores.argmax():04}", pytest.approx(scores.max()))
        for n, scores in enumerate(score_matrix)
        if scores.max() > np.log(50)
    }
    pairs = find_candidate_matches(
        make_df(ends), make_df(starts), dict(zip(measures, weights))
    ).collect()
    pairs_by_score_asc = sorted(
        pairs, key=lambda row: (-row.surety, row.new_name), reverse=True
    )
    assert {
        row.old_name: (row.new_name, row.surety) for row in pairs_by_score_asc
    } == expected
    assert n_series / 4 < len(expected) < n_series


def test_endpoint_is_three_year_median_of_non_null_values(spark):
    linear = [("Steady", year, 2.0 * (year - 2000)) for year in range(2000, 2021)]
    complete = [
        ("Whole", 2000, 9.0),
        ("Whole", 2001, 2.0),
        ("Whole", 2001, 4.0),
        ("Whole", 2002, 8.0),
    ]
    with_gaps = [("Holed", 2000, 1.0), ("Holed", 2002, 8.0), ("Holed", 2003, 9.0)]
    edge_cases = [
        ("Holed", 2009, None),
        ("Lone", 2005, 3.0),
        (None, 2000, 1.0),
        ("Lone", None, 7.0),
    ]
    panel_df = spark.createDataFrame(
        linear + complete + with_gaps + edge_cases, [COUNTRY, YEAR, "score"]
    )
    endpoints_df = get_series_endpoints(panel_df, ["score"])
    assert_same_rows(
        endpoints_df.selectExpr(
            "name", "first", "last", "start[0] + 4000", "end[0] + 4000"
        ),
        [
            ("Steady", 2000, 2020, 0.0, 0.0),
            ("Whole", 2000, 2002, 4.0, 4.0),
            ("Holed", 2000, 2009, 2.5, None),
            ("Lone", 2005, 2005, -7.0, -7.0),
        ],
    )


def test_recovers_most_known_renames_from_measure_values(spark, medium_dir, tmp_path):
    suggestions = names.rename_suggestions(spark, medium_dir, str(tmp_path)).toPandas()
    years = load_panel(medium_dir).groupby(COUNTRY)[YEAR]
    assert sorted(suggestions.old_name) == sorted(years.max()[years.max() < 2021].index)
    assert suggestions.suggested_name.dropna().is_unique

    renames = load(medium_dir, "country_renames")
    gaps = renames.new_name.map(years.min()) - renames.old_name.map(years.max())
    recall = (
        suggestions.is_listed.sum() / renames.old_name[gaps.between(1, 3)].nunique()
    )
    assert (
        recall > 0.9
        and suggestions.is_listed.sum() > 0.6 * suggestions.suggested_name.count()
    )
    quality_metrics = dict(
        pd.read_parquet(tmp_path / "rename_suggestions_quality").to_numpy()
    )
    assert quality_metrics["share_of_listed_found"] == pytest.approx(recall)
