"""Example-based tests for panel cleaning, point-in-time reports and follow-up analyses."""

from __future__ import annotations

from datetime import date, datetime

from tests.comparison import assert_same_rows
from tests.datasets import write_tables
from wellpanel.plans import quality, rankings, regions, report, revisions, rules, trends


def test_cleaned_panel_merges_renamed_countries_and_nulls_out_of_range_values(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        wellbeing_history=[
            ("Oldest", 2019, 4.0, 9.0, None, 6.5),
            ("Old", 2020, 5.0, 9.0, None, 64.0),
            ("New", 2020, 6.0, 90.0, None, 66.0),
            ("Ring A", 2020, 3.0),
            ("New", None, 1.0),
        ],
        country_renames=[
            ("Oldest", "Old"),
            ("Old", "New"),
            ("Ring A", "Ring B"),
            ("Ring B", "Ring A"),
        ],
    )
    assert_same_rows(
        quality.cleaned_panel(spark, data_dir),
        [
            ("New", 2019, 4.0, 9.0, None, 1, 1),
            ("New", 2020, 5.5, 9.0, 65.0, 2, 1),
            ("Ring A", 2020, 3.0, None, None, 1, 0),
        ],
    )


def test_cleaned_panel_merges_spelling_variants_and_drops_blank_names(spark, tmp_path):
    spellings = [
        "Caféland",
        "Caféland",
        " CAFÉLAND",
        "Cafe\u0301land ",
        "old land",
        "",
        "  ",
    ]
    data_dir = write_tables(
        tmp_path,
        wellbeing_history=[
            (name, 2020, float(score)) for score, name in enumerate(spellings, 1)
        ],
        country_renames=[("Old Land", "caféland"), ("Caféland", "")],
    )
    cleaned = quality.cleaned_panel(spark, data_dir)
    assert_same_rows(cleaned, [("Caféland", 2020, 3.0, None, None, 5, 0)])


def test_report_as_of_applies_only_revisions_received_before_cutoff(spark, tmp_path):
    issued = datetime(2021, 4, 1)
    received = datetime(2021, 6, 1)
    data_dir = write_tables(
        tmp_path / "data",
        wellbeing_history=[("Rich", 2020, 5.0, 11.0), ("Content", 2020, 7.0, 9.0)],
        history_revisions=[
            (1, "Rich", 2020, "delete", None, None, None, issued, received)
        ],
    )
    for as_of, expected in (
        ("2021-06-01", ("Rich", 2.0)),
        ("2021-06-01 00:01", ("Content", 1.0)),
    ):
        report_df = revisions.report_as_of(
            spark, data_dir, str(tmp_path / "out"), as_of
        )
        actual = report_df.filter(report_df.folder == report.TOP_GDP_HAPPINESS_RANK)
        assert_same_rows(actual.select("country_name", "figure"), [expected])


def test_gdp_change_attributes_apparent_growth_to_low_gdp_country_exit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wellbeing_history=[("Stays", 2020, None, 10.0), ("Leaves", 2020, None, 6.0)],
        wellbeing_snapshot=[("Stays", None, None, 9.0), ("Joins", None, None, 11.0)],
    )
    assert_same_rows(
        trends.gdp_change_parts(spark, data_dir), [(25.0, 25.0, -12.5, 12.5)]
    )


def test_decile_transitions_keep_ties_together_and_require_consecutive_years(
    spark, tmp_path
):
    scores = {2016: (2.0, 1.0), 2017: (1.0, 1.0), 2019: (1.0, 2.0)}
    history = [
        (name, year, score)
        for year in scores
        for name, score in zip("ab", scores[year])
    ]
    actual = rankings.decile_transitions(
        spark, write_tables(tmp_path, wellbeing_history=history)
    )
    assert_same_rows(actual, [(1, 1, 1, 1.0), (6, 1, 1, 1.0)])


def test_continent_variance_components_are_zero_for_equal_scores(spark, tmp_path):
    snapshot = [*[("a", "Asia", 0.1)] * 9, ("b", "Europe", 0.1)]
    data_dir = write_tables(tmp_path, wellbeing_snapshot=snapshot)
    decomposition = regions.continent_variance_split(spark, data_dir)
    assert_same_rows(decomposition, [(2021, 10, 0.0, 0.0, None)])


def make_gdp_revision(
    revision_id: int, name: str, gdp: float | None, issued: int, received: int
) -> tuple:
    """Build a 2020 revision issued and received in the given months of 2021 (a delete if no GDP)."""
    timestamps = datetime(2021, issued, 1), datetime(2021, received, 1)
    return (
        revision_id,
        name,
        2020,
        "upsert" if gdp else "delete",
        None,
        gdp,
        None,
        *timestamps,
    )


def test_vintages_apply_received_revisions_and_ignore_stale_late_arrivals(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        wellbeing_history=[
            ("a", 2020, None, 8.0),
            ("a", 2020, None, 9.0),
            (None, 2020, None, 6.0),
        ],
        history_revisions=[
            *[make_gdp_revision(1, "b", 13.0, issued=4, received=4)] * 2,
            make_gdp_revision(2, "a", 11.0, issued=5, received=5),
            make_gdp_revision(3, "a", 99.0, issued=4, received=7),
            make_gdp_revision(4, "b", None, issued=8, received=8),
        ],
    )
    vintages = {4: (4, 9.0), 5: (3, 10.0), 7: (3, 10.0), 8: (2, 8.5)}
    expected = [(date(2021, month, 1), *stats) for month, stats in vintages.items()]
    assert_same_rows(revisions.gdp_mean_by_vintage(spark, data_dir), expected)


def test_validity_period_ends_at_next_revision_including_deletes_and_ties(
    spark, tmp_path
):
    feed = [
        *[make_gdp_revision(1, "a", 8.0, issued=4, received=9)] * 2,
        make_gdp_revision(2, "a", 8.0, issued=4, received=4),
        make_gdp_revision(9, "a", None, issued=5, received=5),
        make_gdp_revision(3, "a", 7.0, issued=6, received=6),
    ]
    data_dir = write_tables(tmp_path, history_revisions=feed)
    periods = revisions.revision_validity_periods(spark, data_dir)
    assert_same_rows(
        periods.selectExpr(
            "revision_id", "month(valid_from)", "month(valid_to)", "is_current"
        ),
        [(1, 4, 4, False), (2, 4, 5, False), (3, 6, None, True)],
    )


def test_misplaced_decimal_is_outlier_only_with_enough_varying_scores(spark, tmp_path):
    scores = {
        "slip": (5, 6, 6.5, 7, 65),
        "few": (5, 6, 7, 65),
        "flat": (5, 5, 5, 6, 65),
    }
    history = [
        (name, 2010 + n, score)
        for name in scores
        for n, score in enumerate(scores[name])
    ]
    outliers = quality.score_outliers(
        spark, write_tables(tmp_path, wellbeing_history=history)
    )
    assert_same_rows(outliers, [("slip", 2014, 65.0, 6.5, 0.5)])


def test_top_decile_streaks_include_ties_and_end_at_gaps(spark, tmp_path):
    scores = {2015: (9, 1), 2016: (9, 9), 2017: (None, 1), 2018: (9, 1)}
    history = [
        (name, year, score)
        for year in scores
        for name, score in zip("ab", scores[year])
    ]
    streaks = rankings.top_decile_streaks(
        spark, write_tables(tmp_path, wellbeing_history=history)
    )
    assert_same_rows(
        streaks, [("a", 2015, 2016, 2), ("a", 2018, 2018, 1), ("b", 2016, 2017, 2)]
    )


def test_gaps_are_linearly_interpolated_without_extrapolation(spark, tmp_path):
    history = [
        ("a", 2017, 5.0),
        ("a", 2018, None, 1.0),
        ("a", 2018, None, 8.0),
        ("a", 2019, 5.0),
    ]
    snapshot = [("a", None, None, 9.5)]
    data_dir = write_tables(
        tmp_path, wellbeing_history=history, wellbeing_snapshot=snapshot
    )
    expected = [
        (2018, 8.0, False),
        (2019, 8.5, True),
        (2020, 9.0, True),
        (2021, 9.5, False),
    ]
    assert_same_rows(
        trends.interpolated_panel(spark, data_dir), [("a", *row) for row in expected]
    )


def test_single_year_countries_affect_ranks_but_are_excluded_from_movers(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        wellbeing_history=[
            ("gone", 2020, 9),
            ("a", 2020, 5),
            ("b", 2020, 5),
            ("b", 2020, 1),
        ],
        wellbeing_snapshot=[
            ("a", None, 8),
            ("new", None, 7),
            ("b", None, 6),
            (None, None, 9),
        ],
    )
    assert_same_rows(
        rankings.rank_movers(spark, data_dir), [("a", 2, 1, 1), ("b", 2, 3, -1)]
    )


def test_coverage_audit_classifies_rules_as_active_hidden_or_dead(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[
            ("a", "East Asia"),
            ("a", "East Asia"),
            ("b", "Asia"),
            (None, None),
        ],
        label_rules=[
            (1, "set", 1, "Asia", "Asia", None, ["b", None]),
            (2, "set", 2, "East", "East"),
            (3, "set", 3, "Nobody", None, []),
            (4, "set", 3, "Rest"),
        ],
    )
    expected = [
        (1, 2, 2, "active"),
        (2, 2, 0, "hidden"),
        (3, 0, 0, "dead"),
        (4, 4, 2, "active"),
    ]
    assert_same_rows(
        rules.rule_coverage_audit(spark, data_dir).drop("rule_set"), expected
    )


def test_continent_leader_counts_distinct_years_and_breaks_ties_by_name(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[("a", "Asia", 1), ("b", "Europe", 2), ("b", "Asia", 2)],
        wellbeing_history=[
            *[("a", 2019, 7)] * 3,
            *[("b", 2019, 7), ("y", 2019, 9), ("x", 2020, 3)],
        ],
    )
    leaders = regions.continent_most_frequent_leader(spark, data_dir)
    assert_same_rows(leaders, [("Asia", "b", 2), ("Not classified", "x", 1)])


def test_grain_violations_count_null_names_years_and_measures(
    spark, any_scale, tmp_path
):
    # All names and values are synthetic.
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[("both", "Asia", 5), ("once", "Asia", 5), (None,), (None,)],
        wellbeing_history=[
            *[("both", 2021, 5), ("once", 2020, 5), ("Once", 2020, 5), (None, 2020, 5)],
            *[
                ("gaps", 2020, None, 9),
                ("gaps", 2020, 9),
                ("gaps", 2020, 9),
                ("gaps", 2020),
            ],
            *[("", None, 2, 8), ("", None, 2, 7), (None, None, 1), (None, None, 3)],
            *[("many", 2020, n % 7 or None) for n in range(100)],
        ],
    )
    assert_same_rows(
        quality.panel_grain_violations(spark, data_dir),
        [
            ("both", 2021, 2, 1, 1, 5.0, 5.0),
            ("gaps", 2020, 4, 0, 3, 9.0, 9.0),
            ("many", 2020, 100, 0, 7, 1.0, 6.0),
            ("", None, 2, 0, 2, 2.0, 2.0),
            (None, 2021, 2, 2, 1, None, None),
            (None, None, 2, 0, 2, 1.0, 3.0),
        ],
    )


def test_grain_violations_normalise_signed_zeros_and_nans(spark, tmp_path):
    scores = [-0.0, float("nan"), 0.0, float("nan")]
    history = [*(("a", 2020, score) for score in scores), *[("b", 2020, -0.0)] * 2]
    actual = quality.panel_grain_violations(
        spark, write_tables(tmp_path, wellbeing_history=history)
    )
    as_text = actual.selectExpr("n_versions", "string(min_score)", "string(max_score)")
    assert_same_rows(as_text, [(2, "0.0", "NaN"), (1, "0.0", "0.0")])


def test_rolling_mean_uses_calendar_year_window_and_counts_all_rows(
    spark, any_scale, tmp_path
):
    # All names and values are synthetic.
    records = [
        *[("a", 2010, None), ("a", 2016, 50), ("a", 2017, 62), ("a", 2017, 62)],
        *[
            ("a", 2017, None),
            ("a", 2021, 66),
            ("a", None, 1),
            (None, 2020, 1),
            ("", 2020, 40),
        ],
        *[("many", 2019, 60), ("many", 2020, 70), ("many", 2020, None)] * 30,
    ]
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[("a", None, None, None, None, 70), ("A",), (None,)],
        wellbeing_history=[
            (name, year, None, None, None, value) for name, year, value in records
        ],
    )
    assert_same_rows(
        trends.rolling_life_expectancy(spark, data_dir),
        [
            *[("a", 2010, None, 1), ("a", 2016, 50.0, 1), ("a", 2017, 58.0, 4)],
            *[("a", 2021, 65.0, 5), ("A", 2021, None, 1), ("", 2020, 40.0, 1)],
            *[("many", 2019, 60.0, 30), ("many", 2020, 65.0, 90)],
        ],
    )


def test_continent_leader_ignores_duplicate_and_incomplete_rows(
    spark, any_scale, tmp_path
):
    # All rows are synthetic.
    data_dir = write_tables(
        tmp_path,
        wellbeing_snapshot=[
            ("many", "Asia"),
            *[("z", "Asia")] * 2,
            ("z",),
            (None, "Europe", 9),
        ],
        wellbeing_history=[
            *[("many", 2018, 8), ("many", 2018, 1), ("many", 2019, 2)] * 30,
            *[
                ("z", 2018, 7),
                ("z", 2019, 7),
                ("z", 2020, 7),
                ("z", 2020, 7),
                ("", 2020, 1),
            ],
            *[
                ("many", None, 9),
                ("many", 2017, None),
                (None, 2020, 9),
                ("Australia", 2020, 3),
            ],
        ],
    )
    assert_same_rows(
        regions.continent_most_frequent_leader(spark, data_dir),
        [("Asia", "z", 2), ("Not classified", "", 1), ("Oceania", "Australia", 1)],
    )
