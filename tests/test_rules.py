"""Test continent labelling rules and rule table loading."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from wellpanel.functions.rules import Rule
from wellpanel.operators import labelling
from wellpanel.sources.tables import RULES_TABLE, read_table

MENA = "Middle East and North Africa"
CONTINENT_CASES = [
    ("Australia", None, "Oceania"),
    ("New Zealand", "North America and ANZ", "Oceania"),
    ("australia", "North America and ANZ", "America"),
    ("Israel", MENA, "Asia"),
    ("Libya", MENA, "Asia"),
    (None, MENA, "Asia"),
    ("Lybia", MENA, "Africa"),
    ("Palestinian Territories", MENA, "Africa"),
    ("Egypt", "Middle East", "Not classified"),
    ("Borderland", "Europe and Asia", "Asia"),
    ("Finland", "Western Europe", "Europe"),
    ("Finland", "western europe", "Not classified"),
    ("Uzbekistan", "Commonwealth of Independent States", "Unknown"),
    ("Atlantis", None, "Not classified"),
]


def test_first_matching_rule_determines_continent(spark):
    rows = [row[:2] for row in CONTINENT_CASES]
    countries = spark.createDataFrame(
        rows, "country_name string, regional_indicator string"
    )
    assert_same_rows(labelling.with_continent(countries), CONTINENT_CASES)


def test_rule_table_is_loaded_in_rule_order_without_null_entries(spark, odd_dir):
    current_rules = labelling.load_rule_sets(read_table(spark, odd_dir, RULES_TABLE))[
        "current"
    ]
    assert [rule.rule_id for rule in current_rules] == [9, 2, 3, 4, 5]
    assert current_rules[0] == Rule(
        "Pacific", only_countries=("Australia", "New Zeeland"), rule_id=9
    )


def test_oversized_rule_table_raises_instead_of_truncating(spark, odd_dir):
    with pytest.raises(ValueError, match="at most 9 rules"):
        labelling.load_rule_sets(read_table(spark, odd_dir, RULES_TABLE), max_rules=9)
