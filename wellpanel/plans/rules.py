"""Snapshot labelling driven by a table of user-defined rule sets, and audits of those rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from wellpanel.columns import COUNTRY, LADDER, REGION
from wellpanel.operators import labelling
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.spelling import find_fuzzy_matches
from wellpanel.sources.tables import RULES_TABLE, read_snapshot, read_table

_log = logging.getLogger(__name__)


def label_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and matching rule ID for each snapshot row under each rule set.

    The first matching rule by ``rule_no`` applies. Unmatched rows are labelled ``Not classified``.
    """
    snapshot = read_snapshot(spark, data_dir, [COUNTRY, REGION])
    labelled = labelling.apply_rule_sets(snapshot, _read_rule_sets(spark, data_dir))
    return labelled.select("rule_set", COUNTRY, REGION, "rule_id", "label")


def rule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule matches and the rows it labels, to identify unused rules.

    A ``dead`` rule matches no rows, and a ``hidden`` rule is fully shadowed by earlier rules.
    """
    snapshot = read_snapshot(spark, data_dir, [COUNTRY, REGION])
    return labelling.compute_rule_coverage(snapshot, _read_rule_sets(spark, data_dir))


def find_rule_name_near_matches(
    spark: SparkSession, data_dir: str, max_edit_distance: int = 2
) -> DataFrame:
    """Fuzzy-match the country names listed in rules against the snapshot to detect typos."""
    listed_names = (
        read_table(spark, data_dir, RULES_TABLE)
        .select(explode(array("only_countries", "except_countries")).alias("names"))
        .select(explode("names").alias("listed_name"))
    )
    countries = read_snapshot(spark, data_dir, [COUNTRY])
    return find_fuzzy_matches(
        countries, drop_null_rows(listed_names, "listed_name"), max_edit_distance
    )


def relabel_impact(
    spark: SparkSession,
    data_dir: str,
    current: str = "current",
    proposed: str = "proposed",
) -> DataFrame:
    """Count countries per label transition from the ``current`` to the ``proposed`` rule set."""
    rule_sets = _read_rule_sets(spark, data_dir)
    for name in {current, proposed} - set(rule_sets):
        _log.warning("There is no rule set %r, so it classifies nothing", name)
    return labelling.compute_label_transitions(
        read_snapshot(spark, data_dir, [COUNTRY, REGION, LADDER]),
        rule_sets.get(current, ()),
        rule_sets.get(proposed, ()),
        LADDER,
    )


def _read_rule_sets(spark: SparkSession, data_dir: str) -> labelling.RuleSets:
    return labelling.load_rule_sets(read_table(spark, data_dir, RULES_TABLE))
