"""Label rows using ordered rules, and audit rule coverage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wellpanel.columns import CONTINENT, COUNTRY, REGION
from wellpanel.functions.rules import (
    CONTINENT_RULES,
    NOT_CLASSIFIED,
    Rule,
    first_true_index,
    first_matching_label,
)
from wellpanel.operators.series import drop_null_rows

RuleSets = Mapping[str, Sequence[Rule]]

MAX_RULES = 2_000


def load_rule_sets(rules_df: DataFrame, max_rules: int = MAX_RULES) -> RuleSets:
    """Collect a rule table into rule sets, each ordered by ``rule_no`` and then ``rule_id``.

    Rules are embedded in the query plan, so a table with more than ``max_rules`` is rejected.
    """
    rows = rules_df.orderBy("rule_no", "rule_id").take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(f"A rule table may hold at most {max_rules} rules")

    def drop_nulls(names: Sequence[str | None]) -> tuple[str, ...]:
        return tuple(name for name in names if name is not None)

    rule_sets = defaultdict(list)
    for row in rows:
        rule_sets[row.rule_set].append(
            Rule(
                label=row.rule_label,
                region_contains=row.region_contains,
                only_countries=(
                    None
                    if row.only_countries is None
                    else drop_nulls(row.only_countries)
                ),
                except_countries=drop_nulls(row.except_countries or ()),
                rule_id=row.rule_id,
            )
        )
    return dict(rule_sets)


def with_continent(df: DataFrame, rules: Sequence[Rule] = CONTINENT_RULES) -> DataFrame:
    """Add ``continent`` from each row's country and region."""
    return df.withColumn(CONTINENT, first_matching_label(rules))


def country_regions(snapshot: DataFrame) -> DataFrame:
    """Return one region per country, ignoring nulls; on conflict, take the first by code point."""
    return (
        drop_null_rows(snapshot, COUNTRY, REGION)
        .groupBy(COUNTRY)
        .agg(F.min(REGION).alias(REGION))
    )


def apply_rule_sets(df: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Return each row once per ``rule_set``, with the first match's ``rule_id`` and ``label``."""

    def evaluate_rule_set(name: str, rules: Sequence[Rule]) -> Column:
        rules_with_default = [*rules, Rule(NOT_CLASSIFIED)]
        structs = [
            struct(*map(lit, (name, rule.rule_id, rule.label)))
            for rule in rules_with_default
        ]
        return array(*structs)[first_true_index([rule.matches() for rule in rules])]

    results = [evaluate_rule_set(name, rules) for name, rules in rule_sets.items()]
    schema = "rule_set string, rule_id bigint, label string"
    return df.select("*", inline(_typed_struct_array(results, schema)))


def compute_rule_coverage(df: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Count, in one pass, the rows each rule matches and those for which it is the first match.

    ``status`` is ``dead`` if the rule matches no rows, ``hidden`` if it is fully shadowed by
    earlier rules, and ``active`` otherwise. Rows are pre-aggregated by the set of rules they
    match, which has low cardinality.
    """
    conditions, rule_structs = [], []
    for name, rules in rule_sets.items():
        start_index = len(conditions) + 1
        for offset, rule in enumerate(rules):
            conditions.append(rule.matches())
            rule_structs.append(
                struct(*map(lit, (rule.rule_id, name, start_index, offset)))
            )
    rule_array = _typed_struct_array(
        rule_structs, "rule_id bigint, rule_set string, first int, n_earlier int"
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("count")
    is_match = "element_at(matched, first + n_earlier)"
    is_first_match = (
        f"{is_match} AND NOT array_contains(slice(matched, first, n_earlier), true)"
    )
    status = when(col("n_matched") == 0, "dead").when(col("n_won") == 0, "hidden")
    return (
        df.groupBy(array(*conditions).cast("array<boolean>").alias("matched"))
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .select("*", inline(rule_array))
        .groupBy("rule_id", "rule_set")
        .agg(
            expr(f"sum(if({is_match}, count, 0)) AS n_matched"),
            expr(f"sum(if({is_first_match}, count, 0)) AS n_won"),
        )
        .withColumn("status", status.otherwise("active"))
    )


def compute_label_transitions(
    df: DataFrame,
    current_rules: Sequence[Rule],
    proposed_rules: Sequence[Rule],
    measure: str,
) -> DataFrame:
    """Compute row count, country count and mean ``measure`` per (current, proposed) label pair."""
    return df.groupBy(
        first_matching_label(current_rules).alias("current_label"),
        first_matching_label(proposed_rules).alias("proposed_label"),
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(COUNTRY).alias("n_countries"),
        avg(measure).alias(f"avg_{measure}"),
    )


def _typed_struct_array(structs: Sequence[Column], schema: str) -> Column:
    """Build an array of structs that has the given element schema even when it is empty."""
    return array(*structs).cast(f"array<struct<{schema}>>")
