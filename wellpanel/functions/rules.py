"""Ordered labelling rules, defined as data and evaluated as a single native CASE expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, contains, lit, when

from wellpanel.columns import COUNTRY, REGION

NOT_CLASSIFIED = "Not classified"
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Rule:
    """A label and its match conditions. Matching is literal and case-sensitive.

    Conditions left at their defaults are ignored. A null region never matches a substring, and
    a null country is treated as absent from both country lists.
    """

    label: str
    region_contains: str | None = None
    only_countries: tuple[str, ...] | None = None
    except_countries: tuple[str, ...] = ()
    rule_id: int | None = None

    def matches(self, country: str = COUNTRY, region: str = REGION) -> Column:
        """Check whether a row meets every condition. The result is never null."""
        conditions = []
        if self.region_contains is not None:
            conditions.append(
                _is_true_null_safe(contains(region, lit(self.region_contains)))
            )
        if self.only_countries is not None:
            conditions.append(
                _is_true_null_safe(col(country).isin(*self.only_countries))
            )
        if self.except_countries:
            conditions.append(
                ~_is_true_null_safe(col(country).isin(*self.except_countries))
            )
        return reduce(and_, conditions) if conditions else lit(True)


# Continent mapping from the published report. The report's misspelling "Lybia" is preserved, so
# "Libya" is classified as Asia; pass corrected rules to override this.
CONTINENT_RULES = (
    Rule("Oceania", only_countries=("Australia", "New Zealand")),
    Rule(
        "Asia",
        region_contains="Middle East",
        except_countries=(
            "Lybia",
            "Morocco",
            "Algeria",
            "Tunisia",
            "Palestinian Territories",
            "Egypt",
        ),
    ),
    Rule("Africa", region_contains="Africa"),
    Rule("America", region_contains="America"),
    Rule("Asia", region_contains="Asia"),
    Rule("Europe", region_contains="Europe"),
    Rule(UNKNOWN, region_contains="Commonwealth"),
)


def first_matching_label(
    rules: Sequence[Rule],
    country: str = COUNTRY,
    region: str = REGION,
    default: str = NOT_CLASSIFIED,
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    cases = [(rule.matches(country, region), rule.label) for rule in rules]
    return _build_case_when(cases, default)


def first_true_index(conditions: Sequence[Column]) -> Column:
    """Return the zero-based index of the first true condition, or ``len(conditions)`` if none."""
    cases = [(condition, index) for index, condition in enumerate(conditions)]
    return _build_case_when(cases, len(conditions))


def _build_case_when(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    if not cases:
        return lit(default)
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def _is_true_null_safe(condition: Column) -> Column:
    return condition.eqNullSafe(True)
