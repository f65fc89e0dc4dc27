"""Cleaning steps that bring a panel to its intended grain: one row per entity and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    nullif,
    struct,
    trim,
    when,
)

from wellpanel.columns import COUNTRY
from wellpanel.functions.text import normalise_country_name
from wellpanel.operators.graphs import resolve_chain_ends
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.operators.ranking import get_top_k_per_group
from wellpanel.runtime import checkpoint

Ranges = Mapping[str, tuple[float, float]]


def resolve_current_names(renames_df: DataFrame) -> DataFrame:
    """Resolve each ``old_name`` to its ``current_name``, or null if the rename chain has a cycle.

    If a name has multiple renames, the latest is used, with ties broken by ascending ``new_name``.
    """
    latest_first = [desc_nulls_last("since_year"), "new_name"]
    successors_df = get_top_k_per_group(
        renames_df.filter("old_name != new_name"), ["old_name"], latest_first
    )
    return resolve_chain_ends(successors_df, "old_name", "new_name").select(
        col("name").alias("old_name"),
        col("end").alias("current_name"),
        "n_steps",
        col("end").isNull().alias("in_cycle"),
    )


def canonicalise_names(
    df: DataFrame, renames_df: DataFrame, entity: str = COUNTRY
) -> DataFrame:
    """Replace each entity name with the most frequent spelling of its current name.

    Matching in both inputs ignores surrounding spaces, case and the Unicode encoding of accents.
    Ties between spellings are broken by sort order. Rows with a null or blank name are dropped.
    """
    normalised_cols = {
        name: nullif(normalise_country_name(col(name)), lit(""))
        for name in ("old_name", "new_name")
    }
    occurrences_df = df.select(col(entity).alias("name"), lit(1).alias("n"))
    name_counts_df = checkpoint(
        occurrences_df.union(renames_df.select("new_name", lit(0)))
        .groupBy("name")
        .agg(F.sum("n").alias("n"))
        .filter(trim("name") != "")
        .withColumn("old_name", normalise_country_name(col("name")))
    )
    spellings_df = name_counts_df.groupBy(col("old_name").alias("today")).agg(
        trim(min_by("name", struct(-col("n"), "name"))).alias("spelling")
    )
    resolved_df = name_counts_df.join(
        resolve_current_names(renames_df.withColumns(normalised_cols)),
        "old_name",
        "left",
    )
    resolved_df = resolved_df.select(
        "name", coalesce("current_name", "old_name").alias("today")
    )
    name_lookup = Lookup(
        lookup_join(resolved_df, spellings_df, ["today"]).drop("today"), ["name"]
    )
    joined_df = name_lookup.join(df, "inner", on=[entity])
    return joined_df.withColumn(entity, col("spelling")).drop("spelling")


def merge_duplicate_keys(
    df: DataFrame, keys: Sequence[str], valid_ranges: Ranges
) -> DataFrame:
    """Deduplicate by ``keys``, averaging each measure over the values within its valid range.

    ``n_rows`` counts the merged rows and ``n_implausible`` the excluded out-of-range values.
    """
    range_checks = {
        measure: col(measure).between(*bounds)
        for measure, bounds in valid_ranges.items()
    }
    return df.groupBy(*keys).agg(
        *(
            avg(when(in_range, col(measure))).alias(measure)
            for measure, in_range in range_checks.items()
        ),
        count("*").alias("n_rows"),
        sum(count_if(~in_range) for in_range in range_checks.values()).alias(
            "n_implausible"
        ),
    )
