"""Fuzzy name matching. Edit distance is measured in code points over the whole name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    when,
)

from wellpanel.columns import COUNTRY
from wellpanel.functions.text import normalise_country_name
from wellpanel.operators.joins import lookup_join
from wellpanel.operators.series import drop_null_rows
from wellpanel.runtime import checkpoint, map_concurrently

_HASH_COLUMNS = ["high", "low"]


def find_fuzzy_matches(
    df: DataFrame, reference_df: DataFrame, max_distance: int = 2, column: str = COUNTRY
) -> DataFrame:
    """Find names in ``df`` within ``max_distance`` edits of each ``listed_name`` in a small table.

    Rows are compared within their existing partitions to reference names of similar length; only
    matches are shuffled and counted. An unmatched reference name gets one row with ``n_rows`` 0.
    """
    length = F.length("listed_name")
    candidate_lengths = sequence(length - max_distance, length + max_distance)
    length_index_df = (
        reference_df.withColumn("_length", explode(candidate_lengths))
        .groupBy("_length")
        .agg(collect_set("listed_name").alias("_listed"))
    )
    matches_df = (
        lookup_join(
            df.select(column, F.length(column).alias("_length")),
            length_index_df,
            ["_length"],
        )
        .select(explode("_listed").alias("listed_name"), column)
        .withColumn(
            "distance", levenshtein("listed_name", column, max_distance).cast("bigint")
        )
        .filter(col("distance") >= 0)
        .groupBy("listed_name", column, "distance")
        .agg(count("*").alias("n_rows"))
    )
    distinct_names_df = reference_df.select("listed_name").distinct()
    return distinct_names_df.join(matches_df, "listed_name", "left").fillna(
        {"n_rows": 0}
    )


def with_suggestion(
    names_df: DataFrame, reference_df: DataFrame, column: str = COUNTRY
) -> DataFrame:
    """Add the closest reference name within one edit of each name, comparing normalised forms.

    ``suggested_name`` is the match with the smallest ``distance``, with ties broken by code point
    order; both are null if there is no match.

    Each name is indexed by itself and by every single-character deletion, and is compared only with
    its best candidate. Two names are within one edit if and only if they share an index key where
    one is unmodified or both had the same position deleted. Reference names sharing a key and
    position match equally well, so only the first is kept, however many there are.
    """
    normalised = normalise_country_name(col(column)).alias("_folded")
    dictionary_df = (
        drop_null_rows(reference_df, column)
        .groupBy(normalised)
        .agg(F.min(column).alias("suggested_name"))
    )
    # Index entries store an ID instead of the name, so their size is independent of name length.
    # Reference IDs are assigned in sort order, so the smallest ID identifies the first name.
    dictionary_df, names_with_id_df = map_concurrently(
        names_df.sparkSession,
        lambda df: checkpoint(df.withColumn("_number", monotonically_increasing_id())),
        [dictionary_df.orderBy("suggested_name"), names_df.select("*", normalised)],
    )
    deletion_index_df = (
        _build_deletion_index(dictionary_df)
        .repartition(*_HASH_COLUMNS)
        .groupBy(*_HASH_COLUMNS, col("position").alias("known_position"))
        .agg(F.min("_number").alias("known"))
    )
    best_matches_df = (
        _build_deletion_index(names_with_id_df)
        .join(deletion_index_df.hint("merge"), _HASH_COLUMNS)
        .filter("position = 0 OR known_position IN (0, position)")
        .groupBy("_number")
        .agg(
            expr(
                "min(known) FILTER (WHERE position = 0 AND known_position = 0) AS same"
            ),
            F.min("known").alias("near"),
        )
        .selectExpr(
            "_number",
            "coalesce(same, near) AS known",
            "bigint(same IS NULL) AS distance",
        )
    )
    suggestions_df = dictionary_df.selectExpr(
        "_number AS known", "_folded AS _known", "suggested_name"
    )
    is_within_one_edit = levenshtein("_folded", "_known", 1) >= 0
    return (
        names_with_id_df.join(
            suggestions_df.join(best_matches_df, "known").drop("known"),
            "_number",
            "left",
        )
        .withColumns(
            {
                col_name: when(is_within_one_edit, col(col_name))
                for col_name in ("suggested_name", "distance")
            }
        )
        .drop("_number", "_folded", "_known")
    )


def _build_deletion_index(names_df: DataFrame) -> DataFrame:
    """Hash each non-empty name (``position`` 0) and its single-character deletions to 128 bits."""
    length = F.length("_folded")
    position = col("position")
    deletion_variant = when(position > 0, overlay("_folded", lit(""), position, 1))
    return (
        names_df.withColumn(
            "position", explode(when(length > 0, sequence(lit(0), length)))
        )
        .withColumn("rest", deletion_variant.otherwise(col("_folded")))
        .selectExpr(
            "_number",
            "position",
            "xxhash64(1, rest) AS high",
            "xxhash64(2, rest) AS low",
        )
    )
