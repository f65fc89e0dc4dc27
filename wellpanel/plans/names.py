"""Entity resolution jobs for country names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, every, explode, expr, lit

from wellpanel.columns import (
    ALL_MEASURES,
    COUNTRY,
    HISTORY,
    SNAPSHOT,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.models.continuations import find_continuations, get_series_endpoints
from wellpanel.operators import graphs
from wellpanel.operators.cleaning import resolve_current_names
from wellpanel.operators.harmonise import union_labelled_sources
from wellpanel.operators.joins import lookup_join
from wellpanel.operators.series import drop_null_rows
from wellpanel.operators.spelling import with_suggestion
from wellpanel.runtime import checkpoint
from wellpanel.sources.assessments import save_with_quality_metrics
from wellpanel.sources.tables import (
    RENAMES_TABLE,
    read_history,
    read_panel,
    read_snapshot,
    read_table,
)


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match from the snapshot for each name that only appears in the history.

    Matching ignores case, surrounding spaces and accent encoding, and allows an edit distance of 1.
    """
    snapshot_names = read_snapshot(spark, data_dir, [COUNTRY])
    all_names = union_labelled_sources(
        {SNAPSHOT: snapshot_names, HISTORY: read_history(spark, data_dir, [COUNTRY])}
    )
    # Avoid an anti join: Spark would push it below the aggregation and shuffle all rows of a hot
    # key to one task.
    unmatched = (
        drop_null_rows(all_names, COUNTRY)
        .groupBy(COUNTRY)
        .agg(
            count("*").alias("history_rows"),
            every(col("source") == HISTORY).alias("alone"),
        )
        .filter("alone")
    )
    return with_suggestion(unmatched.drop("alone"), snapshot_names)


def country_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's connected component in the rename graph, with its history row count.

    Renames are treated as undirected and transitive. Each group takes the name that sorts first.
    """
    renames = read_table(spark, data_dir, RENAMES_TABLE)
    vertices = renames.select(explode(array("old_name", "new_name")).alias(COUNTRY))
    components = graphs.find_connected_components(
        renames, "old_name", "new_name"
    ).withColumnRenamed("name", COUNTRY)
    occurrences = (
        read_history(spark, data_dir, [COUNTRY])
        .withColumn("in_history", lit(True))
        .unionByName(vertices, allowMissingColumns=True)
    )
    name_counts = checkpoint(
        drop_null_rows(occurrences, COUNTRY)
        .groupBy(COUNTRY)
        .agg(count("in_history").alias("own_rows"))
        .join(components, COUNTRY, "left")
    )
    groups = (
        drop_null_rows(name_counts, "component")
        .groupBy("component")
        .agg(
            F.min(COUNTRY).alias("group_name"),
            count("*").alias("n_names"),
            F.sum("own_rows").alias("group_rows"),
        )
    )
    return lookup_join(name_counts, groups, ["component"]).select(
        COUNTRY,
        coalesce("group_name", COUNTRY).alias("group_name"),
        coalesce("n_names", lit(1)).alias("n_names"),
        coalesce("group_rows", "own_rows").alias("group_rows"),
    )


def current_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former name to its current name, or null if its rename chain has a cycle."""
    return resolve_current_names(read_table(spark, data_dir, RENAMES_TABLE))


def rename_suggestions(
    spark: SparkSession, data_dir: str, output_root: str | None = None, max_gap: int = 3
) -> DataFrame:
    """For each name whose series ends before 2021, suggest the name whose series continues it.

    The renames table is not used to generate suggestions, only to flag those already known and
    to evaluate them. Recall and precision are saved as ``rename_suggestions_quality``.
    """
    endpoints = get_series_endpoints(
        read_panel(spark, data_dir, [COUNTRY, YEAR, *ALL_MEASURES]), ALL_MEASURES
    )
    ended_series = endpoints.filter(col("last") < SNAPSHOT_YEAR).selectExpr(
        "name AS old_name", "last"
    )
    suggestions = find_continuations(
        endpoints, len(ALL_MEASURES), max_gap, before=SNAPSHOT_YEAR
    )
    known_renames = (
        read_table(spark, data_dir, RENAMES_TABLE)
        .select("old_name", "new_name")
        .distinct()
        .join(ended_series, "old_name")
        .join(endpoints.selectExpr("name AS new_name", "first"), "new_name")
        .filter((col("first") - col("last")).between(1, max_gap))
        .selectExpr("old_name", "new_name", "true AS listed")
    )
    known_old_names = known_renames.selectExpr(
        "old_name", "true AS findable"
    ).distinct()
    labelled_suggestions = (
        ended_series.join(suggestions, "old_name", "left")
        .join(known_old_names, "old_name", "left")
        .join(known_renames, ["old_name", "new_name"], "left")
        .selectExpr(
            *(
                "old_name",
                "last AS last_year",
                "new_name AS suggested_name",
                "since AS since_year",
            ),
            *("listed IS NOT NULL AS is_listed", "findable"),
        )
    )
    return save_with_quality_metrics(
        labelled_suggestions,
        output_root,
        "rename_suggestions",
        "findable",
        share_of_listed_found=expr("try_divide(count_if(is_listed), count(findable))"),
        share_of_suggestions_listed=expr(
            "try_divide(count_if(is_listed), count(since_year))"
        ),
    )
