"""Operators for the publisher's revision feed: upserts and deletes keyed by country and year.

The latest revision of a key is determined by ``issued_at``, with ties broken by the higher
``revision_id``. ``received_at`` does not affect this order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from wellpanel.columns import COUNTRY, HISTORY_RENAMES, YEAR
from wellpanel.operators.joins import lookup_join
from wellpanel.operators.ordered import distinct_with_next
from wellpanel.runtime import checkpoint

KEY_COLUMNS = (COUNTRY, YEAR)
MEASURE_COLUMNS = tuple(HISTORY_RENAMES)
ISSUE_ORDER = ("issued_at", "revision_id")


def has_key() -> Column:
    """Return whether a revision has a non-null country and year."""
    return col(COUNTRY).isNotNull() & col(YEAR).isNotNull()


def is_delete() -> Column:
    """Return whether a revision deletes its key."""
    return col("change_type") == "delete"


def latest_revision_agg() -> Column:
    """Return an aggregate for a group's latest revision, as a struct with ``is_deleted``."""
    return F.max(
        struct(*ISSUE_ORDER, is_delete().alias("is_deleted"), *MEASURE_COLUMNS)
    )


def get_latest_revisions(feed_df: DataFrame) -> DataFrame:
    """Return the latest revision per key, using partial aggregation to reduce the shuffle."""
    by_key = feed_df.filter(has_key()).groupBy(*KEY_COLUMNS)
    return by_key.agg(latest_revision_agg().alias("last")).select(
        *KEY_COLUMNS, "last.*"
    )


def filter_newer_revisions(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep revisions that are newer than the one stored for their key, or whose key has none."""
    version = struct(*ISSUE_ORDER)
    stored_versions_df = stored_df.filter(col("revision_id").isNotNull()).select(
        *KEY_COLUMNS, version.alias("known")
    )
    is_newer = col("known").isNull() | (version > col("known"))
    return (
        latest_df.join(stored_versions_df, list(KEY_COLUMNS), "left")
        .filter(is_newer)
        .drop("known")
    )


def apply_revisions_to_history(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Apply each key's latest revision to the history, replacing or deleting all rows for that key."""
    latest_df = checkpoint(get_latest_revisions(feed_df))
    unrevised_df = lookup_join(
        history_df.select(*KEY_COLUMNS, *MEASURE_COLUMNS),
        latest_df.select(*KEY_COLUMNS),
        KEY_COLUMNS,
        "anti",
    )
    return unrevised_df.unionByName(
        latest_df.filter("NOT is_deleted").select(*KEY_COLUMNS, *MEASURE_COLUMNS)
    )


def keyless_revisions(feed_df: DataFrame) -> DataFrame:
    """Return the revisions with a null country or year, deduplicated by ``revision_id``."""
    return feed_df.filter(~has_key()).dropDuplicates(["revision_id"])


def build_validity_periods(feed_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, each valid from its issue time until the next revision of its key."""
    versions_df = feed_df.filter(has_key()).select(
        *KEY_COLUMNS, *ISSUE_ORDER, "change_type", *MEASURE_COLUMNS
    )
    return (
        distinct_with_next(
            versions_df, "issued_at", KEY_COLUMNS, ISSUE_ORDER, "valid_to"
        )
        .filter(~is_delete())
        .select(
            "revision_id",
            *KEY_COLUMNS,
            *MEASURE_COLUMNS,
            col("issued_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def compute_mean_by_vintage(
    history_df: DataFrame, feed_df: DataFrame, measure: str, year: int
) -> DataFrame:
    """Compute a year's mean of ``measure`` as of the end of each month that received revisions.

    To avoid replaying the history once per month, each country's states become validity intervals.
    These are summed across countries, and only those few sums are exploded over the months.
    """
    received_month = trunc(to_date("received_at"), "month").alias("since")
    is_target_year = col(YEAR) == year
    value = when(~is_delete(), col(measure))

    # The history is each country's initial state: its null month and issue time sort first.
    baseline_df = (
        history_df.filter(is_target_year)
        .groupBy(COUNTRY)
        .agg(count(measure).alias("n_values"), F.sum(measure).alias("total"))
    )
    revisions_df = feed_df.filter(is_target_year & has_key()).select(
        COUNTRY,
        received_month,
        *ISSUE_ORDER,
        value.isNotNull().cast("bigint").alias("n_values"),
        value.alias("total"),
    )
    country_window = Window.partitionBy(COUNTRY).orderBy(asc_nulls_first("since"))
    intervals_df = (
        baseline_df.unionByName(revisions_df, allowMissingColumns=True)
        .groupBy(COUNTRY, "since")
        .agg(F.max(struct(*ISSUE_ORDER, "n_values", "total")).alias("state"))
        .select(
            "since",
            lead("since").over(country_window).alias("until"),
            F.max("state").over(country_window).alias("state"),
        )
        .groupBy("since", "until")
        .agg(
            F.sum("state.n_values").alias("n_values"),
            F.sum("state.total").alias("total"),
        )
    )

    vintages_df = feed_df.select(received_month.alias("vintage")).distinct()
    vintage = col("vintage")
    effective_df = (
        intervals_df.withColumn(
            "vintages", vintages_df.agg(collect_list("vintage")).scalar()
        )
        .withColumn("vintage", explode("vintages"))
        .filter(col("since").isNull() | (col("since") <= vintage))
        .filter(col("until").isNull() | (col("until") > vintage))
        .select("vintage", "n_values", "total")
    )
    return (
        effective_df.unionByName(
            vintages_df.withColumn("n_values", lit(0)), allowMissingColumns=True
        )
        .groupBy("vintage")
        .agg(
            F.sum("n_values").alias("n_values"),
            try_divide(F.sum("total"), F.sum("n_values")).alias("mean"),
        )
    )
