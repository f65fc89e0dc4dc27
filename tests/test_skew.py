"""Tests that skew-aware operators match Spark's built-ins and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lead,
    lit,
    median,
    rank,
    repeat,
)

from tests.comparison import assert_same_rows
from tests.sessions import LARGE_SCALE_SETTINGS, get_query_plan, work_done
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.operators.ordered import distinct_with_next
from wellpanel.operators.profile import find_duplicate_keys
from wellpanel.operators.ranking import with_rank
from wellpanel.operators.series import compute_rolling_means
from wellpanel.operators.skew import find_hot_key_hashes, split_hot_keys
from wellpanel.operators.statistics import compute_medians
from wellpanel.runtime import settings

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows have a null key, and most of those are exact duplicates."""
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        "if(id % 2 = 0, NULL, int(id % 1000)) AS key",
        "if(id % 2 = 0 AND id % 3 > 0, 0, xxhash64(id) % 5000) / 4 AS value",
    )


@pytest.fixture
def labels(spark):
    return spark.range(900).selectExpr(
        "nullif(id, 0) AS key", "concat('label ', id) AS label"
    )


def largest_partition_fraction(df) -> float:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = df.select("*").rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_split_hot_keys_isolates_all_rows_of_hot_key(large_scale, rows):
    cold_df, hot_df = split_hot_keys(rows, ["key"])
    assert hot_df.filter("key IS NULL").count() == N_ROWS / 2
    assert cold_df.count() == N_ROWS - hot_df.count() > 0.45 * N_ROWS


def test_sampling_detects_hot_key_at_end_of_large_table(spark):
    keys = spark.range(3_000_000).selectExpr("least(id, 2000000) AS key")
    assert find_hot_key_hashes(keys, ["key"]) == list(
        spark.sql("SELECT xxhash64(2000000L)").first()
    )


def test_no_hot_keys_when_table_fits_in_one_task(rows):
    assert split_hot_keys(rows, ["key"])[1] is None


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(any_scale, rows, labels, how):
    expected = rows.join(
        labels.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(lookup_join(rows, labels, ["key"], how), expected)


def test_lookup_is_broadcast_only_within_threshold(spark, rows, labels):
    long_labels = labels.withColumn("label", repeat("label", 100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        assert "BroadcastHashJoin" in get_query_plan(lookup_join(rows, labels, ["key"]))
        assert not Lookup(long_labels, ["key"]).is_small
        assert "Broadcast" not in get_query_plan(
            lookup_join(rows, long_labels, ["key"])
        )


@pytest.mark.parametrize(
    ("limit", "join"), [("10kb", "ShuffledHashJoin"), ("1kb", "SortMergeJoin")]
)
def test_shuffled_lookup_uses_hash_join_only_if_partitions_fit_in_memory(
    spark, rows, labels, limit, join
):
    broadcast = lookup_join(rows, labels, ["key"])
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": limit}
    ):
        shuffled = lookup_join(rows, labels, ["key"])
        assert join in get_query_plan(shuffled)
        assert_same_rows(shuffled, broadcast)


def test_shuffled_lookup_spreads_exact_duplicates_across_partitions(
    large_scale, rows, labels
):
    assert largest_partition_fraction(lookup_join(rows, labels, ["key"])) < 0.25


def test_skewed_lookup_join_preserves_predicate_pushdown_and_column_pruning(
    spark, large_scale, rows, labels, tmp_path
):
    rows.withColumn("note", lit("unused")).write.parquet(str(tmp_path / "rows"))
    joined = lookup_join(spark.read.parquet(str(tmp_path / "rows")), labels, ["key"])
    plan = get_query_plan(joined.filter("value = 1").select("label"))
    assert plan.count("EqualTo(value,1.0)") == 2
    assert "note" not in plan


def test_with_rank_matches_window_rank(any_scale, rows):
    window_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ranked = with_rank(rows, "value", ["key"])
    assert_same_rows(ranked, rows.withColumn("rank", window_rank))
    assert largest_partition_fraction(ranked) < 0.25


def test_medians_match_builtin_median(any_scale, rows):
    assert_same_rows(
        compute_medians(rows, "value", ["key"]),
        rows.groupBy("key").agg(median("value")),
    )


def test_distinct_with_next_matches_window_lead(large_scale, rows):
    next_value = lead("value").over(Window.partitionBy("key").orderBy("value"))
    with_next = distinct_with_next(rows, "value", ["key"], ["value"], "next")
    assert largest_partition_fraction(with_next) < 0.25
    assert_same_rows(with_next, rows.distinct().withColumn("next", next_value))


def test_find_duplicate_keys_preaggregates_hot_key_before_shuffle(
    spark, large_scale, rows
):
    is_flagged = col("value") > 0
    duplicates = find_duplicate_keys(rows, ["key"], ["value"], is_flagged)
    with work_done(spark) as metrics:
        actual = duplicates.collect()
    assert metrics.rows_shuffled < 0.75 * N_ROWS
    counts = [count("*"), count_if(is_flagged), count_distinct("value")]
    assert_same_rows(
        actual, rows.groupBy("key").agg(*counts, F.min("value"), F.max("value"))
    )


def test_rolling_means_preaggregate_hot_key_by_period_before_shuffle(
    spark, large_scale
):
    series = spark.range(N_ROWS, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 0, id % 400) AS key", "id % 11 AS period", "id / 4 AS value"
    )
    means = compute_rolling_means(series, "value", 3, "key", "period")
    with work_done(spark) as metrics:
        actual = means.collect()
    assert metrics.rows_shuffled < 0.6 * N_ROWS
    window = Window.partitionBy("key").orderBy("period").rangeBetween(-2, 0)
    expected = series.select(
        "key", "period", avg("value").over(window), count("*").over(window)
    )
    assert_same_rows(actual, expected.distinct())
