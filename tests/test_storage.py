"""Tests that sinks and stored tables overwrite only the targeted data."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import write_tables
from tests.sessions import get_query_plan
from wellpanel.plans import revisions, revisions_sql, storage, storage_sql
from wellpanel.sources import parquet, tables
from wellpanel.sources.feeds import read_feed
from wellpanel.sources.receipts import fingerprint_rows
from wellpanel.sources.stores import BatchStore, UpsertTable


def list_data_files(folder: Path) -> set[Path]:
    return {
        file for file in folder.rglob("part-*") if not file.parent.name.startswith(".")
    }


def test_save_overwrites_rows_and_schema_of_target_table_only(spark, tmp_path):
    parquet.save(spark.range(3), str(tmp_path), "other")
    other_files = list_data_files(tmp_path)
    parquet.save(spark.range(5), str(tmp_path), "answer")
    parquet.save(spark.range(1).selectExpr("'' AS text"), str(tmp_path), "answer")

    saved = spark.read.option("mergeSchema", True).parquet(str(tmp_path / "answer"))
    assert_same_rows(saved, [("",)])
    assert list_data_files(tmp_path / "other") == other_files


def test_saved_empty_dataframe_is_readable(spark, tmp_path):
    parquet.save(spark.range(3).filter("id < 0"), str(tmp_path), "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).columns == ["id"]


@pytest.mark.parametrize("name", ["", ".", "..", "../beside"])
def test_save_rejects_paths_not_directly_under_root(spark, tmp_path, name):
    with pytest.raises(ValueError, match="directly below"):
        parquet.save(spark.range(1), str(tmp_path / "root"), name)


def test_spread_repartitions_without_changing_rows(spark):
    repartitioned = parquet.spread(spark.range(100, numPartitions=1))
    assert repartitioned.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_same_rows(repartitioned, spark.range(100))


def test_balanced_export_writes_full_panel_to_evenly_sized_files(spark, data_dir):
    exported = storage.export_panel_balanced(spark, data_dir)
    assert_matches_sql(
        exported.drop("file_name"), storage_sql.HARMONISED_PANEL, data_dir
    )
    row_counts = [
        row["count"] for row in exported.groupBy("file_name").count().collect()
    ]
    assert len(row_counts) == 100
    assert max(row_counts) <= math.ceil(2 * sum(row_counts) / 100)


def test_save_balanced_evenly_distributes_duplicates_from_small_partitions(
    spark, tmp_path
):
    duplicates = spark.range(40, numPartitions=40).select(lit("same").alias("text"))
    saved = parquet.save_balanced(duplicates, str(tmp_path), "export", 20)
    assert {
        row["count"] for row in saved.groupBy("_metadata.file_name").count().collect()
    } == {2}


def test_reloading_edition_overwrites_only_its_year_partition(spark, odd_dir, tmp_path):
    storage.edition_rollover(spark, odd_dir, str(tmp_path))
    partition_dir = tmp_path / storage.STORED_PANEL / "year=2021"
    other_year_files = list_data_files(tmp_path) - list_data_files(partition_dir)
    # Simulate a partial file left by an interrupted load.
    (partition_dir / "part-stray.parquet").write_bytes(b"PAR1")

    snapshot = tables.read_table(spark, odd_dir, tables.SNAPSHOT_TABLE)
    reloaded = storage.load_edition(snapshot, str(tmp_path), 2021)
    assert_matches_sql(reloaded, storage_sql.EDITION_ROLLOVER, odd_dir)
    emptied = storage.load_edition(snapshot.limit(0), str(tmp_path), 2021)
    assert emptied.filter("year = 2021").isEmpty()
    assert (
        list_data_files(tmp_path) - list_data_files(partition_dir) == other_year_files
    )


def test_rejected_or_interrupted_load_preserves_old_edition(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_rename(*_):
        raise RuntimeError("stopped")

    storage.edition_rollover(spark, odd_dir, str(tmp_path))
    snapshot = tables.read_table(spark, odd_dir, tables.SNAPSHOT_TABLE)
    with pytest.raises(PySparkException, match="must be double"):
        storage.load_edition(
            snapshot.withColumn("ladder_score", lit("n/a")), str(tmp_path), 2021
        )
    monkeypatch.setattr(parquet, "rename", fail_rename)
    with pytest.raises(RuntimeError, match="stopped"):
        storage.load_edition(snapshot.limit(1), str(tmp_path), 2021)
    stored = spark.read.parquet(str(tmp_path / storage.STORED_PANEL))
    assert_matches_sql(
        tables.conform_history(stored), storage_sql.EDITION_ROLLOVER, odd_dir
    )


@pytest.mark.parametrize("process_dies", [False, True])
def test_interrupted_publish_is_rolled_back(spark, tmp_path, monkeypatch, process_dies):
    root = str(tmp_path)
    original_rename = parquet.rename

    def fail_staging_rename(session, path, new_path):
        if ".incoming-" in path:
            raise RuntimeError("stopped")
        original_rename(session, path, new_path)

    for n_rows in (1, 2):
        parquet.publish(spark.range(n_rows), root, "first-table")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(parquet, "rename", fail_staging_rename)
        if process_dies:
            patch.setattr(parquet, "recover", lambda *_: [])
        parquet.publish(spark.range(3), root, "first-table")
    assert (tmp_path / "first-table").exists() != process_dies

    parquet.publish(spark.range(4), root, "second-table")
    assert_same_rows(spark.read.parquet(str(tmp_path / "first-table")), [(0,), (1,)])
    assert parquet.recover(spark, root) == []


def test_file_count_per_year_is_independent_of_task_count(spark, small_dir, tmp_path):
    storage.save_panel_by_year(
        tables.read_history(spark, small_dir).repartition(20), str(tmp_path)
    )
    snapshot = tables.read_table(spark, small_dir, tables.SNAPSHOT_TABLE)
    stored = storage.load_edition(snapshot.repartition(20), str(tmp_path), 2021)
    assert len(list_data_files(tmp_path)) == stored.select("year").distinct().count()


def test_release_gate_passes_at_thresholds_and_keeps_last_valid_edition(
    spark, tmp_path
):
    def release(folder: str, n_raised: int, n_renamed: int):
        base = [(f"Land {n}", 2020, *[float(n)] * 7) for n in range(20)]
        new = [
            (
                name if n >= n_renamed else f"New {n}",
                None,
                *[n + 100.0 * (n < n_raised)] * 7,
            )
            for n, (name, *_) in enumerate(base)
        ]
        data_dir = write_tables(
            tmp_path / folder, wellbeing_history=base, wellbeing_snapshot=new
        )
        audit = storage.edition_release_gate(spark, data_dir, str(tmp_path / "out"))
        return audit.drop("measure").distinct().collect(), new

    audit_at_thresholds, published = release("good", n_raised=1, n_renamed=4)
    assert audit_at_thresholds == [(20, 20, 4, 0.05, True, 20)]
    assert release("shifted", n_raised=2, n_renamed=0)[0] == [
        (20, 20, 0, 0.1, False, 0)
    ]
    assert release("thinned", n_raised=0, n_renamed=5)[0] == [
        (20, 20, 5, 0.0, False, 0)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out" / "edition")), published)
    assert (
        spark.read.parquet(str(tmp_path / "out" / "audit")).filter("n_lost = 5").count()
        == 7
    )


def test_fingerprint_depends_on_null_position_and_duplicates_but_not_row_order(spark):
    def digest(*rows):
        return fingerprint_rows(spark.createDataFrame(list(rows), "a double, b double"))

    left, right = (1.0, None), (None, 1.0)
    assert digest(left, right) == digest(right, left)
    assert (
        len(
            {
                digest(left),
                digest(right),
                digest(left, left),
                digest(right, right),
                digest(),
            }
        )
        == 5
    )


def test_batch_store_ignores_uncommitted_writes(spark, tmp_path):
    table = BatchStore(spark, str(tmp_path), "id bigint")
    assert table.read_all().isEmpty()
    table.write(spark.range(2), 0)
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"PAR1")
    assert_same_rows(table.read_last(), [(0,), (1,)])

    for _ in range(2):
        table.write(spark.range(5, 6), 1)
    assert_same_rows(table.read_all(), [(0,), (1,), (5,)])
    assert_same_rows(table.read_last(before=1), [(0,), (1,)])


@pytest.mark.parametrize("fold_count", [1, 2, 99])
def test_merge_result_is_independent_of_compaction_frequency(
    spark, tmp_path, fold_count
):
    schema = "key string, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], fold_share=1e9, fold_count=fold_count
    )
    table.replace(
        spark.createDataFrame(
            [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 4)], schema
        )
    )
    batches = [
        [("a", 5, False), ("b", None, True), ("unknown", None, True)],
        [("b", 6, False), ("c", 7, False)],
        [("c", None, True), ("a", None, False)],
    ]
    for batch_id, changes in enumerate(batches, start=1):
        for _ in range(2):
            table.merge(
                spark.createDataFrame(changes, f"{schema}, is_deleted boolean"),
                batch_id,
            )

    assert_same_rows(table.read(), [("a", None), ("b", 6), (None, 4), (None, 4)])
    active_files = table.read().inputFiles()
    assert bool(table.superseded_folders()) == (fold_count <= len(batches))
    assert not any(
        folder in file for folder in table.superseded_folders() for file in active_files
    )


def test_interrupted_revision_merge_can_be_retried(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write = BatchStore.write

    def fail_during_compaction(store, df, batch_id):
        if batch_id == 1 and store.path.endswith("versions"):
            Path(store.folder(batch_id)).mkdir()
            raise RuntimeError("stopped")
        original_write(store, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(BatchStore, "write", fail_during_compaction)
        revisions.history_upsert(spark, odd_dir, str(tmp_path))

    feed = read_feed(spark, tables.table_path(odd_dir, tables.REVISIONS_TABLE))
    for _ in range(2):
        merged = revisions.merge_revisions(feed, str(tmp_path))
        assert_matches_sql(merged, revisions_sql.HISTORY_UPSERT, odd_dir)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "keyless_revisions")).drop("batch"),
        feed.filter("country_name IS NULL OR year IS NULL").distinct(),
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 2)])
def test_incremental_merges_in_any_order_match_single_merge(
    spark, odd_dir, tmp_path, order
):
    revisions.initialise_history(
        tables.read_table(spark, odd_dir, tables.HISTORY_TABLE), str(tmp_path)
    )
    feed = read_feed(spark, tables.table_path(odd_dir, tables.REVISIONS_TABLE))
    for batch in order:
        merged = revisions.merge_revisions(
            feed.filter(f"revision_id % 3 = {batch}"), str(tmp_path)
        )
    assert_matches_sql(merged, revisions_sql.HISTORY_UPSERT, odd_dir)


def test_uncompacted_merges_preserve_predicate_pushdown_and_column_pruning(
    spark, large_scale, medium_dir, tmp_path
):
    revisions.initialise_history(tables.read_history(spark, medium_dir), str(tmp_path))
    feed = read_feed(spark, tables.table_path(medium_dir, tables.REVISIONS_TABLE))
    merged = revisions.merge_revisions(
        feed.filter("revision_id % 500 = 0"), str(tmp_path)
    )
    plan = get_query_plan(merged.filter("year = 2019").select("life_ladder"))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert "LeftAnti" in plan and len(scans) >= 2
    assert all(
        "EqualTo(year,2019)" in filters and "gdp" not in schema
        for filters, schema in scans
    )
