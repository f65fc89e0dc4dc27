"""Tests that streaming results are independent of arrival order, batching, replays and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import make_edge_case_tables, write_table, write_tables
from tests.sessions import is_cache_empty, work_done
from tests.worked_example import HISTORY_CSV, write_csv_folders
from wellpanel.columns import SCORE_COLUMNS
from wellpanel.plans import deliveries_sql, streams, streams_sql
from wellpanel.sources.deliveries import stream_lines, stream_text
from wellpanel.sources.feeds import stream_feed
from wellpanel.streaming.ingest import FileIngest, LineIngest
from wellpanel.streaming.monitoring import DailyCounts, ScoreAlerts
from wellpanel.streaming.standings import (
    LatestRevisions,
    RegionYearMeans,
    YearlyLeaders,
)

OLD_FILE_TIMES = (datetime(2001, 1, 1).timestamp(),) * 2

JOBS = {
    LatestRevisions: (streams.stream_latest_revisions, streams_sql.LATEST_REVISIONS),
    YearlyLeaders: (streams.stream_yearly_leaders, streams_sql.YEARLY_LEADERS),
    RegionYearMeans: (streams.stream_region_year_means, streams_sql.REGION_YEAR_MEANS),
    DailyCounts: (
        streams.stream_daily_revision_counts,
        streams_sql.DAILY_REVISION_COUNTS,
    ),
    ScoreAlerts: (streams.stream_revision_alerts, streams_sql.REVISION_ALERTS),
}


def write_revision_file(data_dir: str, revisions: list[tuple]) -> Path:
    feed_dir = Path(data_dir, "history_revisions.parquet")
    path = feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    write_table(path, "history_revisions", revisions)
    return path


def make_revision(
    day: int, name: str, score: float | None, change_type: str = "upsert"
) -> tuple:
    issued_at = datetime(2021, 4, day)
    return day, name, 2020, change_type, score, None, None, issued_at, issued_at


def run_with_failure_before_commit(monkeypatch, job_class, run) -> None:
    """Run a job, injecting a failure after the batch is written but before Spark commits it."""
    original_store = job_class.store

    def store_then_fail(job, batch, batch_id):
        original_store(job, batch, batch_id)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(job_class, "store", store_then_fail)
        run()


@pytest.mark.parametrize("job_class", JOBS)
def test_out_of_order_batches_match_sql_after_restart(
    spark, tmp_path, monkeypatch, job_class
):
    plan, sql = JOBS[job_class]
    tables = make_edge_case_tables()
    feed = tables.pop("history_revisions")
    random.Random(1).shuffle(feed)
    data_dir = write_tables(tmp_path / "data", **tables)

    def run():
        return plan(spark, data_dir, str(tmp_path / "out"))

    write_revision_file(data_dir, feed[:250])
    run()
    write_revision_file(data_dir, feed[200:-10])
    run_with_failure_before_commit(monkeypatch, job_class, run)
    write_revision_file(data_dir, feed[-10:] + feed[:10])
    assert_matches_sql(run(), sql, data_dir)


@pytest.mark.parametrize(
    ("job_class", "table", "condition"),
    [
        (LatestRevisions, "keyless", "country_name IS NULL OR year IS NULL"),
        (DailyCounts, "late", "received_at > issued_at + INTERVAL 168 HOURS"),
    ],
)
def test_side_tables_deduplicate_revisions(
    spark, odd_dir, tmp_path, job_class, table, condition
):
    feed_dir = f"{odd_dir}/history_revisions.parquet"
    job = job_class(spark, str(tmp_path))
    job.catch_up(stream_feed(spark, feed_dir, batch_bytes=1))
    side_table = getattr(job, table)
    assert len(list(side_table.finished())) == 3
    expected = (
        spark.read.parquet(feed_dir).filter(condition).select("revision_id").distinct()
    )
    assert_same_rows(side_table.read_all().select("revision_id"), expected)


def test_yearly_leader_is_replaced_after_score_decrease_or_delete(spark, tmp_path):
    history = [("a", 2020, 8.0), ("a", 2020, 7.5), ("b", 2020, 7.0), ("c", 2019, 1.0)]
    data_dir = write_tables(tmp_path / "data", wellbeing_history=history)
    steps = [
        ([make_revision(2, "new", 8.0)], [("a", 8.0), ("new", 8.0)]),
        (
            [make_revision(5, "a", None, "delete"), make_revision(3, "new", 6.0)],
            [("b", 7.0)],
        ),
        ([make_revision(4, "a", 9.0)], [("b", 7.0)]),
        ([make_revision(6, "b", None), make_revision(7, "new", None, "delete")], []),
        ([make_revision(8, "a", 2.0)], [("a", 2.0)]),
    ]
    for revisions, expected_leaders in steps:
        write_revision_file(data_dir, revisions)
        assert_same_rows(
            streams.stream_yearly_leaders(spark, data_dir, str(tmp_path / "out")),
            [(2019, "c", 1.0), *((2020, *leader) for leader in expected_leaders)],
        )


@pytest.mark.parametrize("job_class", [ScoreAlerts, RegionYearMeans])
def test_small_batch_reads_only_affected_buckets(spark, tmp_path, job_class):
    plan, sql = JOBS[job_class]
    names = [f"Land {n}" for n in range(16_000)]
    data_dir = write_tables(
        tmp_path / "data",
        wellbeing_history=[(name, 2020, 5.0) for name in names],
        wellbeing_snapshot=[(name, "North") for name in names],
        history_revisions=[
            (100 + n, *make_revision(1, name, 6.0)[1:]) for n, name in enumerate(names)
        ],
    )
    plan(spark, data_dir, str(tmp_path / "out"))
    write_revision_file(
        data_dir, [make_revision(2, names[0], 9.0), make_revision(3, names[1], 1.0)]
    )
    with work_done(spark) as metrics:
        result = plan(spark, data_dir, str(tmp_path / "out"))
    # The batch should read only 2 of the 16 buckets, from at most three tables.
    assert metrics.rows_read < 3.3 * len(names) * 2 / 16
    assert_matches_sql(result, sql, data_dir)


def test_yearly_leaders_come_from_history_when_feed_is_empty(spark, tmp_path):
    history = spark.createDataFrame(
        [("a", 2020, 8.0), ("b", 2020, 7.0)] * 2, SCORE_COLUMNS
    )
    (tmp_path / "feed").mkdir()
    job = YearlyLeaders(spark, str(tmp_path / "out"), history)
    assert_same_rows(
        job.catch_up(stream_feed(spark, str(tmp_path / "feed"))), [(2020, "a", 8.0)]
    )


def test_revision_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", history_revisions=[make_revision(1, "a", 5.0)]
    )
    streams.stream_latest_revisions(spark, data_dir, str(tmp_path / "out"))
    os.utime(
        write_revision_file(data_dir, [make_revision(2, "b", 6.0)]), OLD_FILE_TIMES
    )
    assert (
        streams.stream_latest_revisions(spark, data_dir, str(tmp_path / "out")).count()
        == 2
    )


def test_region_means_exclude_superseded_and_deleted_revisions(spark, tmp_path):
    snapshot = [("a", "North"), ("b", "North"), ("c", "South")]
    data_dir = write_tables(tmp_path / "data", wellbeing_snapshot=snapshot)
    for revisions in (
        [
            make_revision(1, "a", 1e30),
            make_revision(2, "b", 5.0),
            make_revision(3, "c", 4.0),
        ],
        [make_revision(4, "a", 6.0), make_revision(5, "c", None, "delete")],
    ):
        write_revision_file(data_dir, revisions)
        means = streams.stream_region_year_means(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(means, [("North", 2020, 2, 5.5)])


def test_lines_are_ingested_exactly_once_across_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = make_edge_case_tables()["csv_lines"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LineIngest(spark, str(tmp_path / "out"))

    def run():
        return job.catch_up(stream_lines(spark, str(input_dir)))

    write_table(
        input_dir / "1.parquet", "csv_lines", [line for line in lines if line[0] >= 2]
    )
    run_with_failure_before_commit(monkeypatch, LineIngest, run)
    write_table(
        input_dir / "2.parquet", "csv_lines", [line for line in lines if line[0] < 2]
    )
    file_stats = run()

    assert_matches_sql(job.panel(), deliveries_sql.CSV_INGEST_PANEL, odd_dir)
    assert_matches_sql(job.quarantine(), deliveries_sql.CSV_QUARANTINE, odd_dir)
    data_line_file_ids = [
        file_id for file_id, _, line_no, text in lines if line_no > 1 and text
    ]
    assert_same_rows(
        file_stats.selectExpr("file_id", "n_accepted + n_rejected"),
        {(file_id, data_line_file_ids.count(file_id)) for file_id, *_ in lines},
    )
    means_sql = f"""
        SELECT file_id, avg(ladder_score) AS avg_ladder_score
        FROM ({deliveries_sql.CSV_INGEST_PANEL}) WHERE ladder_score IS NOT NULL GROUP BY file_id
    """
    assert_matches_sql(
        file_stats.select("file_id", "avg_ladder_score").dropna(), means_sql, odd_dir
    )
    assert is_cache_empty(spark)


def test_backlog_is_processed_in_batches_of_whole_files(spark, tmp_path):
    snapshot_dir, history_dir = write_csv_folders(tmp_path)
    Path(history_dir, "again.csv").write_text(HISTORY_CSV)
    job = FileIngest(spark, str(tmp_path / "out"))
    file_stats = job.catch_up(
        stream_text(spark, snapshot_dir, history_dir, batch_bytes=1)
    )
    assert list(job.lines.finished()) == [1, 0]
    assert_same_rows(
        file_stats.select("n_accepted", "n_rejected"), [(13, 0), (17, 0), (17, 0)]
    )


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    snapshot_dir, history_dir = write_csv_folders(tmp_path)
    job = FileIngest(spark, str(tmp_path / "out"))
    query = job.start(
        stream_text(spark, snapshot_dir, history_dir), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        # The last line is deliberately truncated.
        (tmp_path / "again.csv").write_text(HISTORY_CSV + "Finland,2021\n")
        os.utime(tmp_path / "again.csv", OLD_FILE_TIMES)
        (tmp_path / "again.csv").rename(Path(history_dir, "again.csv"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result().select("n_accepted", "n_rejected"), [(13, 0), (17, 0), (17, 1)]
    )
