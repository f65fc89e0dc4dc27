"""Tests that the CLI runs jobs with the given paths and options."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.test_jobs_match_sql import SQL_BY_JOB
from tests.worked_example import EXPECTED_MAIN_FIGURES, write_csv_folders
from wellpanel.cli import main
from wellpanel.plans import report_sql, revisions_sql
from wellpanel.plans.catalogue import all_jobs
from wellpanel.plans.report import read_report
from wellpanel.plans.revisions import read_stored_history
from wellpanel.plans.storage import STORED_PANEL


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in SQL_BY_JOB)


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^### (\w+)$", text, re.MULTILINE)) == sorted(all_jobs())


def test_run_passes_job_options_and_writes_output(spark, small_dir, tmp_path):
    main(["run", "top_k_rows", "--data", small_dir, "--out", str(tmp_path), "--k", "3"])
    output_df = spark.read.parquet(str(tmp_path / "top_k_rows"))
    assert_same_rows(output_df.select("place"), [(1,), (2,), (3,)])


def test_report_runs_from_parquet_tables(spark, small_dir, tmp_path):
    snapshot, history = (
        f"{small_dir}/wellbeing_{kind}.parquet" for kind in ("snapshot", "history")
    )
    main(
        ["report", "--snapshot", snapshot, "--history", history, "--out", str(tmp_path)]
    )
    assert_matches_sql(
        read_report(spark, str(tmp_path)), report_sql.PRIMARY_METRICS, small_dir
    )


@pytest.mark.parametrize("command", ["report-csv", "report --format csv --cache"])
def test_report_runs_from_csv_directories(spark, tmp_path, command):
    snapshot, history = write_csv_folders(tmp_path)
    out_dir = str(tmp_path / "out")
    main(
        [
            *command.split(),
            "--snapshot",
            snapshot,
            "--history",
            history,
            "--out",
            out_dir,
        ]
    )
    assert_same_rows(read_report(spark, out_dir), EXPECTED_MAIN_FIGURES)


def test_csv_report_fails_on_java_style_numeric_literals(spark, tmp_path):
    snapshot, history = write_csv_folders(tmp_path)
    (csv_path,) = Path(history).iterdir()
    # Deliberately corrupt the years with a suffix that Java would accept as numeric.
    csv_path.write_text(csv_path.read_text().replace(",2019,", ",2019d,"))
    path_args = [
        "--snapshot",
        snapshot,
        "--history",
        history,
        "--out",
        str(tmp_path / "out"),
    ]
    with pytest.raises(PySparkException, match="must be bigint: 2019d"):
        main(["report", "--format", "csv", *path_args])
    assert not (tmp_path / "out").exists()


def test_merge_upserts_revisions_into_new_and_existing_history(
    spark, odd_dir, tmp_path
):
    merge_args = [
        "merge",
        "--feed",
        f"{odd_dir}/history_revisions.parquet",
        "--out",
        str(tmp_path),
    ]
    main([*merge_args, "--history", f"{odd_dir}/wellbeing_history.parquet"])
    main(merge_args)
    history_df = read_stored_history(spark, str(tmp_path))
    assert_matches_sql(history_df, revisions_sql.HISTORY_UPSERT, odd_dir)


def test_load_edition_is_idempotent_and_preserves_other_years(spark, odd_dir, tmp_path):
    snapshot = f"{odd_dir}/wellbeing_snapshot.parquet"
    for year in ("2021", "2022", "2022"):
        main(
            [
                "load-edition",
                "--snapshot",
                snapshot,
                "--year",
                year,
                "--out",
                str(tmp_path),
            ]
        )
    n_rows = spark.read.parquet(snapshot).count()
    counts_by_year = (
        spark.read.parquet(str(tmp_path / STORED_PANEL)).groupBy("year").count()
    )
    assert_same_rows(counts_by_year, [(2021, n_rows), (2022, n_rows)])


def test_ingest_is_idempotent(spark, tmp_path):
    snapshot, history = write_csv_folders(tmp_path)
    out_dir = tmp_path / "out"
    for _ in range(2):
        main(
            [
                "ingest",
                "--snapshot",
                snapshot,
                "--history",
                history,
                "--out",
                str(out_dir),
            ]
        )
    counts_by_kind = (
        spark.read.parquet(str(out_dir / "lines"))
        .groupBy("outcome", "file_kind")
        .count()
    )
    assert_same_rows(
        counts_by_kind, [("panel", "snapshot", 13), ("panel", "history", 17)]
    )


@pytest.mark.parametrize(
    "name", [name for name, job in all_jobs().items() if job not in SQL_BY_JOB]
)
def test_jobs_without_sql_run_on_empty_tables(spark, empty_dir, tmp_path, name):
    main(["run", name, "--data", empty_dir, "--out", str(tmp_path)])
    (output_path,) = set(tmp_path.iterdir()) - {tmp_path / f"{name}_quality"}
    expected_counts = {"gdp_change_bootstrap": 1, "ladder_regression": 7}
    assert spark.read.parquet(str(output_path)).count() == expected_counts.get(name, 0)
