"""Test the report end to end: expected results, restarts and cleanup."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, substring_index

from tests.comparison import assert_same_rows
from tests.datasets import write_table, write_tables
from tests.sessions import is_cache_empty, work_done
from tests.worked_example import (
    EXPECTED_ANSWERS,
    EXPECTED_MAIN_FIGURES,
    write_csv_folders,
)
from wellpanel.functions.rules import Rule
from wellpanel.operators.harmonise import SchemaError
from wellpanel.plans import questions, report
from wellpanel.plans.deliveries import build_report_from_folders
from wellpanel.plans.report import (
    DEFAULT_SETTINGS,
    FOLDERS,
    ReportSettings,
    read_report,
    run_report,
)
from wellpanel.sources.csv_files import read_csv


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    folders = write_csv_folders(tmp_path_factory.mktemp("example"))
    return [read_csv(spark, folder) for folder in folders]


@pytest.mark.parametrize("cache", [False, True])
def test_writes_expected_result_to_each_folder(spark, sources, tmp_path, cache):
    assert run_report(*sources, str(tmp_path), cache=cache) == list(FOLDERS)
    for folder, rows in EXPECTED_ANSWERS.items():
        assert_same_rows(spark.read.parquet(str(tmp_path / folder)), rows)
    assert is_cache_empty(spark)


def test_invalid_csv_lines_are_quarantined_without_affecting_results(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "wellpanel")
    snapshot_dir, history_dir = write_csv_folders(tmp_path)
    # Both files are intentionally invalid.
    Path(snapshot_dir, "no_region.csv").write_text(
        "Country name,Ladder score\nUtopia,10\n"
    )
    Path(history_dir, "late.csv").write_text(
        "year,LIFE LADDER,Country name,Log GDP per capita,Healthy life expectancy\n"
        "2020,NaN,Utopia,20,99\n"
        '2020,9.9,"Utopia,20,99\n'
    )
    output_root = tmp_path / "out"
    for _ in range(2):
        result = build_report_from_folders(
            spark, snapshot_dir, history_dir, str(output_root)
        )
        assert_same_rows(result, EXPECTED_MAIN_FIGURES)
    assert "Quarantined 3 of 33 lines" in caplog.text

    quarantine, files, profile = (
        spark.read.parquet(str(output_root / name))
        for name in ("lines/outcome=quarantine", "files", "profile")
    )
    file_name = substring_index("file_path", "/", -1)
    assert_same_rows(
        quarantine.join(files, "file_id").select(file_name, "line_no", "reason"),
        [
            ("no_region.csv", 2, "bad_header"),
            ("late.csv", 2, "bad_number"),
            ("late.csv", 3, "malformed"),
        ],
    )
    gdp_stats = profile.filter(
        "source = 'snapshot' AND column_name = 'logged_gdp_per_capita'"
    ).first()
    assert gdp_stats[2:7] == pytest.approx((12, 10.25, 0.825723, 8.75, 11.5))
    assert is_cache_empty(spark)


def test_restart_resumes_after_failure(spark, sources, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(questions, "longest_lived", fail)
        run_report(*sources, str(tmp_path), cache=True)
    assert is_cache_empty(spark)

    assert run_report(*sources, str(tmp_path)) == list(FOLDERS[-2:])
    assert (
        run_report(*(source.repartition(3) for source in sources), str(tmp_path)) == []
    )
    assert_same_rows(read_report(spark, str(tmp_path)), EXPECTED_MAIN_FIGURES)


def test_restart_skips_unchanged_input_and_detects_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", wellbeing_snapshot=[("First", "Asia", 5.0)]
    )
    report.report_with_restart(spark, data_dir, str(tmp_path / "out"))
    with work_done(spark) as metrics:
        report.report_with_restart(spark, data_dir, str(tmp_path / "out"))
    assert metrics.rows_read == 0

    late_file = Path(data_dir, "wellbeing_snapshot.parquet", "late.parquet")
    write_table(late_file, "wellbeing_snapshot", [("Late", "Asia", 6.0)])
    result = report.report_with_restart(spark, data_dir, str(tmp_path / "out"))
    assert (
        result.filter(result.folder == report.HAPPIEST).first().country_name == "Late"
    )


def test_restart_rewrites_corrupt_output_folders(spark, sources, tmp_path):
    run_report(*sources, str(tmp_path))
    # Simulate corruption: one truncated file and one orphaned file from another attempt.
    part_file = next((tmp_path / report.HAPPIEST).glob("part-*"))
    part_file.write_bytes(part_file.read_bytes()[:20])
    (tmp_path / report.GDP_CHANGE / "part-stray.parquet").write_bytes(b"PAR1")

    assert run_report(*sources, str(tmp_path)) == [report.HAPPIEST, report.GDP_CHANGE]
    assert_same_rows(read_report(spark, str(tmp_path)), EXPECTED_MAIN_FIGURES)


def test_changed_input_or_settings_invalidate_previous_results(
    spark, sources, tmp_path
):
    snapshot, history = sources
    single_rule_settings = replace(DEFAULT_SETTINGS, rules=(Rule("World"),))
    run_report(
        snapshot.filter("`Country name` != 'Finland'"),
        history,
        str(tmp_path),
        folders=FOLDERS[:1],
    )
    run_report(
        snapshot, history, str(tmp_path), single_rule_settings, folders=FOLDERS[1:2]
    )

    assert run_report(snapshot, history, str(tmp_path)) == list(FOLDERS)
    assert_same_rows(read_report(spark, str(tmp_path)), EXPECTED_MAIN_FIGURES)


def test_invalid_input_is_rejected_before_writing_output(spark, sources, tmp_path):
    snapshot, history = sources
    with pytest.raises(SchemaError, match="regional_indicator"):
        run_report(snapshot.drop("Regional indicator"), history, str(tmp_path))
    with pytest.raises(PySparkException, match="must be double: Finland"):
        finland_df = history.filter("`Country name` = 'Finland'")
        run_report(
            snapshot,
            finland_df.withColumn("Life Ladder", col("Country name")),
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="no answers named"):
        run_report(snapshot, history, str(tmp_path), folders=["Ejercicio7"])
    assert not list(tmp_path.iterdir())
    assert is_cache_empty(spark)


def test_default_settings_match_2021_edition():
    assert ReportSettings.for_edition(2021) == DEFAULT_SETTINGS
