"""Command-line interface. Set cluster size and other Spark options through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from wellpanel.columns import SNAPSHOT_YEAR
from wellpanel.plans.catalogue import all_jobs
from wellpanel.plans.deliveries import build_report_from_folders
from wellpanel.plans.report import ReportSettings, read_report, run_report
from wellpanel.plans.revisions import merge_revisions, initialise_history
from wellpanel.plans.storage import load_edition
from wellpanel.runtime import SESSION_SETTINGS
from wellpanel.sources.csv_files import read_csv
from wellpanel.sources.deliveries import stream_text
from wellpanel.sources.feeds import read_feed
from wellpanel.sources.parquet import save
from wellpanel.streaming.ingest import FileIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wellpanel").setLevel(logging.INFO)
    arguments.command(arguments)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("wellpanel")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _report(arguments: argparse.Namespace) -> None:
    """Build and save the report from two tables; rerun to resume an interrupted run."""
    spark = _get_spark_session()
    # Read numbers as strings to use the report's validation, which is stricter than inference.
    read_text = partial(read_csv, spark, text_columns=None)
    paths = arguments.snapshot, arguments.history
    snapshot, history = map(
        read_text if arguments.format == "csv" else spark.read.parquet, paths
    )
    settings = ReportSettings.for_edition(arguments.year)
    run_report(
        snapshot,
        history,
        arguments.out,
        settings,
        cache=arguments.cache,
        input_paths=paths,
    )
    read_report(spark, arguments.out).show(truncate=False)


def _report_csv(arguments: argparse.Namespace) -> None:
    """Validate two folders of CSV files and save the report built from the valid records."""
    settings = ReportSettings.for_edition(arguments.year)
    folders = arguments.snapshot, arguments.history
    build_report_from_folders(
        _get_spark_session(), *folders, arguments.out, settings
    ).show(truncate=False)


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest new CSV files from the snapshot and history folders exactly once."""
    spark = _get_spark_session()
    stream = stream_text(spark, arguments.snapshot, arguments.history)
    job = FileIngest(spark, arguments.out, arguments.year)
    job.start(stream, arguments.every).awaitTermination()
    job.result().show(truncate=False)


def _load_edition(arguments: argparse.Namespace) -> None:
    """Overwrite one year of the stored panel with a yearly edition."""
    load_edition(
        _get_spark_session().read.parquet(arguments.snapshot),
        arguments.out,
        arguments.year,
    )


def _merge(arguments: argparse.Namespace) -> None:
    """Merge revisions into the stored history; idempotent and independent of arrival order."""
    spark = _get_spark_session()
    if arguments.history:
        initialise_history(spark.read.parquet(arguments.history), arguments.out)
    merge_revisions(read_feed(spark, arguments.feed), arguments.out)


def _run(arguments: argparse.Namespace) -> None:
    job = arguments.job
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    if "output_root" in inspect.signature(job).parameters:
        result = job(
            _get_spark_session(), arguments.data, output_root=arguments.out, **options
        )
    else:
        result = job(_get_spark_session(), arguments.data, **options)
        if arguments.out:
            result = save(result, arguments.out, job.__name__)
    result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wellpanel", description="Jobs on well-being figures."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "snapshot" in path_options:
            subparser.add_argument(
                "--year", type=int, default=SNAPSHOT_YEAR, help="of the snapshot"
            )
        return subparser

    report = add_command("report", _report, "snapshot", "history", "out")
    report.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    report.add_argument(
        "--cache", action="store_true", help="hold the panel between answers"
    )
    add_command("report-csv", _report_csv, "snapshot", "history", "out")
    ingest = add_command("ingest", _ingest, "snapshot", "history", "out")
    ingest.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    add_command("load-edition", _load_edition, "snapshot", "out")
    merge = add_command("merge", _merge, "feed", "out")
    merge.add_argument("--history", metavar="PATH", help="start afresh from this table")
    _add_job_subparsers(
        commands.add_parser("run", help="Run one ready-made job on a data folder.")
    )
    return parser


def _add_job_subparsers(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=_run, job=job)
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of input tables"
        )
        subparser.add_argument(
            "--out", metavar="PATH", help="root below which the result is saved"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for option, default in _get_job_options(job).items():
            arg_type = str if default is None else type(default)
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)r"
            )


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job-specific parameters and their defaults."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        option.name: option.default
        for option in parameters
        if option.name != "output_root"
    }
