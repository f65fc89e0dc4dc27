"""Shared SparkSession and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_tables, write_tables
from tests.sessions import EVENT_LOG_SETTINGS, LARGE_SCALE_SETTINGS
from wellpanel.runtime import SESSION_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config(map=EVENT_LOG_SETTINGS)
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark):
    """Force small tables through the code paths used for very large ones."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def any_scale(spark, request):
    """Run a test once with default settings and once with the large-scale code paths."""
    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "large_scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
