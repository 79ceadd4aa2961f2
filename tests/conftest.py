"""Shared fixtures: the Spark session, sample tables, and an empty input directory and lake per test."""

import os
from pathlib import Path

import pytest

from tests.roughening import write_dirty_tables
from tests.rows import InputFolder
from wardlake import Lake
from wardlake.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        metavar="DIR",
        help="check the jobs on these tables instead of the rough ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The suite runs many tiny query plans, so the JVM's optimising JIT compiler would only add overhead.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, samples, tmp_path_factory):
    """Return the input tables directory: by default, the smallest samples plus edge-case rows and skewed keys."""
    if tables_dir := request.config.getoption("--tables", None):
        return tables_dir
    return write_dirty_tables(samples / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def inputs(tmp_path):
    return InputFolder(tmp_path / "input")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)
