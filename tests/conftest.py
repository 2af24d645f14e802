"""Shared pytest fixtures for the Spark session and test data directories."""

import logging
import os
from io import StringIO
from pathlib import Path

import pytest

from metricwatch.session import build_session
from tests import side_by_side
from tests.fleet import write_edge_case_tables


def pytest_configure(config):
    if not config.pluginmanager.is_registered(side_by_side):
        config.pluginmanager.register(side_by_side)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in an unusual time zone, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The inputs are tiny, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which has enough labelled rows to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small edge-case version of every input table and return the directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def job_log() -> StringIO:
    """Capture all subsequent job log output in a buffer."""
    log_buffer = StringIO()
    logger = logging.getLogger("metricwatch")
    logger.setLevel(logging.INFO)
    logger.addHandler(logging.StreamHandler(log_buffer))
    return log_buffer
