"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "holdfast-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Keep multiple shuffle partitions so small inputs are distributed like large ones.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_source(data_root):
    """Dataset with about 200 users."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_source(data_root):
    """Dataset with about 2,000 users."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_root):
    """Dataset with about 20,000 users, enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    """Small edge-case dataset with boundary values and dirty data that the schemas allow."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """Dataset in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
