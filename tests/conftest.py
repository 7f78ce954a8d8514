"""Session-scoped fixtures: the Spark session, test datasets and a shared stage output directory."""

import os
from pathlib import Path

import pytest

from stopwise.session import LOCAL_SETTINGS, build_session
from tests.support import DuckDBDatabase


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **LOCAL_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use different DST transition dates from the data to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def database(data_dir):
    return DuckDBDatabase(data_dir)


@pytest.fixture(scope="session")
def shared_output(tmp_path_factory):
    """Output directory for the stages of `data_dir` (all districts), built by the first test to need them."""
    return str(tmp_path_factory.mktemp("stages"))
