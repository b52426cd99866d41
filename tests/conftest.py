"""Shared fixtures: the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from screentally.session import build_session, settings
from tests.datasets import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate a catalogue that is too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    """Parametrize a test over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
