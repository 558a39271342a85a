"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from seasonloom.runtime import get_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("seasonloom-tests", local_cores=8)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with DST to catch any step that does not preserve wall-clock time.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory):
    """Return data directories by name: two sample sizes, small edge-case tables and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    empty_dir = write_empty_tables(edge_case_dir, tmp_path_factory.mktemp("empty"))
    return {
        "small": str(root / "sf0.001"),
        "sample": str(root / "sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_sets):
    return data_sets[request.param]


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request, data_sets):
    return data_sets[request.param]
