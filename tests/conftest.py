"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from casetally.session import local_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=min(os.cpu_count(), 8), memory="4g")
    session.sparkContext.setLogLevel("OFF")
    session.conf.set("spark.sql.shuffle.partitions", 3)
    # Use a zone far from UTC so that jobs that depend on the session time zone produce wrong dates.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones do on a cluster."""
    overrides = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 50,000 reports."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with frequent nulls, ties, duplicates and unusual names."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
