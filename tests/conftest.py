"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from gaugebook.session import build_session
from gaugebook.workspace import temporary_scratch
from tests.awkward_data import write_edge_case_dataset

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    num_cores = min(os.cpu_count(), 8)
    conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": f"local[{num_cores},2]",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with DST exposes code that treats naive timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session(num_cores, conf)
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so every lookup takes the large-table code path."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
