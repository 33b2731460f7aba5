"""Fixtures shared by all tests. ``TEST_DATA_DIR`` names the folder that holds the sample tables."""

import os
from pathlib import Path

import pytest

from accountlens import build_session
from tests.datasets import write_dirty_copy, write_tables


def sample_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # As on a cluster, Python workers cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> Path:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> Path:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> Path:
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def make_source(spark, tmp_path_factory):
    """Return a factory that writes rows to a new source directory.

    Omitted tables are empty and omitted columns are null.
    """
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), rows_by_table
    )
