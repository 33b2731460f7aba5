"""Fixtures for the training-data operator tests."""

import pytest

from tests.comparing import settings
from tests.llm.corpora import make_df


@pytest.fixture(scope="package", autouse=True)
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic cluster-scale data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def make_docs(spark):
    """Return a factory that builds documents from (doc_id, text) pairs, plus colliding columns."""
    return lambda rows: make_df(spark, rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def make_pages(spark):
    return lambda rows: make_df(spark, rows, "page_id long, url string, html string")
