"""Shared fixtures for the Spark session, source table directories, and an empty lake and topic."""

import os
from functools import partial

import pytest

from tests.support.odd_tables import make_edge_case_rows, write_tables
from ticketlake.plans.lake import Lake
from ticketlake.session import build_session
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.topics import FolderTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Many short queries run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of typical tables, large enough to evaluate estimates and trained models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd(spark, odd_dir):
    """Return a function that reads an edge-case table by name."""
    return partial(read_dataset, spark, odd_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def topic(spark, tmp_path_factory):
    return FolderTopic(spark, str(tmp_path_factory.mktemp("topic")))
