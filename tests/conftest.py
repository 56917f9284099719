"""Spark session and dataset fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from gridhaul.operators.groups import MAX_GROUP_ROWS_SETTING
from gridhaul.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder

TINY_GROUP_LIMIT = 8


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session with a group size limit so low that a few rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, TINY_GROUP_LIMIT)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request) -> SparkSession:
    """Run a test on both the regular and the skewed-group code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
