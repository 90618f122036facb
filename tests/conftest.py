"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from tallylake.session import start_session
from tallylake.sources.inputs import SCHEMAS
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import tidy_scratch
from tests import awkward
from tests.support import CLUSTER_LIKE_CONF, NON_UTC_CONF, spark_settings, write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the JVM's optimising C2 compiler: test jobs are too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("tallylake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with tidy_scratch(session):
        yield session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    with spark_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with spark_settings(spark, NON_UTC_CONF):
        yield
