"""Shared fixtures for the Spark session and test tables."""

import os

import pytest

from matchlog.operators.skew import HOT_KEY_SETTING
from matchlog.session import build_session
from tests.unruly import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("matchlog-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def unruly_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("unruly")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stores")


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold so that small datasets exercise skew handling."""
    spark.conf.set(HOT_KEY_SETTING, "4")
    yield
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def large_joins(spark):
    """Disable automatic broadcast joins so that small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
