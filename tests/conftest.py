"""Shared fixtures for the Spark session, stores and test tables."""

import os
from pathlib import Path

import pytest

from wardlog.cluster.session import build_session
from wardlog.storage.store import Store


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder of recorded tables within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone is far from UTC to catch results that depend on it."""
    settings = {
        "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("wardlog-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the recorded tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(request, data_root):
    """Return the path to the recorded tables used to validate queries."""
    return str(data_root / request.config.getoption("tables"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
