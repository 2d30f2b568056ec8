"""Shared fixtures for the Spark session, test data and store."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import TINY_LIMITS_CONF, settings
from tests.town import write_town_dataset
from wardgrid.session import build_session
from wardgrid.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the provided tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory with all source tables for a small synthetic town with many edge cases."""
    return write_town_dataset(tmp_path_factory.mktemp("town"))


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.open(spark, None)


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_path(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default limits, then with tiny ones to simulate huge groups and lookups."""
    with settings(spark, TINY_LIMITS_CONF if request.param == "tiny limits" else {}):
        yield
