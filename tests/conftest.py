"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from pipwise.plans.blocks import MIN_BLOCK_ROWS
from pipwise.plans.joins import BROADCAST_BYTES
from pipwise.runtime import get_spark
from tests import made_up

# Use a time zone with daylight saving time to expose any dependence on the session time zone.
SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = get_spark("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-input code paths on small data: many blocks and no broadcast lookups."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS.key, 2)
    session.conf.set(BROADCAST_BYTES.key, 0)
    return session


def data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def desk_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["desk", "awkward"])
def data(request):
    """Return a session and data directory: desk data with `spark`, or dirty, skewed data with `strained`."""
    session = request.getfixturevalue(
        "strained" if request.param == "awkward" else "spark"
    )
    return session, request.getfixturevalue(f"{request.param}_dir")
