"""Shared fixtures: a Spark session and the input datasets used to test jobs."""

import os

import pytest

from lakelore.session import build_session
from tests import odd_rows
from tests.support import InputTables, write_tables

BUILT_TABLES = {
    "handmade": odd_rows.TABLES,
    "empty": {name: [] for name in odd_rows.TABLES},
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,handmade",
        help="the tables to check jobs on: folders under TEST_DATA_DIR, 'handmade' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Four cores and up to two attempts per task.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder_of_tables(tmp_path_factory):
    cache = {}

    def load_dataset(name: str) -> InputTables:
        if name in cache:
            return cache[name]
        if name in BUILT_TABLES:
            cache[name] = write_tables(
                tmp_path_factory.mktemp(name), **BUILT_TABLES[name]
            )
        else:
            cache[name] = InputTables(f"{os.environ['TEST_DATA_DIR']}/{name}")
        return cache[name]

    return load_dataset


@pytest.fixture
def tables(request, folder_of_tables):
    """Return the input tables, parametrized over the datasets listed in ``--tables``."""
    return folder_of_tables(request.param)


@pytest.fixture
def sample(folder_of_tables):
    """Return a dataset large enough for statistical checks."""
    return folder_of_tables("sf0.01")


@pytest.fixture
def handmade(folder_of_tables):
    return folder_of_tables("handmade")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("lakelore.execution.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
