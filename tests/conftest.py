"""Shared fixtures for the Spark session, test data directories and small test tables."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session, session_settings
from ledgerloom.storage.warehouse import Warehouse
from tests.awkward_tables import concept_map_rows, write_tables
from tests.support import LARGE_INPUT_SETTINGS, table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder under TEST_DATA_DIR to compare the queries on, or 'awkward' (default: sf0.01 and awkward)",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        default_table_sets = (
            ["sf0.01", "awkward"] if "TEST_DATA_DIR" in os.environ else ["awkward"]
        )
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("tables", None) or default_table_sets
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("ledgerloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of shared tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder)
    return str(folder)


@pytest.fixture
def data_dir(request, table_set):
    """Return the directory for `table_set`. The edge-case tables use the query plans for large inputs."""
    if table_set != "awkward":
        return str(request.getfixturevalue("data_root") / table_set)
    request.getfixturevalue("large_inputs")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def large_inputs(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def concept_map(spark):
    return table(spark, "concept_map", concept_map_rows())
