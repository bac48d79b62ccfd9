"""Fixtures shared by all tests."""

import os

import pytest

from tallycast.session import build_session, create_local_dataframe
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Some tests inspect the stages of their jobs, and Spark evicts skipped stages first.
        "spark.ui.retainedStages": "100000",
        # DST transitions in this zone skipped midnight, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small synthetic tables with a high proportion of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_edge_case_tables(data_dir)
    return str(data_dir)


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
