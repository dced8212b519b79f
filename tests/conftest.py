import os
from pathlib import Path

import pytest

from starwright.session import build_session, session_settings
from starwright.sources.warehouse import Warehouse
from tests.made_up import write_extracts, write_high_collision_extracts
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=1,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder):
    """Path to realistic sample extracts."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_folder):
    """Path to realistic extracts large enough to evaluate estimates and models."""
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """Path to small extracts with many nulls, ties, duplicates, late-arriving rows and hot keys."""
    return write_high_collision_extracts(tmp_path_factory.mktemp("tangled"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts_of(tmp_path_factory):
    """Factory that writes the given rows as extracts in a temporary directory."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "ware house")


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
