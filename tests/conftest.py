"""Fixtures for the shared Spark session and the input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallyfold.operators.skew import HOT_KEY_SETTING
from tallyfold.session import create_spark_session
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.workspace import session_setting
from tests.awkward_rows import awkward_tables
from tests.support import write_input

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = create_spark_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_table_plans(spark) -> Iterator[None]:
    """Force the query plans for large, skewed inputs: disable auto-broadcast and treat keys with 3+ rows as hot."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, HOT_KEY_SETTING, "2"),
    ):
        yield


@pytest.fixture
def daylight_saving_zone(spark) -> Iterator[None]:
    """Use a session time zone in which 2024-03-10 02:30 does not exist."""
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        yield


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables().items():
        write_input(data_dir, name, rows[::2])
        write_input(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create an input directory in which every table except `saved_models` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_input(
            data_dir, name, awkward_tables()[name] if name == "saved_models" else []
        )
    return str(data_dir)
