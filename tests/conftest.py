"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from wickwork.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of test tables covering all known data quality issues in the feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of stored tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
