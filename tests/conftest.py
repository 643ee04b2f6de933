"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from reelmatch.session import ROWS_PER_TASK_KEY
from tests.support.messy import write_messy_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    original_settings = []

    def set_conf(name: str, value: object) -> None:
        original_settings.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_conf
    for name, original_value in reversed(original_settings):
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the rows-per-task limit so that even small inputs trigger salting and slicing."""
    configure(ROWS_PER_TASK_KEY, 10)


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_data_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("messy"))
    write_messy_copy(data_dir, output_dir)
    return output_dir


@pytest.fixture(params=["plain", "messy"])
def any_data_dir(request):
    """Run a test on the original tables, then on their messy copy with hot-key splitting enabled."""
    if request.param == "plain":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue("messy_data_dir")
