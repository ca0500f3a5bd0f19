"""Shared fixtures for the Spark session and the raw test datasets."""

import os

import pytest

from dealprism.session import local_session
from dealprism.sources.raw import Sources
from tests.tables import generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must be independent of the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def messy(spark, messy_dir):
    return Sources.from_folder(spark, messy_dir)
