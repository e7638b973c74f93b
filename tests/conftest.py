"""Shared fixtures for the local Spark session and feed directories."""

from __future__ import annotations

import os

import pytest

from salesmart.session import build_session
from salesmart.storage.scratch import SHARED_FOLDER_SETTING
from tests import made_up

SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Dates and cutoffs must be UTC regardless of the session time zone, so test with a large UTC offset.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_feeds():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_feeds():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_feeds():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(spark, tmp_path_factory):
    return made_up.write_feeds(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_feeds()
    )


@pytest.fixture(scope="session")
def empty_feeds(spark, tmp_path_factory):
    return made_up.write_feeds(tmp_path_factory.mktemp("empty"))
