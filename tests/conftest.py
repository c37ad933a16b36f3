import os

import pytest

from periodburn.session import get_or_create_session
from tests import odd_tables
from tests.building import LARGE_DATA_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "periodburn tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes accidental conversions of wall-clock times to instants.
            "spark.sql.session.timeZone": "Europe/Budapest",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_config = {}

    def set_config(settings):
        for key, value in settings.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_config
    for key, value in reversed(original_config.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONFIG)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )
