import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_local_session
from tests.rough_data import generate_dirty_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_local_session(
        8,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("rough"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
