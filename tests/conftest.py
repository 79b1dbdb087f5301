"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.lookup import MAX_BROADCAST_BYTES
from holdfast.operators.staging import MAX_LOCAL_ROWS
from holdfast.session import build_session
from tests.support import get_input_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_input_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_input_data_dir("sf0.01")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Force every operator to use its code path for data too large to collect or broadcast."""
    configure(MAX_LOCAL_ROWS[0], "0")
    configure(MAX_BROADCAST_BYTES[0], "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
