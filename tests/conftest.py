"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import get_session
from tablewright.sources.tables import SCHEMAS, values_table
from tests import made_up
from tests.support import write_messy_copy, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("tablewright tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """``table(rows, schema)`` builds a DataFrame from literal rows."""
    return partial(values_table, spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """``configure(key, value)`` overrides a session setting for one test."""
    original_settings = {}

    def override_setting(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins so operators take the salted and shuffled paths meant for large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_copy(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("learnable")
    return write_tables(
        data_dir, campaigns=made_up.campaigns(), forest_plots=made_up.plots()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
