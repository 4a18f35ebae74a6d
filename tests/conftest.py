"""Shared Spark session and dataset fixtures."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeline.session import CHECKPOINT_SETTING, build_session
from hazeline.sources.store import Store
from tests.support import dataset_path, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store.at(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the smallest shared dataset."""
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a shared dataset with enough history for model training."""
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
