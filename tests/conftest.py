import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lotledger.session import build_local_session
from lotledger.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so that even tiny shuffles cross partition boundaries."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), shards=3)
