import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from salesloom.session import build_session
from salesloom.sources.dataset import Dataset
from tests.awkward import generate_edge_case_tables
from tests.tables import MASTERS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dataset(spark, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that builds a dataset from the small master tables and any tables passed by keyword."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("tables"), {**MASTERS, **tables})
    )


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_masters(setting) -> None:
    """Treat every master table as too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
