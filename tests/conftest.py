"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deedbook import settings
from deedbook.session import get_spark_session
from tests.building import make_edge_case_datasets, write_data_folder

pytest.register_assert_rewrite("tests.comparing")

LOWERED_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 20,
    settings.PRICES_PER_TASK.key: 20,
    settings.SALES_PER_TASK.key: 20,
    settings.SINGLE_TASK_BYTES.key: 0,
    settings.DENSE_PERIODS.key: 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session that uses a time zone with daylight saving and retries failed tasks once."""
    folder = tmp_path_factory.mktemp("spark")
    session = get_spark_session(
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample_data() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Lower all size limits so that small inputs exercise the code paths for large and skewed data."""
    for key, value in LOWERED_LIMITS.items():
        configure(key, value)


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with lowered ones."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
