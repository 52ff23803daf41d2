import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cuffline.session import start_session
from cuffline.sources.warehouse import Warehouse
from tests.building import force_skew_handling, write_data_dir
from tests.messy import make_messy_deliveries, make_messy_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Spark's JVM inherits the locale, and needs UTF-8 to find files with accented names.
    os.environ["LC_ALL"] = "C.UTF-8"
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("messy"), make_messy_tables(), *make_messy_deliveries()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    force_skew_handling(monkeypatch)


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
