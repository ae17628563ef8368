import os
from pathlib import Path

import pytest

from certifeed.session import create_session
from certifeed.sinks.store import Store
from tests.support.compare import treated_as_large, capture_write_plans
from tests.support.folders import EdgeCaseGenerator, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a case-insensitive session (Spark's default) in a time zone far from UTC."""
    overrides = {
        "spark.driver.memory": "6g",
        # Hundreds of tiny jobs don't benefit from the JVM's slower, optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.caseSensitive": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    with capture_write_plans():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Provide each dataset in turn. The edge-case dataset ("awkward") also exercises the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
