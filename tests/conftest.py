"""Shared Spark session and directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallywatch.session import build_session
from tallywatch.sources.folder import Folder
from tests import datasets

pytest.register_assert_rewrite("tests.compare")

# Disable auto-broadcast joins and partition coalescing so small tables get the same plans as large ones.
# The time zone observes daylight saving time, which must not affect the ledger's timezone-naive timestamps.
LARGE_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--every-dataset",
        action="store_true",
        help="compare the queries on a larger dataset too",
    )


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session whose config and temporary views are isolated from other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that allows two attempts per task."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_spark(spark: SparkSession) -> SparkSession:
    """Return an isolated session with the :data:`LARGE_SCALE` settings."""
    return create_isolated_session(spark, LARGE_SCALE)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset_dir(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Return a function that resolves the name of a generated or scale-factor dataset to its directory."""
    builders = (datasets.awkward, datasets.extreme, datasets.empty)
    paths = {
        build.__name__: datasets.write(build(), tmp_path_factory.mktemp(build.__name__))
        for build in builders
    }
    return lambda name: paths.get(name) or str(data_root / name)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an empty temporary directory."""
    return Folder(spark, str(tmp_path))
