from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in UTC+05:45, so that code relying on the session time zone fails."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: no automatic broadcast joins, and partial aggregates merged from many tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)
