import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from gridcast.session import create_session
from tests.odd_fleet import make_edge_case_fleet, make_valid_readings
from tests.support import write_tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving, which must not affect any result.

    Failed tasks are retried once to mimic cluster behaviour.
    """
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs do not benefit from the optimizing JIT compiler or large pages.
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("gridcast tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_fleet())


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case fleet with valid readings, so bad data adds almost no model error."""
    tables = make_edge_case_fleet() | {"readings": make_valid_readings()}
    return write_tables(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
