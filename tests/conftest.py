import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallymill.runtime.session import SESSION_SETTINGS, settings
from tests import odd_tables

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder of sample tables under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a non-UTC time zone to expose UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(request, data_root) -> str:
    return str(data_root / request.config.getoption("--sample", "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir) -> list[str]:
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture
def many_tasks(spark):
    """Simulate a large dataset: disable partition coalescing and split skewed partitions."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield
