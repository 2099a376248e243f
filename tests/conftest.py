"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from creditloom.session import get_or_create_session
from tests.support import connect_duckdb, settings, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Reduce per-job overhead, since the tests run tens of thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Path to a dataset with enough loan defaults to evaluate a model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Path to a copy of sf0.01 with injected nulls, non-finite numbers and duplicate rows."""
    return write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def large_db(large_dir):
    with connect_duckdb(large_dir) as connection:
        yield connection


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request, spark):
    """Run a test with AQE partition coalescing on, then off to simulate partitioning at scale."""
    coalesce_enabled = str(request.param == "one slice").lower()
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce_enabled}
    ):
        yield
