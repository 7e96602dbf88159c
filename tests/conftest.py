"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchward import settings
from batchward.session import build_session
from tests import awkward_tables
from tests.support import LARGE_INPUT_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    session = build_session("batchward-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path to the smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    """Return the path to a dataset large enough to train models and stress-test approximations."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small tables with nulls, ties, duplicates and boundary values, and return the path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def large_input_plans(spark) -> Iterator[None]:
    with settings.overridden(spark, LARGE_INPUT_LIMITS):
        yield


@pytest.fixture(params=["small_input_plans", "large_input_plans"])
def either_plan(request) -> None:
    """Run a test with small- and large-input plans; size thresholds must never affect results."""
    if request.param == "large_input_plans":
        request.getfixturevalue("large_input_plans")
