"""Shared fixtures: a Spark session and the three datasets that most tests run against."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_datasets
from tests.support import Records, write_records
from wardbook.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that has DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Records:
    """Small datasets covering every edge case that a job must handle."""
    seed = int(os.environ.get("TEST_SEED", "7"))
    return write_records(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets(seed)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Records:
    """All datasets, each with zero rows."""
    return write_records(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> Records:
    """Sample data with about 1,000 patients."""
    return Records(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SAMPLE", "sf0.01")
    )


@pytest.fixture(scope="session")
def large_sample() -> Records:
    """Sample data large enough to evaluate models and estimates."""
    return Records(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(params=["awkward", "sample", "empty"])
def records(request) -> Records:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(overridden(spark, overrides))
