"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is read from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from trailmetrics.session import get_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small table set the comparisons run on."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="trailmetrics-test-")
    session = get_session(
        "local[4]",
        "trailmetrics-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="trailmetrics-out-")
