"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01, sf0.1 and
odd table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stratum.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "stratum-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              # Single-node file system: listing landed files on the driver
              # is cheaper than a parallel listing job.
              "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
