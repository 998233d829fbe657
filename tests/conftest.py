"""Shared fixtures: one local Spark session with a fresh scratch checkpoint folder, and the
folder of test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from layerwise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="layerwise-tests-")
    session = build_session("layerwise-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
