"""Shared fixtures: one local Spark session and the stored test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from eventide.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="eventide-tests-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()
