from __future__ import annotations

import os
import tempfile

import pytest

from bursar.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="bursar-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "bursar-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
