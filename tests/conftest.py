"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from stemflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_folder(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("stemflow-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stemflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_folder("sf0.001")
