"""Shared fixtures: one local Spark session and a new folder per test."""

from __future__ import annotations

import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "starloom-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="starloom-wh-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-cp-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="starloom-run-", dir="/tmp")
