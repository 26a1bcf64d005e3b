"""Shared fixtures: one local session for the whole run, and the test-table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tradescope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", extra={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        configured = session.sparkContext.getCheckpointDir()
    except Exception:
        configured = None
    if not configured:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")
