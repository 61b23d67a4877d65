"""Shared fixtures: one local session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from tidewater.session import build_session

sys.path.insert(0, os.path.dirname(__file__))



@pytest.fixture(scope="session")
def spark():
    session = build_session("tidewater-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def table_dirs(data_root: str) -> list[str]:
    """sf0.01, and the small copy with odd rows when it sits beside it."""
    dirs = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidewater-run-")
