"""Shared fixtures: one local session for the whole test run, with a fresh
shared folder, and the folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared folder."""
    from ledgerlake.session import new_run_root

    return new_run_root(spark, "test")
