"""Shared fixtures: one local Spark session for the whole run and the folders
of the test tables, taken from ``TEST_DATA_DIR``."""

from __future__ import annotations

from pathlib import Path

import pytest
from support import data_dir

from pitwall.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("pitwall-tests", master="local[*]",
                          conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """The smallest scale of the test tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return str(Path(data_dir("sf0.001")).parent / "odd")
