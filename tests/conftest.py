"""Shared test fixtures: one local Spark session and the catalog data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from shelfmend.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="shelfmend-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmend-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 catalogs (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_catalog(data_root) -> str:
    return str(data_root / "sf0.001")
