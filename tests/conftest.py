"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from claimstar.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", 8, app="claimstar-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="claimstar-test-")
