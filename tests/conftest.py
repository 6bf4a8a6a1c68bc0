"""Shared fixtures: one local Spark session per test run, and the folder of recorded tables.

The recorded tables live under $TEST_DATA_DIR/<scale>/ (sf0.001, sf0.01, sf0.1, odd).
"""

from __future__ import annotations

import os
import sys
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from rillet.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="rillet-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
