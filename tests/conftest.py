"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from martlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8, **{"spark.ui.showConsoleProgress": "false"})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
