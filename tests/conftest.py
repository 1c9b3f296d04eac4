"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=False)
    return d


@pytest.fixture(scope="session")
def spark():
    from cellwise.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("cellwise-tests", cores="4", shuffle_partitions=8, checkpoint_dir=scratch)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.sparkContext.getConf().get("spark.checkpoint.dir"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    d = os.path.join(os.path.dirname(_data_dir().rstrip("/")), "odd")
    if not os.path.isdir(d):
        d = os.path.join(_data_dir(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows folder next to the test data")
    return d


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
