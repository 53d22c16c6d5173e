"""Shared fixtures: one local Spark session and the location of the sample tables.

TEST_DATA_DIR names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table
sets (and the small ``odd`` set with nulls, repeats and repeated keys).
"""

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from kiln.session import build_session
    session = build_session(
        "kiln-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="kiln-test-"),
               "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="kiln-warehouse-"),
               "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
