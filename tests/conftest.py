"""Shared fixtures: one local Spark session and the folders of sample tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from sqlcompare import assert_same_rows

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf0001(root) -> str:
    return f"{root}/sf0.001"


@pytest.fixture(scope="session")
def sf001(root) -> str:
    return f"{root}/sf0.01"


@pytest.fixture(scope="session")
def odd(root) -> str:
    return f"{root}/odd"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="dbfleet-tests-")
    s = (
        SparkSession.builder.master("local[*]").appName("dbfleet-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="dbfleet-case-")


@pytest.fixture(scope="session")
def same_rows():
    return assert_same_rows
