"""Shared Spark session and test inputs.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("keylog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def demo_dir(spark, tmp_path_factory) -> str:
    """The demo logs (see ``tests/fixtures.py``) written as Parquet tables."""
    from tests.fixtures import write_demo_tables

    path = str(tmp_path_factory.mktemp("demo"))
    write_demo_tables(spark, path)
    return path


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Demo logs plus odd records (deletes, damage, dirt) written as Parquet tables."""
    from tests.fixtures import write_odd_tables

    path = str(tmp_path_factory.mktemp("odd"))
    write_odd_tables(spark, path)
    return path
