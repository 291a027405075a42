"""Shared fixtures: one local Spark session, the sample tables, DuckDB checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import duckdb_over_tables

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The sample tables the jobs are compared on."""
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def duck():
    return duckdb_over_tables


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tessera-run-")
