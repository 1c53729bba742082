"""Shared fixtures: the Spark session, the sample tables and a factory for small test warehouses."""

import os
from pathlib import Path

import pytest

from claimflow import Warehouse, build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run many short jobs, which don't benefit from the optimizing JIT compiler or a large heap.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def build(spark, tmp_path):
    """Return a factory for a warehouse whose source tables contain the given rows; all other tables are empty."""

    def create_warehouse(**tables) -> Warehouse:
        write_tables(tmp_path / "tables", tables)
        return Warehouse(spark, tmp_path / "tables", tmp_path / "output")

    return create_warehouse


@pytest.fixture
def sample_warehouse(spark, samples, tmp_path) -> Warehouse:
    """Return a warehouse over the smallest sample tables, with a fresh output folder."""
    return Warehouse(spark, samples / "sf0.001", tmp_path / "output")
