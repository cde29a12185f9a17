"""Shared Spark session and table fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sightloom.session import BLOCK_ROWS_SETTING, SMALL_TABLE_SETTING, build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import LocalTables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to start from"
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that wrongly depend on the session time zone.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> LocalTables:
    """Return the standard tables at the selected scale factor, with edge-case rows added."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "scale", "sf0.01"
    )
    return LocalTables.extend(
        source_dir, tmp_path_factory.mktemp("tables"), EDGE_CASE_ROWS
    )


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so no table is broadcast and even small groups count as skewed."""
    spark.conf.set(SMALL_TABLE_SETTING, "0")
    spark.conf.set(BLOCK_ROWS_SETTING, "16")
    yield
    spark.conf.unset(SMALL_TABLE_SETTING)
    spark.conf.unset(BLOCK_ROWS_SETTING)
