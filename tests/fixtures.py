"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from evenbooks import build_session
from evenbooks.sources.store import TableStore
from tests.helpers import SMALL_TASKS_CONF, session_settings
from tests.odd_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test data is too small to justify the overhead of the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(local_cores=4, conf=conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_books(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd-books")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, SMALL_TASKS_CONF):
        yield
