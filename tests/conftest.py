"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import hypothesis
import pytest

from tests.support import tables, workers
from wedgework import build_session, settings

LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Short jobs do not benefit from the optimising JIT compiler or a large young generation.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
    # Use small pages: every sort and aggregation zeroes a full memory page, regardless of row count.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}
# Force large-scale code paths on small datasets, with non-default session settings.
STRESS_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.CHUNK_ROWS: "120",
    settings.HOT_KEY_ROWS: "3",
    settings.PART_ROWS: "100",
    settings.TILE_ROWS: "27",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# Generate deterministic examples, and disable deadlines to avoid flaky failures under load.
hypothesis.settings.register_profile("repeatable", derandomize=True, deadline=None)
hypothesis.settings.load_profile("repeatable")


def pytest_runtestloop(session):
    return workers.run_in_parallel(session)


@pytest.fixture(scope="session")
def spark():
    session = build_session("wedgework-tests", LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that disables automatic broadcast joins and salts, tiles and chunks even small groups."""
    session = spark.newSession()
    for key, value in STRESS_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("odd"), tables.generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), {})
