"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

from __future__ import annotations

import os

import pytest

from stationcast.session import build_session
from stationcast.sources.table import Table
from tests.odd_data import write_edge_case_tables
from tests.support import WarehouseHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Results must not depend on the session or JVM time zone, so use two that differ from UTC and from each other.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Seoul -Dderby.system.home={temp_dir}",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    harness = WarehouseHarness(spark, tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(harness)
    return harness.data_dir


@pytest.fixture
def site(spark, tmp_path):
    return WarehouseHarness(spark, tmp_path)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_once(monkeypatch):
    """``stop_once(name)`` injects a single failure just before or just after a write to the named table."""
    original_write = Table._write

    def inject_failure(name: str, after: bool = False) -> None:
        pending_failures = [name]

        def failing_write(table, *args):
            if table.name not in pending_failures:
                return original_write(table, *args)
            pending_failures.clear()
            if after:
                original_write(table, *args)
            raise InterruptedError(f"stopped at {name}")

        monkeypatch.setattr(Table, "_write", failing_write)

    return inject_failure
