"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.plans.build import build_warehouse
from starmart.runtime import build_session
from starmart.sources.tables import Table
from starmart.warehouse.storage import Warehouse
from tests.exports import generate_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic export of about 3,000 orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export consisting mostly of edge cases and return its path."""
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export of empty tables and return its path."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_warehouse_dir(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Build a warehouse from the edge-case export and return its path. Tests must not modify it."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, odd_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def fail_once(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes a table's next write fail after writing its files but before committing."""

    def inject_failure(table_name: str) -> None:
        original_publish = Table.publish

        def publish_or_fail(table: Table, base, schema, folders, marks) -> None:
            if folders and table.folder.path.endswith(f"/{table_name}"):
                monkeypatch.setattr(Table, "publish", original_publish)
                raise OSError("planned outage")
            original_publish(table, base, schema, folders, marks)

        monkeypatch.setattr(Table, "publish", publish_or_fail)

    return inject_failure
