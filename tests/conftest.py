"""Shared fixtures for the Spark session and input table directories."""

import os
import sys
from pathlib import Path

import pytest

from tablewright.session import build_session
from tests import made_up

# With tables this small, code compilation and process startup dominate the runtime.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        + (
            " -Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        )
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        **SMALL_JOB_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        # Keep even tiny tables in multiple partitions, as large tables would be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # A time zone far from UTC and with daylight saving exposes time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables(), 3
    )


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("constant"), made_up.make_constant_tables(), 2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
