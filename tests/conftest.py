"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import append_parquet_file, cluster_planning
from tillscope.session import build_local_session
from tillscope.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Vilnius",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with many nulls, ties, duplicates and boundary values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_rows().items():
        append_parquet_file(output_dir, table, rows[::2])
        append_parquet_file(output_dir, table, rows[1::2])
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_parquet_file(output_dir, table, [])
    return str(output_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    with cluster_planning(spark):
        yield
