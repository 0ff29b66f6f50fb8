"""Session-scoped fixtures: a local SparkSession and generated data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.datasets import generate_edge_case_tables, write_tables
from tideline.operators.slicing import MIN_ROWS_SETTING
from tideline.session import build_session

_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "4g",
    # Disable the optimizing JIT compiler, whose overhead does not pay off for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Slice even the smallest tables so that every ordering test crosses slice boundaries.
    MIN_ROWS_SETTING: "1",
    # Use a large, fractional UTC offset to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
