"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tapeworks.session import build_session, session_settings
from tapeworks.skew.slices import MIN_SLICE_ROWS_KEY
from tapeworks.sources.capture import Capture
from tests.awkward_capture import SCHEMAS, write_edge_case_capture
from tests.builders import FakeFeed, FakeTopic, make_arrow_table
from tests.streams import StreamTestHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def capture() -> str:
    """Return the path of the recorded capture under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_capture(tmp_path_factory) -> str:
    """Write a small capture with symbol skew, timestamp skew and every kind of invalid row."""
    capture_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_capture(capture_dir)
    return str(capture_dir)


@pytest.fixture
def tiny_capture(tmp_path) -> Callable[..., str]:
    """Provide a factory that writes a capture and returns its path. Omitted tables are empty."""

    def write_capture(**tables: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_capture


@pytest.fixture(params=["capture", "awkward_capture"])
def any_capture(request, spark) -> Capture:
    """Parametrize a test over the recorded and edge-case captures."""
    return Capture(spark, request.getfixturevalue(request.param))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so small test groups are split like large skewed groups."""
    with session_settings(spark, {MIN_SLICE_ROWS_KEY: "30"}):
        yield


@pytest.fixture
def topic(spark, tmp_path) -> FakeTopic:
    """Return an empty fake trade log topic."""
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def feed(spark, tmp_path) -> FakeFeed:
    """Return a fake feed with no recorded frames."""
    return FakeFeed(spark, tmp_path / "feed")


@pytest.fixture
def rig(spark, tmp_path) -> StreamTestHarness:
    """Return a streaming test harness with a temporary directory for tables and checkpoints."""
    return StreamTestHarness(spark, tmp_path / "rig")
