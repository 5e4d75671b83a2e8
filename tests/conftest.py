"""Shared fixtures for the SparkSession, data lakes and snapshot directories."""

import os
import time
from pathlib import Path

import pytest

from chatterlake.session import build_session
from chatterlake.sources.database import Database
from chatterlake.sources.lake import Lake
from tests.odd_rows import generate_edge_case_tables
from tests.support import SNAPSHOT_KINDS, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the local time zone, and the tests expect UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={os.devnull}",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Skip checksum files: without Hadoop's native library, each one spawns a subprocess.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def typical():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=SNAPSHOT_KINDS)
def folder(request):
    """Return a snapshot directory, parametrized over all snapshot kinds."""
    return request.getfixturevalue(request.param)
