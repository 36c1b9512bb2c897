"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from heatrank.operators.lookup import BROADCAST_SETTING
from heatrank.session import get_or_create_session
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.dataset import Dataset
from heatrank.storage import CHECKPOINT_SETTING
from tests.awkward_data import build_edge_case_tables
from tests.support import setting, write_dataset

# Test queries are too short to benefit from the JVM's optimising compiler or from large buffers.
JVM_OPTIONS = (
    "-Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions"
)
SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    dir_settings = {
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        CHECKPOINT_SETTING: str(base_dir / "shared"),
    }
    session = get_or_create_session("local[*]", SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tight_broadcasts(spark):
    """Lower the broadcast threshold so that small tables exercise the large-table code paths."""
    with setting(spark, BROADCAST_SETTING, "200"):
        yield
