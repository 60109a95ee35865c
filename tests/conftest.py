import os
from pathlib import Path

import pytest

from tests.dense_data import write_dense_tables
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import LARGE_SCALE_CONF
from tillstream.session import build_session
from tillstream.sources.folder import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillstream-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def at_scale(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def dense_dir(tmp_path_factory) -> Path:
    return write_dense_tables(tmp_path_factory.mktemp("dense"))


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> Path:
    return write_dirty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> Path:
    return write_empty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
