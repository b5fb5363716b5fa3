import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from intentloom.operators.sizing import SMALL_TABLE_BYTES_KEY
from intentloom.session import build_session
from tests.odd_tables import (
    write_empty_tables,
    write_training_tables,
    write_edge_case_tables,
)

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("intentloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory, tiny_data_dir) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), tiny_data_dir)


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory, tiny_data_dir) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), tiny_data_dir)


@pytest.fixture(scope="session")
def learnable_data_dir(tmp_path_factory, tiny_data_dir) -> str:
    return write_training_tables(tmp_path_factory.mktemp("learnable"), tiny_data_dir)


@pytest.fixture(params=["data_dir", "learnable_data_dir"])
def any_data(request) -> str:
    """Run a test twice: on the stored tables, and on synthetic tables with edge-case rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small tables", "large tables"])
def either_route(request, spark) -> Iterator[None]:
    """Run a test twice: with the default single-task size threshold, and with the large-table code path forced."""
    if request.param == "large tables":
        spark.conf.set(SMALL_TABLE_BYTES_KEY, "-1")
    yield
    spark.conf.unset(SMALL_TABLE_BYTES_KEY)
