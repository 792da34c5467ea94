"""Fixtures shared by all tests."""

import os
import uuid
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    FORCE_SPLIT_SETTINGS,
    create_arrow_table,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: spark.createDataFrame(
        create_arrow_table(schema, rows), schema
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def splitting(spark):
    """Force small inputs through the code paths for large and skewed tables."""
    with settings(spark, FORCE_SPLIT_SETTINGS):
        yield


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_data")
