"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clickweir.operators.timeline import MIN_BLOCK_ROWS_KEY
from tests import odd_logs
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def tiny_blocks(spark):
    """Lower the minimum block size so that any key with more than a few rows is treated as a hot key."""
    spark.conf.set(MIN_BLOCK_ROWS_KEY, "6")
    yield
    spark.conf.unset(MIN_BLOCK_ROWS_KEY)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing one week of typical e-commerce sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_logs.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_logs.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_logs.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
