"""Shared fixtures: a Spark session and the sample datasets under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from tests.builders import create_spark_session, write_dirty_copy


def _get_sample_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark():
    return create_spark_session()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(_get_sample_path("sf0.001"))


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    """Return a copy of the sf0.01 sample with duplicate rows and extra nulls in every nullable column."""
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(_get_sample_path("sf0.01"), folder)
    return str(folder)
