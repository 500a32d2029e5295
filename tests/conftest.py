"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import pytest

from seqloom.session import overriding
from seqloom.sources.location import Location
from tests import tables
from tests.sessions import MANY_TASKS_SETTINGS, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir():
    return tables.get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Write small tables with extra nulls, duplicates, ties and hot keys."""
    return tables.write_dirty_tables(
        tables.get_data_dir("sf0.001"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture
def many_tasks(spark):
    """Force large-input query plans on small data: multi-partition shuffles and no broadcasts."""
    with overriding(spark, MANY_TASKS_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    """Return an output location that does not exist yet."""
    return Location(spark, tmp_path / "output")
