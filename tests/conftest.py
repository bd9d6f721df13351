"""Fixtures for the shared Spark session and small test datasets."""

from __future__ import annotations

import pytest

from tests.records import generate_edge_case_tables, write_tables
from wardline.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, which must not affect any result. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def override_conf(**settings: object) -> None:
        for name, value in settings.items():
            key = f"spark.sql.{name.replace('_', '.')}"
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes lists of records as raw tables in a new directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Create a data directory with the tables from `generate_edge_case_tables`."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Create a data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
